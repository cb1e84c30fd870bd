"""Chat conversations as one stream in which shared beginnings stand once.

Conversations that begin with the same turns share a path in a prefix tree. The tree is written depth
first: in the order of their paths, each conversation adds only the turns that none before it had. Every
turn carries the position ids it has inside its conversations, and the stretches of the stream that its
tokens may attend to, which are those of its ancestors. Tokens are code points of the formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lieux.session import shared_dir

TURN_END = "</turn>\n"
STRETCHES = "array<struct<start:bigint,end:bigint>>"


def escape(text: Column) -> Column:
    """``text`` without any control string: a backslash goes before each backslash, ``#`` and ``:`` and inside ``</``."""
    return F.replace(F.regexp_replace(text, r"([\\#:])", r"\\$1"), F.lit("</"), F.lit("<\\/"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit("### "), escape(role), F.lit(": "), escape(text), F.lit(TURN_END))


def prefix_tree(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(nodes, paths) of the tree.

    ``nodes``, one row per distinct beginning: node, start (its place in the stream), length, position
    (id of its first token), attends (stretches of the stream before it, start and end), formatted, and
    trained (whether its text counts for the loss: an assistant's does). ``paths``: conversation, depth
    and node of every turn.

    Turns stand by turn number, equal numbers by role and text; repeated rows are turns of their own. A
    null text or role is empty. Rows without a conversation id form one conversation. One conversation
    has to fit into a task, as it is one text; conversations that share turns never meet in one.
    """
    shared_dir(conversations.sparkSession)  # so that a checkpoint folder is set
    turns = conversations.select(F.col(conv_col).alias("conv"), F.struct(
        F.col(turn_col).alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text")))).alias("t"))
    whole = turns.groupBy("conv").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def grow(path: Column, t: Column) -> Column:
        before = F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit(""))
        return F.concat(path, F.array(F.substring(F.sha2(F.concat_ws("\n", before, t["role"], t["text"]), 256), 1, 32)))

    # Sorted by path, a conversation's number grows with its place in the tree.
    ranked = (whole.withColumn("path", F.aggregate("turns", F.array().cast("array<string>"), grow))
              .orderBy("path", "conv").withColumn("rank", F.monotonically_increasing_id()).checkpoint())
    paths = ranked.select("conv", "rank", F.posexplode("path").alias("depth", "node"))
    first = paths.groupBy("node").agg(F.min("rank").alias("owner"))
    # Each node's formatted text, once: with the first conversation that has it.
    pieces = (ranked.select("rank", F.posexplode(F.arrays_zip("path", "turns")).alias("depth", "x"))
              .select("rank", "depth", F.col("x.path").alias("node"), F.col("x.turns.role").alias("role"),
                      format_turn(F.col("x.turns.role"), F.col("x.turns.text")).alias("formatted")))
    owned = (pieces.join(first, (pieces["node"] == first["node"]) & (pieces["rank"] == first["owner"]))
             .select(pieces["node"], "rank", "depth", "role", "formatted", F.length("formatted").cast("long").alias("length")).checkpoint())
    # Places in the stream: sums inside each sorted partition, then of the partitions before it.
    block = F.shiftright("rank", 33)
    sizes = owned.groupBy("rank").agg(F.sum("length").alias("size")).withColumn("block", block)
    so_far = Window.partitionBy("block").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.groupBy("block").agg(F.sum("size").alias("total")).select("block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    bases = sizes.withColumn("inside", F.coalesce(F.sum("size").over(so_far), F.lit(0))).join(F.broadcast(blocks), "block").select(
        "rank", (F.col("inside") + F.col("base")).alias("base"))
    in_conversation = Window.partitionBy("rank").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    placed = (owned.join(bases, "rank").withColumn("start", F.col("base") + F.coalesce(F.sum("length").over(in_conversation), F.lit(0)))
              .checkpoint())
    # What a conversation adds stands in one piece, so its turns differ only in how much of that piece they attend to.
    shared = _shared_stretches(paths, placed)
    own = F.struct(F.coalesce("own_from", "base").alias("start"), F.col("start").alias("end"))
    before = F.coalesce("before", F.array().cast(STRETCHES))
    nodes = placed.join(shared, "rank", "left").select(
        "node", "start", "length", (F.coalesce("shared_length", F.lit(0)) + F.col("start") - F.col("base")).alias("position"),
        F.when(own["start"] < own["end"], F.concat(before, F.array(own))).otherwise(before).alias("attends"), "formatted",
        (F.col("role") == "assistant").alias("trained"))
    return nodes, paths.select(F.col("conv").alias(conv_col), "depth", "node")


def _shared_stretches(paths: DataFrame, placed: DataFrame) -> DataFrame:
    """Per conversation that adds turns to others' beginnings: what those beginnings cover in the stream.

    ``before`` has their stretches in ascending order, adjoining ones made one. A last one that adjoins
    the conversation's own piece is left out, and ``own_from`` is its start.
    """
    adds = placed.groupBy("rank").agg(F.min("depth").alias("n_shared"), F.min("base").alias("base")).where("n_shared > 0")
    turns = (paths.join(adds, "rank").where("depth < n_shared").select("rank", "base", "node")
             .join(placed.select("node", "start", (F.col("start") + F.col("length")).alias("end")), "node"))
    in_order = Window.partitionBy("rank").orderBy("start")
    opens = F.coalesce(F.lag("end").over(in_order) != F.col("start"), F.lit(True)).cast("long")
    stretches = (turns.withColumn("opens", opens)
                 .withColumn("stretch", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("rank", "base", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    adjoins = F.col("end") == F.col("base")
    return stretches.groupBy("rank").agg(
        F.sum(F.col("end") - F.col("start")).alias("shared_length"), F.max(F.when(adjoins, F.col("start"))).alias("own_from"),
        F.array_sort(F.collect_list(F.when(~adjoins, F.struct("start", "end")))).cast(STRETCHES).alias("before"))


def read_back(nodes: DataFrame, paths: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Every conversation parsed from the stream: turns (role, text, trained), formatted_chars and layout.

    ``layout`` has a digest per turn of its place in the stream, its position and what it attends to.
    """
    text = F.col("formatted")
    attended = F.array_join(F.transform("attends", lambda a: F.concat_ws("-", a["start"], a["end"])), ",")
    layout = F.sha2(F.concat_ws(" ", "start", "position", attended), 256)
    parsed = nodes.select("node", "length", layout.alias("layout"), F.struct(
        unescape(F.regexp_extract(text, r"(?s)^### ((?:[^\\:]++|\\.)*+): ", 1)).alias("role"),
        unescape(F.regexp_extract(text, r"(?s)^### (?:[^\\:]++|\\.)*+: (.*)</turn>\n$", 1)).alias("text"), "trained").alias("turn"))
    return (paths.join(parsed, "node").groupBy(conv_col)
            .agg(F.array_sort(F.collect_list(F.struct("depth", "turn", "layout"))).alias("steps"), F.sum("length").alias("formatted_chars"))
            .select(conv_col, F.col("steps.turn").alias("turns"), "formatted_chars", F.col("steps.layout").alias("layout")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation read back from the tree: counts and digests of its turns, its trained text and its layout."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["text"]), "")
    return read_back(*prefix_tree(conversations)).withColumn("loss", loss).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
        F.sha2(F.array_join("layout", "\n"), 256).alias("layout_sha256"))
