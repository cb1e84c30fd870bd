"""Credentials in documents, judged by who else has them.

Every candidate is hashed, and its hash is counted over the whole corpus by distinct repositories and
owners. A value that many owners have is an example that was copied around; one that a single owner
has and that looks random may be live. All steps are DataFrame expressions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lieux.llm import textmap
from lieux.session import shared_dir


@dataclass(frozen=True)
class Kind:
    """``pattern`` finds matches; ``quick`` is a test that every text with a valid match passes."""

    name: str
    pattern: str
    quick: str
    value: int = 0  # group that holds the secret
    least: int = 1  # characters the secret has at least
    layout: str = ""  # what stands between the secret's lines and is no part of it
    harmless: str = ""  # values of this look are no credentials


_ASSIGN = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

_KEY_BEGIN = "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
_KEY_END = "-----END [A-Z ]{0,20}PRIVATE KEY-----"
# Between a key's lines: line ends, also escaped ones, and what quotes or comments put around a line.
_KEY_LAYOUT = r"""(?:\\[nrt]|[\s"',>#*])"""
# All up to the next boundary if that ends a key, else the header fields and base64 lines that follow.
_KEY_CLOSED = rf"[^-]*+(?:-(?!----)[^-]*+)*+(?={_KEY_END})"
_KEY_OPEN = (rf"(?:{_KEY_LAYOUT}*+[A-Z][A-Za-z-]{{1,30}}+:\x20[^\r\n\\]*+)*+(?:{_KEY_LAYOUT}*+[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++"
             rf"(?:{_KEY_LAYOUT}++[A-Za-z0-9+/]{{1,15}}+={{0,2}}+(?=[\r\n\\]|\z))?+")

KINDS = [
    Kind("assign", rf"(?i:{_ASSIGN}([A-Za-z0-9+/_.=-]+))", rf"(?i:{_ASSIGN}[A-Za-z0-9+/_.=-]{{8}})", 1, 8),
    Kind("access", "AKIA[A-Z0-9]{12,}", "AKIA[A-Z0-9]{12}"),
    # Without a name before them, values as long as a common digest are checksums.
    Kind("hex", "[0-9a-f]{32,}", "[0-9a-f]{32}", harmless=r"^(?:.{32}|.{40}|.{56}|.{64}|.{96}|.{128})$"),
    Kind("github", "gh[pousr]_[A-Za-z0-9]{36,}", "gh[pousr]_[A-Za-z0-9]{36}"),
    Kind("private_key", f"{_KEY_BEGIN}({_KEY_CLOSED}|{_KEY_OPEN})(?:{_KEY_END})?", _KEY_BEGIN, 1, 1, _KEY_LAYOUT),
]
EXAMPLE_OWNERS = 3
SPANS = "array<struct<start:bigint,kind:int,end:bigint,secret:string,random:boolean>>"


def looks_random(value: Column) -> Column:
    """Whether ``value`` mixes small letters, capitals and digits, two kinds at least, and repeats few characters for its length."""
    classes = sum((value.rlike(c).cast("int") for c in ("[a-z]", "[A-Z]", "[0-9]")), F.lit(0))
    distinct = F.size(F.array_distinct(F.split(value, "")))
    return (classes >= 2) & (distinct >= 0.6 * F.least(F.length(value), F.lit(16)))


def spans_of(text: Column, kind: Kind, number: int) -> Column:
    """(start, kind, end, secret hash, whether it looks random) of the leftmost matches that do not overlap, in code points."""
    # Each find takes what lies before the next match too, and the last one takes the rest of the text.
    whole = F.lit(rf"(?s)(.*?)(?:({kind.pattern})|\z)")
    steps = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"), F.regexp_extract_all(text, whole, F.lit(2)).alias("hit"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + F.length(step["gap"])
        end = start + F.length(step["hit"])
        secret = F.regexp_extract(step["hit"], kind.pattern, kind.value)
        secret = F.regexp_replace(secret, kind.layout, "") if kind.layout else secret
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), F.sha2(secret, 256).alias("secret"),
                        (looks_random(secret) & ~secret.rlike(kind.harmless) if kind.harmless else looks_random(secret)).alias("random"))
        found = F.when((F.length(step["hit"]) > 0) & (F.length(secret) >= kind.least), F.concat(done["spans"], F.array(span)))
        return F.struct(end.alias("at"), found.otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    found = F.aggregate(steps, start, add, lambda done: done["spans"])
    return F.when(text.rlike(kind.quick), found).otherwise(none)


def candidates(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` and spans, ordered by start and kind. A null text has none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(*(spans_of(text, kind, i) for i, kind in enumerate(KINDS)))
    return docs.select(*keep, F.array_sort(found).alias("spans"))


def ownership(found: DataFrame, repository_col: str, owner_col: str) -> DataFrame:
    """Per secret: the distinct repositories and owners that have it, over all documents."""
    return (found.select(F.explode("spans.secret").alias("secret"), F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"))
            .groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("secret", "owner").agg(F.count("*").alias("n"))
            .groupBy("secret").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners")))


def scan(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text", repository_col: str = "doc_id",
         owner_col: str = "source") -> DataFrame:
    """Columns ``keep`` of every document, then spans (start, kind, end, secret, random), n_live, n_copied and examples.

    A secret that ``EXAMPLE_OWNERS`` or more owners have is a copied example; of the others, those that look random
    count as live. Placeholders and checksums are neither, but have spans.
    Rows without an owner belong to one unnamed owner. Every row is judged by its own spans, so ids may
    be missing or repeated. A null or empty text has no spans.
    """
    spark = docs.sparkSession
    named = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).alias("text"), F.col(repository_col).cast("string").alias("repository"),
                        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"))
    # Written once, so that a row keeps its number.
    folder = f"{shared_dir(spark)}/secrets-{uuid.uuid4().hex}"
    candidates(named, ["kept", "repository", "owner"]).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    found = spark.read.parquet(folder)
    copied = ownership(found, "repository", "owner").select("secret", (F.col("n_owners") >= EXAMPLE_OWNERS).alias("copied"))
    judged = (found.select("row", F.explode("spans").alias("span")).select("row", "span.secret", "span.random").join(copied, "secret")
              .groupBy("row").agg(F.count_if("copied").alias("n_copied"), F.count_if(~F.col("copied") & F.col("random")).alias("n_live"),
                                  F.collect_set(F.when(F.col("copied"), F.col("secret"))).alias("examples")))
    spans, n_live, n_copied, examples = (textmap.fresh_name(docs, n) for n in ("spans", "n_live", "n_copied", "examples"))
    return (found.select("row", "kept", "spans").join(judged, "row", "left")
            .select("kept.*", F.col("spans").alias(spans), F.coalesce("n_live", F.lit(0)).cast("long").alias(n_live),
                    F.coalesce("n_copied", F.lit(0)).cast("long").alias(n_copied),
                    F.coalesce("examples", F.array().cast("array<string>")).alias(examples)))


def joined_spans(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask(text: Column, spans: Column, examples: Column) -> Column:
    """``text`` with every span replaced: ``[example secret]`` for copied ones, ``[secret]`` for all others."""
    def add(done: Column, span: Column) -> Column:
        name = F.when(F.array_contains(examples, span["secret"]), "[example secret]").otherwise("[secret]")
        upto = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.when(span["start"] >= done["at"], F.struct(span["end"].alias("at"), F.concat(done["out"], upto, name).alias("out"))
                      ).otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(spans, start, add, lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
