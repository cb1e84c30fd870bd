"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each document is a set of word shingles. The minima of 128 hash functions make 32 band keys of four
minima each; two documents at similarity 0.8 share a key but for one pair in twenty million. Of every
minimum only two low bits are kept for estimating: signatures are compared by counting bits, and the
estimate is corrected for low bits that agree by chance. What the estimate leaves is confirmed on the
full sets.

Documents with equal sets are one class from the start, so copies never meet each other. Inside a
bucket each class is first compared with one centre, not with every other class. Classes that look
alike make a cluster, and each is confirmed against the cluster's hub, the centre that most of them
resemble best. Where classes of a cluster are still apart afterwards, blocks of them are compared
inside tasks, which return links only; pairs inside a component are never looked at again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lieux.llm import textmap
from lieux.llm.components import connected_components
from lieux.session import shared_dir

BANDS, ROWS = 32, 4
BITS = 2  # low bits kept of each minimum
LANES = 64 // BITS
PACKED = BANDS * ROWS // LANES
BLOCK = 512  # documents per block of a cluster
MARGIN = 5.0  # standard deviations by which an estimate may fall short of the threshold


def _minima(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(texts, functions) minima; every text has at least one hash."""
    seeds = textmap.mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out = np.empty((len(bounds) - 1, BANDS * ROWS), dtype=np.uint64)
    for k in range(BANDS * ROWS):
        out[:, k] = np.minimum.reduceat((hashes ^ seeds[2 * k]) * (seeds[2 * k + 1] | np.uint64(1)), bounds[:-1])
    return out


def _lists(values: np.ndarray) -> pa.Array:
    """Rows of a matrix as an Arrow list column."""
    flat = pa.array(np.ascontiguousarray(values).reshape(-1).view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), flat)


def signatures(docs: DataFrame, id_col: str, text_col: str, n_words: int) -> DataFrame:
    """Per document: n_shingles, a 128-bit fingerprint of its set, band keys and packed low bits."""

    def sign(texts: pa.Array) -> list[pa.Array]:
        sizes, prints, keys, packed = [], [], [], []
        for data, offsets in textmap.pieces(texts):
            hashes, bounds = textmap.distinct(*textmap.shingles(*textmap.words(data, offsets, textmap.NON_SPACE), n_words))
            size = np.diff(bounds)
            full = np.flatnonzero(size)
            p, k, b = (np.zeros((len(size), w), np.uint64) for w in (2, BANDS, PACKED))
            if len(full):
                starts = np.append(bounds[full], len(hashes))
                p[full, 0] = np.add.reduceat(textmap.mix(hashes), starts[:-1])
                p[full, 1] = np.add.reduceat(textmap.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts[:-1])
                minima = _minima(hashes, starts)
                band = np.zeros((len(full), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for r in range(ROWS):
                    band = textmap.mix(band ^ minima[:, r::ROWS])
                k[full] = band
                low = textmap.mix(minima) & np.uint64((1 << BITS) - 1)
                for lane in range(LANES):
                    b[full] |= low[:, lane::LANES] << np.uint64(BITS * lane)
            sizes.append(size), prints.append(p), keys.append(k), packed.append(b)
        prints = np.concatenate(prints).view(np.int64)
        return [pa.array(np.concatenate(sizes).astype(np.int64)), pa.array(prints[:, 0].copy()), pa.array(prints[:, 1].copy()),
                _lists(np.concatenate(keys)), _lists(np.concatenate(packed))]

    longs = T.ArrayType(T.LongType())
    fields = [T.StructField(n, t) for n, t in (("n_shingles", T.LongType()), ("print_a", T.LongType()),
                                               ("print_b", T.LongType()), ("keys", longs), ("bits", longs))]
    return textmap.map_text(docs, text_col, [id_col], fields, sign)


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity from packed low bits: the share of equal lanes, less those equal by chance."""
    chance = 2.0 ** -BITS
    unequal = F.lit(0)
    for i in range(PACKED):
        x = a[i].bitwiseXOR(b[i])
        unequal = unequal + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return (1 - unequal / F.lit(float(BANDS * ROWS)) - chance) / (1 - chance)


def _least_estimate(threshold: float) -> float:
    chance = 2.0 ** -BITS
    equal = threshold + (1 - threshold) * chance
    return threshold - MARGIN * (equal * (1 - equal) / (BANDS * ROWS)) ** 0.5 / (1 - chance)


def _sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    out = []
    for data, offsets in textmap.pieces(texts):
        hashes, bounds = textmap.distinct(*textmap.shingles(*textmap.words(data, offsets, textmap.NON_SPACE), n_words))
        out += np.split(hashes, bounds[1:-1])
    return out


def confirmed(pairs: DataFrame, texts: DataFrame, n_words: int, percent: int, found: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Columns ``found`` of the ``pairs`` (a, b) whose full shingle sets have ``percent`` or more of their union in common.

    ``texts``: id, text.
    """
    # Many pairs may share their b, so its text is joined while the pairs are still narrow.
    both = (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .select(*found, "text_a", "text_b"))

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            shared = np.zeros(batch.num_rows, dtype=bool)
            for i, (x, y) in enumerate(zip(_sets(batch.column(2), n_words), _sets(batch.column(3), n_words), strict=True)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                shared[i] = 100 * common >= percent * (len(x) + len(y) - common)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(shared))

    return both.mapInArrow(run, "a long, b long")


def links_between_blocks(members: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The different components (a, b) of one cluster that a link joins. ``members``: id, cluster, component; ``texts``: id, text.

    The largest component of a cluster and the rest are cut into blocks by a hash of the id. Every
    block of the rest meets every block of its cluster in a task of its own, so the work is the rest
    times the cluster, and a task holds two blocks however large the cluster is.
    """
    parts = members.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    split = (parts.groupBy("cluster").agg(F.max_by("component", "n").alias("main"), F.max("n").alias("n_main"),
                                          F.sum("n").alias("n"), F.count("*").alias("parts")).where("parts > 1")
             .select("cluster", "main", F.ceil((F.col("n") - F.col("n_main")) / BLOCK).alias("rest_blocks"),
                     F.ceil(F.col("n_main") / BLOCK).alias("main_blocks")))
    is_main = F.col("component") == F.col("main")
    blocks = F.when(is_main, F.col("main_blocks")).otherwise(F.col("rest_blocks"))
    last = F.when(is_main, F.col("rest_blocks")).otherwise(F.col("rest_blocks") + F.col("main_blocks")) - 1
    placed = (members.join(split, "cluster")
              .withColumn("block", F.pmod(F.xxhash64("id"), blocks) + F.when(is_main, F.col("rest_blocks")).otherwise(0))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
              .select("id", "component", "block", "cluster", F.least("block", "other").alias("lo"),
                      F.greatest("block", "other").alias("hi")))

    def compare(table: pa.Table) -> pa.Table:
        ids, component, block, lo = (table[c].to_numpy() for c in ("id", "component", "block", "lo"))
        sets = _sets(table["text"].combine_chunks(), n_words)
        size = np.array([len(x) for x in sets])
        right = np.flatnonzero(block != lo) if (block != lo).any() else np.arange(len(ids))
        flat = np.concatenate([sets[i] for i in right])
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], np.repeat(right, size[right])[order]
        joined = set()
        for i in np.flatnonzero(block == lo):
            begin, end = np.searchsorted(flat, sets[i], "left"), np.searchsorted(flat, sets[i], "right")
            count = end - begin
            at = np.repeat(begin - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            common = np.bincount(owner[at], minlength=len(ids))
            near = np.flatnonzero((100 * common >= percent * (size + size[i] - common)) & (component != component[i]))
            joined.update((min(component[i], c), max(component[i], c)) for c in np.unique(component[near]))
        return pa.table({"a": pa.array([a for a, _ in joined], pa.int64()), "b": pa.array([b for _, b in joined], pa.int64())})

    return placed.join(texts, "id").groupBy("cluster", "lo", "hi").applyInArrow(compare, "a long, b long")


def between_components(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``links`` (a, b) with both ends replaced by their components (node, component): one row per pair of components."""
    return (links.join(labels.toDF("a", "to_a"), "a", "left").join(labels.toDF("b", "to_b"), "b", "left")
            .select(F.coalesce("to_a", "a").alias("a"), F.coalesce("to_b", "b").alias("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())


def look_alikes(stars: DataFrame) -> DataFrame:
    """(node, cluster) of all classes in ``stars`` (a, b): what links of look-alikes connect is one cluster.

    Each class first takes its smallest neighbour, so the search runs on one link between such groups, not on all links.
    """
    both = stars.select("a", "b").union(stars.select("b", "a"))
    first = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")).checkpoint()
    rest = connected_components(between_components(stars, first)).toDF("component", "cluster")
    return first.join(rest, "component", "left").select("node", F.coalesce("cluster", "component").alias("cluster")).checkpoint()


def pairs_across_clusters(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, component_a, component_b) of one bucket and different clusters whose signatures look alike.

    ``rows``: key, rep, n_shingles, bits, component, cluster. Similar sets are of similar size, so a bucket is
    split by size, and sets meet only those of their own step and the next.
    """
    step = F.floor(F.log("n_shingles") / F.log(F.lit(100 / percent + 0.01)))
    rows = rows.withColumn("step", step)

    def side(s: str) -> list[Column]:
        return [F.col(c).alias(f"{c}_{s}") for c in ("rep", "n_shingles", "bits", "component", "cluster", "step")]

    left = rows.select("key", *side("a"), F.explode(F.array("step", F.col("step") + 1)).alias("step"))
    near = left.join(rows.select("key", *side("b"), "step"), ["key", "step"])
    smaller, larger = F.least("n_shingles_a", "n_shingles_b"), F.greatest("n_shingles_a", "n_shingles_b")
    return (near.where((F.col("cluster_a") < F.col("cluster_b")) | ((F.col("cluster_a") > F.col("cluster_b")) & (F.col("step_a") < F.col("step_b"))))
            .where(100 * smaller >= percent * larger)
            .where(estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= _least_estimate(percent / 100))
            .select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b"), "component_a", "component_b").distinct())


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_words: int = 5,
                              percent: int = 80) -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest id reachable) and kept.

    Words are runs of anything but ASCII white space, with A-Z lowered. A text of fewer than
    ``n_words`` words is one shingle; a null or blank text has none and is linked with nothing.
    Ids are integers and name one text each; a row without an id gets a component of its own (null)
    and is kept. Exact copies and copies of copies share a component. Extra columns are not read.
    """
    shared_dir(docs.sparkSession)  # so that a checkpoint folder is set
    signed = signatures(docs, id_col, text_col, n_words).withColumnRenamed(id_col, "id").checkpoint()
    same_set = ["n_shingles", "print_a", "print_b"]
    classes = (signed.where("n_shingles > 0 and id is not null").groupBy(*same_set)
               .agg(F.min("id").alias("rep"), F.first("keys").alias("keys"), F.first("bits").alias("bits")).checkpoint())
    banded = classes.select("rep", F.explode("keys").alias("key"))
    # The centre is the class whose id, mixed with the key, is smallest: another one in each bucket.
    buckets = (banded.groupBy("key").agg(F.min(F.col("rep").bitwiseXOR(F.col("key"))).alias("least"), F.count("*").alias("n"))
               .where("n > 1").select("key", F.col("least").bitwiseXOR(F.col("key")).alias("centre")))
    shared = banded.join(buckets, "key").select("rep", "key", "centre").checkpoint()
    # Only classes that share a bucket are looked at again, so most signatures and texts are shuffled once at the most.
    mates = shared.select("rep").distinct().checkpoint()
    bits = classes.select("rep", "n_shingles", "bits").join(mates, "rep").checkpoint()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(mates.toDF("id"), "id").checkpoint()
    least = _least_estimate(percent / 100)

    pairs = shared.where("rep <> centre").select(F.col("rep").alias("a"), F.col("centre").alias("b")).distinct()
    stars = (pairs.join(bits.select(F.col("rep").alias("a"), F.col("bits").alias("bits_a")), "a")
             .join(bits.select(F.col("rep").alias("b"), F.col("bits").alias("bits_b")), "b")
             .select("a", "b", estimated_similarity(F.col("bits_a"), F.col("bits_b")).alias("estimate"))
             .where(F.col("estimate") >= least).checkpoint())
    clusters = look_alikes(stars)
    best = stars.groupBy("a").agg(F.max_by("b", "estimate").alias("node")).groupBy("node").agg(F.count("*").alias("n"))
    hubs = best.join(clusters, "node").groupBy("cluster").agg(F.max_by("node", F.struct("n", "node")).alias("b"))
    spokes = clusters.join(hubs, "cluster").where("node <> b").select(F.col("node").alias("a"), "b")
    linked = confirmed(spokes, texts, n_words, percent)
    placed = (bits.join(clusters.withColumnRenamed("node", "rep"), "rep", "left").join(linked.toDF("rep", "hub"), "rep", "left")
              .select("rep", "n_shingles", "bits", F.coalesce("hub", "rep").alias("component"), F.coalesce("cluster", "rep").alias("cluster"))
              .checkpoint())
    joined = links_between_blocks(placed.select(F.col("rep").alias("id"), "cluster", "component"), texts, n_words, percent)
    # A bucket's centre may resemble none of two classes that resemble each other.
    marked = shared.select("rep", "key").join(placed, "rep")
    mixed = marked.groupBy("key").agg(F.min("cluster").alias("lo"), F.max("cluster").alias("hi")).where("lo < hi")
    rest = pairs_across_clusters(marked.join(mixed.select("key"), "key").checkpoint(), percent).checkpoint()
    joined = joined.union(confirmed(rest, texts, n_words, percent, ("component_a", "component_b")))
    merged = connected_components(joined)
    moved = (placed.select("rep", "component").join(merged.toDF("component", "merged"), "component", "left")
             .select("rep", F.coalesce("merged", "component").alias("group")))
    names = moved.groupBy("group").agg(F.min("rep").alias("component"))
    moved = moved.join(names, "group").select("rep", "component")
    classes = (classes.select(*same_set, "rep").join(moved, "rep", "left")
               .select(*same_set, F.coalesce("component", "rep").alias("component_id")))
    return (signed.select("id", *same_set).join(classes, same_set, "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
