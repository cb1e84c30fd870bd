"""Uniform shuffle of a table into shards of exact size.

How many rows each part of the table sends to each shard is drawn first, as a matrix of hypergeometric
counts whose rows and columns add up exactly. Then each part deals its rows out in a random order, and
each shard puts what it got into a random order. No step sorts or counts the whole table in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lieux.session import shared_dir

PART_ROWS = 1_000_000


def hypergeometric(random: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls are good, drawn from ``good`` and ``bad`` ones without putting any back.

    Works for any number of balls: chances follow from their ratios, outwards from the likeliest count. Counts more
    than twelve standard deviations away are as good as impossible.
    """
    total = good + bad
    likeliest = (drawn + 1) * (good + 1) // (total + 2)
    reach = 30 + int(12 * (drawn * (good / max(total, 1)) * (bad / max(total, 1))) ** 0.5)
    k = np.arange(max(0, drawn - bad, likeliest - reach), min(drawn, good, likeliest + reach) + 1)
    at = k[:-1].astype(float)
    steps = np.log((good - at) * (drawn - at)) - np.log((at + 1) * (bad - drawn + at + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(chances, random.random() * chances[-1], "right")])


def communication_matrix(parts: list[int], n_shards: int, seed: int) -> np.ndarray:
    """(parts, shards) counts of a uniform shuffle: rows add up to ``parts``, shards differ by one at most."""
    random = np.random.default_rng(seed)
    total = sum(parts)
    room = [total // n_shards + (j < total % n_shards) for j in range(n_shards)]
    out = np.zeros((len(parts), n_shards), dtype=np.int64)
    for i, left in enumerate(parts):
        rest = sum(room)
        for j in range(n_shards):
            rest -= room[j]
            out[i, j] = sent = hypergeometric(random, room[j], rest, left)
            room[j] -= sent
            left -= sent
    return out


def shuffle_into_shards(rows: DataFrame, id_col: str, n_shards: int, seed: int = 11) -> DataFrame:
    """``rows`` with shard (from 0) and slot (the row's place in its shard, from 0, without gaps).

    Rows are told apart by ``id_col``, whose values should be distinct; equal or null ids are dealt in
    an order of their other columns. The same rows and seed give the same result. Shard sizes differ by
    one at most; an empty table gives an empty result. Columns named like the result's are replaced.
    """
    shared_dir(rows.sparkSession)  # so that a checkpoint folder is set
    rows = rows.drop("shard", "slot", "_part", "_key", "_cell", "_ends", "_before")
    n_parts = 32 + rows.count() // PART_ROWS
    part = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(n_parts)).cast("int")
    counts = {r["_part"]: r["count"] for r in rows.select(part.alias("_part")).groupBy("_part").count().collect()}
    ends = communication_matrix([counts.get(i, 0) for i in range(n_parts)], n_shards, seed).cumsum(axis=1)
    plan = rows.sparkSession.createDataFrame([(i, row.tolist()) for i, row in enumerate(ends)], "_part int, _ends array<long>")
    ties = [F.xxhash64(*rows.columns)]
    local = Window.partitionBy("_part").orderBy(F.xxhash64(F.lit(seed + 1), id_col), *ties)
    sent = (rows.withColumn("_part", part).withColumn("_place", F.row_number().over(local)).join(F.broadcast(plan), "_part")
            .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))))
            .withColumn("_key", F.xxhash64(F.lit(seed + 2), id_col))
            .drop("_part", "_place", "_ends").checkpoint())
    # A shard's order is that of the random keys; ranges of keys are numbered apart and then put in line.
    cell = F.floor(F.col("_key") / F.lit(2.0 ** 64 / n_parts)).cast("int")
    sent = sent.withColumn("_cell", cell)
    line = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    before = (sent.groupBy("shard", "_cell").count()
              .select("shard", "_cell", F.coalesce(F.sum("count").over(line), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("shard", "_cell").orderBy("_key", *ties)
    return (sent.withColumn("slot", F.row_number().over(inside)).join(F.broadcast(before), ["shard", "_cell"])
            .select(*rows.columns, "shard", (F.col("slot") - 1 + F.col("_before")).cast("long").alias("slot")))
