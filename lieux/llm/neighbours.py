"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots, nearest first. Vectors that are close order the pivots
alike, so the footrule distance between two orders, summed from pivot inverted files, ranks candidates
without touching their components. The best candidates are then ranked by their true distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256
NEAREST = 32  # pivots that represent a vector
QUERY_BLOCK = 20_000  # queries sent to the tasks at once


def usable(vectors: DataFrame, id_col: str, vector_col: str, length: int | None = None) -> DataFrame:
    """(id, vector) of the vectors that can take part.

    Left out are rows without an id, and vectors that are null or zero, hold null or non-finite
    components, or have another length than most.
    """
    v = F.col("vector")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & v.isNotNull() & F.exists(v, lambda x: x != 0)
        & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    if length is not None:
        return rows.where(F.size("vector") == length)
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    return rows.where(F.size("vector") == (sizes[0]["n"] if sizes else 0))


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    far = (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :NEAREST]


class PivotFiles:
    """Inverted files of one shard: for each pivot, the vectors that have it among their nearest, and its place there."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        flat = orders.reshape(-1)
        by_pivot = np.argsort(flat, kind="stable")
        self.rows, self.places = by_pivot // orders.shape[1], by_pivot % orders.shape[1]
        self.bounds = np.searchsorted(flat[by_pivot], np.arange(n_pivots + 1))
        self.n, self.width = orders.shape

    def saved(self, order: np.ndarray) -> np.ndarray:
        """How far each vector's footrule distance to ``order`` lies below that of one with no pivot in common."""
        out = np.zeros(self.n)
        for place, pivot in enumerate(order):
            a, b = self.bounds[pivot], self.bounds[pivot + 1]
            there = self.places[a:b]
            out[self.rows[a:b]] += 2 * self.width - place - there - np.abs(there - place)
        return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            share: float = 0.2, least: int = 1000) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank (from 1), id and score.

    ``queries`` has the columns of ``vectors``; a query is never its own neighbour. The score is the
    Euclidean distance in double precision, ties going to the smaller id. Each Arrow batch of vectors is
    a shard of the index; of each shard the ``share`` with the nearest pivot orders, ``least`` vectors at
    the least, is ranked by true distance. Pivots are vectors drawn by a hash of their components.
    """
    rows = usable(vectors, id_col, vector_col)
    drawn = [r["vector"] for r in rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).collect()]
    asked = usable(queries, id_col, vector_col, len(drawn[0]) if drawn else 0)
    found = None
    n_blocks = 1 + asked.count() // QUERY_BLOCK
    for block in range(n_blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).collect()
        data = vectors.sparkSession.sparkContext.broadcast((np.array(drawn), [r["id"] for r in part], np.array([r["vector"] for r in part])))

        def run(batches, data=data):
            pivots, names, wanted = data.value
            orders = pivot_order(wanted, pivots) if len(names) else []
            for batch in batches:
                if not batch.num_rows or not len(names):
                    continue
                ids = batch.column(0).to_numpy()
                points = batch.column(1).flatten().to_numpy().reshape(len(ids), -1)
                by_id = np.argsort(ids, kind="stable")
                ids, points = ids[by_id], points[by_id]
                files = PivotFiles(pivot_order(points, pivots), len(pivots))
                size = min(len(ids), max(least, int(share * len(ids))))
                out = []
                for name, order, query in zip(names, orders, wanted, strict=True):
                    near = np.sort(np.argsort(-files.saved(order), kind="stable")[:size])
                    near = near[ids[near] != name]
                    far = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
                    best = np.argsort(far, kind="stable")[:k]
                    out.append((np.full(len(best), name), ids[near[best]], far[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["query_id", "id", "score"])

        made = rows.mapInArrow(run, "query_id long, id long, score double")
        found = made if found is None else found.unionByName(made)
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
