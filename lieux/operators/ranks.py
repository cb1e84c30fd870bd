"""Running totals over sorted values, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lieux.session import shared_dir


def running_totals(counts: DataFrame, key: str, value: str, columns: list[str]) -> DataFrame:
    """``counts`` with ``upto_<column>`` for each of ``columns``: its total over the rows of ``key`` up to ``value``.

    ``counts`` has one row for each key and value. Rows are dealt out by ranges of values; each range is added up by
    itself and carries on from the totals of the ranges before it, so no task sorts all values of a key.
    """
    shared_dir(counts.sparkSession)  # so that a checkpoint folder is set
    ranged = counts.repartitionByRange(key, value).withColumn("range", F.spark_partition_id()).checkpoint()
    line = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    before = ranged.groupBy(key, "range").agg(*(F.sum(c).alias(c) for c in columns)).select(
        key, "range", *(F.coalesce(F.sum(c).over(line), F.lit(0)).alias(f"before_{c}") for c in columns))
    inside = Window.partitionBy(key, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(before, [key, "range"]).select(
        *counts.columns, *((F.sum(c).over(inside) + F.col(f"before_{c}")).alias(f"upto_{c}") for c in columns))
