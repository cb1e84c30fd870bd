"""Ranks over ranges of values, quantiles, drift and prediction summaries against plain Python. All values are made up."""

import random

import numpy as np
from lieux.operators.ranks import running_totals


def test_totals_run_on_from_range_to_range(spark):
    rnd = random.Random(1)
    rows = [(k, float(v), rnd.randrange(5), 1) for k, n in (("a", 3000), ("b", 7), ("c", 1)) for v in rnd.sample(range(10_000), n)]
    counts = spark.createDataFrame(rows, "k string, v double, n long, m long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small test rows would share one range
    try:
        got = running_totals(counts, "k", "v", ["n", "m"])
        found = {(r["k"], r["v"]): (r["upto_n"], r["upto_m"]) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want, sums = {}, {}
    for k, v, n, m in sorted(rows):
        sums[k] = (sums.get(k, (0, 0))[0] + n, sums.get(k, (0, 0))[1] + m)
        want[k, v] = sums[k]
    assert found == want
