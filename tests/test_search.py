"""Gram-indexed substring search against a plain-Python scan."""

import random

from pyspark.sql import functions as F

from lieux.operators.catalog import _docs_by_gram, contains_top_k


def test_contains_top_k_brute_force(spark):
    rng = random.Random(5)
    words = ["château", "Mont", "lac", "de", "la", "Église", "ferme", "vélo", "plage", "a", "chât"]
    docs = []
    for i in range(300):
        name = " ".join(rng.choice(words) for _ in range(rng.randint(0, 3))) if i % 17 else None
        desc = " ".join(rng.choice(words) for _ in range(rng.randint(0, 12))) if i % 11 else None
        docs.append((f"t{i % 3}", f"p{i:04d}", name, desc))
    needles = [(f"t{j % 3}", n) for j, n in enumerate(
        ["CHÂTEAU", "lac de", "de", "", "a", "zz", "mont lac", "église ferme", "x" * 50, "vélo", "de", None,
         "plage plage", "château mont"])]
    ndf = spark.createDataFrame(needles, "territory_id string, needle string")
    ddf = spark.createDataFrame(docs, "territory_id string, external_id string, name string, description string")
    got = {}
    for r in contains_top_k(ndf, ddf, "territory_id", "external_id", ["name", "description"], 4).collect():
        got.setdefault((r.territory_id, r.needle), []).append(r.external_id)
    want = {}
    for g, n in needles:
        if n is None:
            continue
        hits = sorted(k for dg, k, nm, de in docs if dg == g and any(
            f is not None and n.lower() in f.lower() for f in (nm, de)))
        if hits:
            want[(g, n.lower())] = hits[:4]
    assert {k: sorted(v) for k, v in got.items()} == want


def test_only_grams_that_a_needle_uses_become_rows(spark):
    docs = spark.createDataFrame([("t0", "p0", "vieux château"), ("t0", "p1", "lac"), ("t1", "p2", "château")], "g string, k string, text string")
    wanted = spark.createDataFrame([("t0", "châ"), ("t0", "lac"), ("t0", "zzz"), ("t2", "eau")], "g string, _g string")
    got = _docs_by_gram(docs, F.col("text"), wanted, "g", "k", 3)
    assert sorted(map(tuple, got.collect())) == [("t0", "p0", "châ"), ("t0", "p1", "lac")]
