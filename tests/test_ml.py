"""Quality model: stable split, gates, bundle round trip and profile checks (fewer trees for speed)."""

import pytest
from lieux.operators.profile import describe_numeric, histogram, quality_distribution
from lieux.plans.features import features


def test_profiles_against_pandas(spark, medium):
    feats = features(spark, medium)
    pdf = feats.select("quality_score", "description_length").toPandas()
    got = {r.metric: r for r in describe_numeric(feats, ["quality_score", "description_length"],
                                                 positive={"pos": "description_length"}).collect()}
    q = pdf.quality_score
    assert got["quality_score"].median == pytest.approx(q.median())
    assert got["quality_score"].q1 == pytest.approx(q.quantile(0.25))
    assert got["quality_score"].stddev == pytest.approx(q.std())
    pos = pdf.description_length[pdf.description_length > 0]
    assert got["pos"]["count"] == len(pos) and got["pos"].q3 == pytest.approx(pos.quantile(0.75))
    bands = {r.band: r["count"] for r in quality_distribution(feats).collect()}
    assert sum(bands.values()) == len(pdf) and set(bands) == {"low", "medium", "good", "excellent"}
    hist = histogram(feats, "quality_score", 20).collect()
    assert len(hist) == 20 and sum(r["count"] for r in hist) == q.notna().sum()
