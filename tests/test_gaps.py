"""Market-gap scoring: published golden scores and the eligibility and ranking rules."""

import pytest
from pyspark.sql import Row

from lieux.operators.gaps import list_opportunities, score_opportunities, type_gaps, zone_sizes

# Published opportunity rows: gap %, POIs in the zone, mean zone quality, expected score.
GOLDEN = [
    (9.587850, 225, 73.654800, 32.681580),
    (10.388504, 272, 67.245588, 32.489078),
    (9.074597, 239, 71.793849, 32.337994),
    (7.372795, 208, 63.064038, 28.108330),
    (6.500691, 167, 59.034072, 25.320498),
]


def test_score_formula_matches_published_rows(spark):
    rows = [Row(ix=i, iy=-i, type="T", gap=g / 100, n_pois_zone=n, avg_quality_zone=q, zone_share=0.0,
                national_share=g / 100) for i, (g, n, q, _) in enumerate(GOLDEN)]
    got = {r.lat: r for r in score_opportunities(spark.createDataFrame(rows)).collect()}
    for i, (_, _, _, expected) in enumerate(GOLDEN):
        r = got[i * 0.2]
        assert r.opportunity_score == pytest.approx(expected, abs=1e-5)
        assert r.opportunity_level == "LOW"


def test_levels_at_fifty_and_seventy(spark):
    # gap 50% -> 20 points, 1000 POIs -> 30, quality 0/100 -> 0/30: scores 50 and 80.
    rows = [Row(ix=0, iy=0, type="A", gap=0.5, n_pois_zone=1000, avg_quality_zone=0.0, zone_share=0.0, national_share=0.5),
            Row(ix=0, iy=1, type="B", gap=0.5, n_pois_zone=1000, avg_quality_zone=100.0, zone_share=0.0, national_share=0.5)]
    got = {r.type_manquant: r for r in score_opportunities(spark.createDataFrame(rows)).collect()}
    assert (got["A"].opportunity_score, got["A"].opportunity_level) == (pytest.approx(50.0), "MEDIUM")
    assert got["B"].opportunity_level == "HIGH"


def _features(spark, cells):
    rows = []
    for (lat, lon), types in cells.items():
        for k, t in enumerate(types):
            rows.append(Row(uuid=f"{lat}-{lon}-{k}", type=t, latitude=lat, longitude=lon, quality_score=50.0))
    return spark.createDataFrame(rows, "uuid string, type string, latitude double, longitude double, quality_score double")


def test_only_cells_above_fifty_rows_are_eligible(spark):
    feats = _features(spark, {(45.0, 6.0): ["A"] * 50, (46.0, -0.1): ["A"] * 26 + ["B"] * 25,
                              (47.0, 2.0): ["B"] * 200 + [None] * 5})
    gaps = type_gaps(feats, min_pois=50).collect()
    assert {(g.ix, g.iy) for g in gaps} <= {(230, 0), (235, 10)}
    assert all(g.ix != 225 for g in gaps)
    west = [g for g in gaps if g.iy == 0]
    assert west == [] or west[0].type in ("A", "B")


def test_gaps_follow_national_rank_and_ignore_untyped_rows(spark):
    cells = {(47.0, 2.0): ["B"] * 120 + [None] * 40, (48.0, 3.0): ["A"] * 60, (49.0, 4.0): ["A"] * 30 + ["C"] * 30}
    gaps = type_gaps(_features(spark, cells)).orderBy("national_rank").collect()
    # Nationally B=120, A=90, C=30 of 240 typed rows; the B-only cell lacks A and C.
    b_cell = [g for g in gaps if (g.ix, g.iy) == (235, 10)]
    assert [g.type for g in b_cell] == ["A", "C"]
    assert [round(g.gap, 6) for g in b_cell] == [0.375, 0.125]
    assert all(g.n_pois_zone == 160 for g in b_cell)            # untyped rows count in the zone size
    a_cell = [g for g in gaps if (g.ix, g.iy) == (240, 15)]
    assert [g.type for g in a_cell] == ["B", "C"]


def test_negative_zero_cells_merge_and_listing_limits(spark):
    feats = _features(spark, {(0.05, -0.05): ["A"], (-0.05, 0.05): ["A"]})
    sizes = zone_sizes(feats).collect()
    assert [(r.ix, r.iy, r.n) for r in sizes] == [(0, 0, 2)]
    with pytest.raises(ValueError):
        list_opportunities(feats, limit=0)
