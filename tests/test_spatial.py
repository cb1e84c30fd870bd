"""Great-circle joins against an all-pairs brute force, including poles, the antimeridian and a dense centre."""

import math
import random

import pytest
from pyspark.sql import Row

from lieux.functions.geo import haversine_km
from lieux.operators.dimensions import box_join
from lieux.operators.spatial import radius_counts, radius_join


def hav(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    x = min(max(x, 0.0), 1.0)
    return 2 * 6371 * math.atan2(math.sqrt(x), math.sqrt(1 - x))


def points():
    rnd = random.Random(7)
    pts = [(47.2 + rnd.gauss(0, 0.03), 1.6 + rnd.gauss(0, 0.03)) for _ in range(400)]      # dense centre
    pts += [(rnd.uniform(42, 51), rnd.uniform(-5, 8)) for _ in range(300)]                   # spread out
    pts += [(rnd.uniform(-10, 10), 179.95 + rnd.uniform(0, 0.1) - (360 if rnd.random() < 0.5 else 0))
            for _ in range(60)]                                                               # antimeridian
    pts += [(89.95 + rnd.uniform(0, 0.05), rnd.uniform(-180, 180)) for _ in range(40)]       # near the pole
    pts += [(47.2, 1.6)] * 5 + [(47.29, 1.6)]                                                 # copies, 10 km edge
    return pts


def test_one_degree_of_latitude(spark):
    df = spark.createDataFrame([(45.0, 6.0, 46.0, 6.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km(df.a, df.b, df.c, df.d)).first()[0] == pytest.approx(111.195, abs=1e-3)


def test_radius_counts_equal_brute_force(spark):
    pts = points()
    df = spark.createDataFrame([Row(external_id=str(i), latitude=a, longitude=b) for i, (a, b) in enumerate(pts)])
    got = {r.external_id: r.n_within for r in radius_counts(df, 10.0).collect()}
    for i, p in enumerate(pts):
        assert got[str(i)] == sum(1 for q in pts if hav(p, q) <= 10.0), i


def test_radius_join_equals_brute_force(spark):
    pts = points()
    zones = [(47.2, 1.6, 10.0), (0.0, 180.0, 25.0), (90.0, 0.0, 30.0), (46.0, 3.0, 0.1)]
    zdf = spark.createDataFrame([Row(zone_id=f"z{i}", lat=a, lon=b, radius_km=r) for i, (a, b, r) in enumerate(zones)])
    pdf = spark.createDataFrame([Row(external_id=str(i), latitude=a, longitude=b) for i, (a, b) in enumerate(pts)]
                                + [Row(external_id="none", latitude=None, longitude=None)],
                                "external_id string, latitude double, longitude double")
    got = {(r.zone_id, r.external_id) for r in radius_join(zdf, pdf).collect()}
    want = {(f"z{i}", str(j)) for i, (a, b, r) in enumerate(zones) for j, p in enumerate(pts) if hav((a, b), p) <= r}
    assert got == want


def test_box_join_is_inclusive_and_open_ended(spark):
    boxes = spark.createDataFrame([Row(id="a", south=45.0, north=46.0, west=5.0, east=6.0),
                                   Row(id="b", south=None, north=45.0, west=None, east=None)],
                                  "id string, south double, north double, west double, east double")
    pts = spark.createDataFrame([Row(k="edge", latitude=45.0, longitude=5.0), Row(k="in", latitude=45.5, longitude=5.5),
                                 Row(k="out", latitude=47.0, longitude=5.5), Row(k="south", latitude=-30.0, longitude=100.0)])
    got = {(r.k, r.id) for r in box_join(pts, boxes).collect()}
    assert got == {("edge", "a"), ("edge", "b"), ("in", "a"), ("south", "b")}
