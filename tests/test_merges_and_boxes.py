"""Rules that must hold whatever the size or state of the tables: merges, box joins, trips, JSON text."""

import datetime as dt

from pyspark.sql import functions as F

from lieux.functions import jsonfields as J
from lieux.operators import catalog
from lieux.operators.dimensions import box_join


def test_box_join_equals_brute_force_with_open_ended_boxes(spark):
    pts = [(i, lat, lon) for i, (lat, lon) in enumerate(
        (a, b) for a in (-95.0, -90.0, 0.0, 45.5, 46.0, 90.0, 95.0) for b in (-180.0, -0.5, 0.0, 6.0, 180.0, 200.0))]
    boxes = [("open", None, None, None, None), ("north", 46.0, None, None, None), ("small", 45.0, 46.0, -0.5, 6.0),
             ("east", None, None, 6.0, None), ("turned", 46.0, 45.0, 0.0, 1.0), ("beyond", 92.0, 99.0, None, None)]
    got = box_join(spark.createDataFrame(pts, "id int, latitude double, longitude double"),
                   spark.createDataFrame(boxes, "name string, south double, north double, west double, east double"))
    want = {(i, n) for i, lat, lon in pts for n, s, t, w, e in boxes
            if (s is None or lat >= s) and (t is None or lat <= t) and (w is None or lon >= w) and (e is None or lon <= e)}
    rows = [(r["id"], r["name"]) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_merge_keeps_columns_that_the_feed_lacks(spark):
    target = spark.createDataFrame([("a", "old", 45.0, 6.0, "https://map/a", None), ("b", "stays", 45.0, 6.0, "https://map/b", None)],
                                   "external_id string, name string, latitude double, longitude double, gmaps_url string, territory_id string")
    feed = spark.createDataFrame([("a", "older", 45.0, 6.0, 1, 1), ("a", None, 45.0, 6.0, 2, 1), ("c", "new", 45.0, 6.0, 1, 2)],
                                 "external_id string, name string, latitude double, longitude double, page long, pos int")
    areas = spark.createDataFrame([("t1", True, 44.0, 46.0, 5.0, 7.0)],
                                  "id string, active boolean, south double, north double, west double, east double")
    got = {r["external_id"]: (r["name"], r["gmaps_url"], r["territory_id"]) for r in catalog.upsert_pois(target, feed, areas).collect()}
    assert got == {"a": (None, "https://map/a", "t1"), "b": ("stays", "https://map/b", "t1"), "c": ("new", None, "t1")}


def test_text_after_a_json_value_is_not_json(spark):
    texts = ['3 Vallees', '"abc" def', '"abc"', "{}", "[1, 2]", "1, 2", "1] x", "", "null", '{"a": 1} ', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.to_json(J.parse("t"))).collect()]
    assert got == [None, None, '"abc"', "{}", "[1,2]", None, None, None, "null", '{"a":1}', None]


def test_links_are_wanted_for_every_poi_without_one(spark):
    rows = spark.createDataFrame([("a", None, None), ("b", "https://x", "https://y"), ("c", "http://x", "https://y")],
                                 "external_id string, gmaps_url string, apple_url string")
    assert {r[0] for r in catalog.needs_links(rows, limit=None).select("external_id").collect()} == {"a", "c"}
    assert "Limit" not in catalog.needs_links(rows, limit=None)._jdf.queryExecution().toString()
