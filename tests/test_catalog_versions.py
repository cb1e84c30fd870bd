"""Catalog deliveries, their links and their change log. All catalog objects are made up."""

import os

from lieux.operators import catalog

ROW = ("external_id string, name string, description string, type string, latitude double, longitude double, last_update string, "
       "city string, page long, pos int")
BOX = "id string, active boolean, north double, south double, east double, west double"


def poi(id_, name, page, lat=None, description=None, city=None):
    return (id_, name, description, "Museum", lat, None if lat is None else 2.0, "2024", city, page, 0)


def files(folder):
    return sorted(os.path.join(d, f) for d, _, found in os.walk(folder) for f in found)


def test_deliveries_keep_links_and_fill_missing_ones(spark, tmp_path):
    base = str(tmp_path / "snapshot")
    boxes = spark.createDataFrame([("t", True, None, None, None, None)], BOX)
    first = spark.createDataFrame([poi("1", "Old Name", 0, 45.0), poi("1", "Name", 1, 45.0), poi("2", None, 0), poi("3", "Lac", 0, 44.5, "by the lake")], ROW)
    second = spark.createDataFrame([poi("1", "New Name", 5, 46.0), poi("2", "Found", 5, city="Tours"), poi("4", "", 5), poi("3", "Lac", 6)], ROW)

    def run(delivery, number, **options):
        return tuple(catalog.refresh_snapshot(spark, base, delivery, number, boxes, **options).first())

    def links():
        rows = catalog.read_latest_snapshot(spark, base).collect()
        return {r["external_id"]: (r["name"], r["description"], r["gmaps_url"] and r["gmaps_url"].split("=")[-1], r["apple_url"] and r["apple_url"].split("?q=")[-1],
                                   r["links_from"]) for r in rows}
    assert run(first, 1, dry_run=True) == (1, 3, 2, 1) and files(tmp_path) == []
    assert run(first, 1) == (1, 3, 2, 1)
    assert links() == {"1": ("Name", None, "Name", "Name&ll=45.0,2.0", 1), "2": (None, None, None, None, None),
                       "3": ("Lac", "by the lake", "44.5,2.0", "Lac&ll=44.5,2.0", 1)}
    before = files(tmp_path)
    assert run(second, 2, dry_run=True) == (2, 2, 1, 1) and files(tmp_path) == before
    assert run(second, 2) == (2, 2, 1, 1)
    both = {"1": ("New Name", None, "Name", "Name&ll=45.0,2.0", 1), "2": ("Found", None, "Found+Tours", "Found+Tours", 2),
            "3": ("Lac", None, "44.5,2.0", "Lac&ll=44.5,2.0", 1), "4": ("", None, None, None, None)}
    assert links() == both
    run(second, 3)
    assert links() == both


def test_change_log_names_changed_and_lost_fields(spark):
    rows = [("a", 0, 1, "N", "D", "T", 1.0, 2.0, "x"), ("a", 0, 1, "N", "D", "T", 1.0, 2.0, "x"), ("a", 0, 2, "N", "D", "T", 1.0, 2.0, "x"),
            ("a", 1, 0, "n", None, "T", 1.0, 2.5, "x"), ("a", 2, 0, "n", "D", None, None, None, None), ("b", 0, 3, None, None, None, None, None, None),
            ("b", 3, 0, None, None, None, 5.0, 5.0, None)]
    versions = spark.createDataFrame(rows, "uuid string, page long, pos int, name string, description string, type string, latitude double, longitude double, last_update string")
    assert sorted(map(tuple, catalog.change_log(versions).collect())) == [
        ("a", 1, 0, ["name", "description", "point"], ["description"]),
        ("a", 2, 0, ["description", "type", "point", "last_update"], ["type", "point", "last_update"]),
        ("b", 3, 0, ["point"], [])]
