"""Landed-feed readers: catalog pages, envelopes, semicolon CSV (plain and zipped) and weather payloads."""

import json
import os
import zipfile

from pyspark.sql import functions as F

from lieux.sources import readers
from lieux.sources.tables import SCHEMAS, read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_salary_csv_round_trip(spark, small, tmp_path):
    table = read_table(spark, small, "salary_obs")
    out = str(tmp_path / "csv")
    # Columns are written in another order to show they are matched by name.
    table.select(*reversed(table.columns)).write.option("header", True).option("sep", ";").csv(out)
    got = readers.read_salary_csv(spark, out)
    assert got.columns == [f.name for f in SCHEMAS["salary_obs"].fields]
    assert _same(got, table)
    zdir = tmp_path / "zipped"
    zdir.mkdir()
    with zipfile.ZipFile(zdir / "salaries.zip", "w") as z:
        for name in sorted(os.listdir(out)):
            if name.endswith(".csv"):
                z.write(os.path.join(out, name), arcname=name)
        z.writestr("metadata.txt", "not data")
    assert _same(readers.read_salary_zip(spark, str(zdir)), table)


def test_envelopes_round_trip(spark, small, tmp_path):
    table = read_table(spark, small, "osm_elements")
    rows = [r.asDict(recursive=True) for r in table.orderBy("type", "id").collect()]
    for k in range(3):
        part = rows[k::3]
        (tmp_path / f"page-{k}.json").write_text(json.dumps({"elements": part, "version": 0.6}, indent=1))
    got = readers.read_envelopes(spark, str(tmp_path), "elements", SCHEMAS["osm_elements"])

    def comparable(df):
        return df.withColumn("tags", F.array_sort(F.map_entries("tags")))
    assert _same(comparable(got.drop("source_file", "position")), comparable(table))
    assert got.groupBy("source_file").count().count() == 3


def test_catalog_pages(spark, tmp_path):
    objs = [{"uuid": "a", "uri": "u/a", "label": {"@fr": "Un"}, "type": ["schema:Thing"], "lastUpdate": "2023-01-01"},
            {"uuid": "b", "label": "texte", "isLocatedAt": [{"geo": {"latitude": "45.1", "longitude": 6}}]},
            {"uuid": "c"}]
    (tmp_path / "page-0002.json").write_text(json.dumps({"objects": objs[:2]}))
    (tmp_path / "page-0001.json").write_text(json.dumps({"objects": [objs[2]]}))
    (tmp_path / "page-0003.json").write_text('{"objects": [')            # made-up cut page
    (tmp_path / "page-0004.json").write_text(json.dumps({"error": "quota"}))
    got = readers.read_catalog_pages(spark, str(tmp_path), limit=None).orderBy("page", "pos").collect()
    assert [(r.uuid, r.page, r.pos) for r in got] == [("c", 1, 0), ("a", 2, 0), ("b", 2, 1)]
    a, b = got[1], got[2]
    assert json.loads(a.label) == {"@fr": "Un"} and json.loads(a.type) == ["schema:Thing"]
    assert a.lastUpdate == "2023-01-01" and a.isLocatedAt is None
    assert json.loads(b.label) == "texte" and json.loads(b.isLocatedAt)[0]["geo"]["latitude"] == "45.1"
    first_two = readers.read_catalog_pages(spark, str(tmp_path), limit=2).collect()
    assert sorted(r.uuid for r in first_two) == ["a", "c"]


def _python_hourly(payload):
    hourly, daily = payload["hourly"], payload.get("daily")
    n = len(daily["time"]) if daily else -(-len(hourly["time"]) // 24)
    out = []
    for d in range(n):
        for h in range(24):
            i = d * 24 + h
            row = {}
            for k, v in readers.HOURLY_DEFAULTS.items():
                arr = hourly.get(k) or []
                row[readers.HOURLY_NAMES[k]] = (arr[i] if i < len(arr) else v) if i < len(hourly["time"]) else v
            out.append((payload["location_id"], d, h, tuple(sorted(row.items()))))
    return out


def test_unnest_weather_against_python(spark):
    schema = ("location_id long, daily struct<time: array<string>, temperature_2m_min: array<double>, "
              "temperature_2m_max: array<double>, precipitation_sum: array<double>, "
              "precipitation_probability_max: array<double>, weather_code: array<int>>, "
              "hourly struct<time: array<string>, temperature_2m: array<double>, precipitation: array<double>, "
              "windspeed_10m: array<double>, cloudcover: array<double>, relativehumidity_2m: array<double>>")
    times = [f"2024-06-0{1 + i // 24}T{i % 24:02d}:00" for i in range(30)]
    p1 = {"location_id": 1,
          "daily": {"time": ["2024-06-01", "2024-06-02"], "temperature_2m_min": [12.0], "temperature_2m_max": [25.0, None],
                    "precipitation_sum": [], "precipitation_probability_max": [10.0, 20.0], "weather_code": [3, 61]},
          "hourly": {"time": times, "temperature_2m": [float(i) for i in range(30)], "precipitation": [0.5] * 10,
                     "windspeed_10m": [None] * 30, "cloudcover": [80.0] * 30, "relativehumidity_2m": [60.0] * 29}}
    p2 = {"location_id": 2, "daily": None,
          "hourly": {"time": times[:25], "temperature_2m": [1.0] * 25, "precipitation": [0.0] * 25,
                     "windspeed_10m": [5.0] * 25, "cloudcover": [10.0] * 25, "relativehumidity_2m": [90.0] * 25}}
    df = spark.createDataFrame([p1, p2], schema)
    got = sorted((r.location_id, r.day, r.hour, tuple(sorted(
        (k, r[k]) for k in readers.HOURLY_NAMES.values()))) for r in readers.unnest_weather(df).collect())
    assert got == sorted(_python_hourly(p1) + _python_hourly(p2))
    days = {r.date.isoformat(): r for r in readers.unnest_weather(df, "daily").collect()}
    assert set(days) == {"2024-06-01", "2024-06-02"}
    d2 = days["2024-06-02"]
    assert (d2.temperature_2m_min, d2.temperature_2m_max, d2.precipitation_sum, d2.weather_code) == (10.0, None, 0.0, 61)
    by_hour = readers.unnest_weather(df).where((F.col("location_id") == 1) & (F.col("day") == 1))
    assert by_hour.where(F.col("date") != F.lit("2024-06-02").cast("date")).count() == 0
