"""Point decoding, JSON-LD documents, zipped JSON, forecasts, observations, events and nearest points."""

import io
import json
import math
import random
import struct
import zipfile

import pytest
from pyspark.sql import functions as F

from lieux.functions.geo import EARTH_RADIUS_KM
from lieux.operators import events, forecast
from lieux.operators.spatial import nearest_points


def _ewkb(lon, lat, little=True, type_=0x20000001):
    if little:
        return struct.pack("<BIIdd", 1, type_, 4326, lon, lat).hex()
    return struct.pack(">BIIdd", 0, type_, 4326, lon, lat).hex().upper()


def _doc(**kw):
    return json.dumps(kw)


def test_forecast_rollup_against_python(spark):
    offset = 7200
    rng = random.Random(3)
    steps = []
    for loc in (1, 2):
        for k in range(20):
            dt = 1717192800 + k * 3 * 3600                   # 2024-06-01 00:00 at +02:00 onwards
            steps.append((loc, dt, offset, rng.choice([20.5, 21.5, 18.2, 25.0, -0.5]), rng.randint(30, 90),
                          rng.choice(["ciel dégagé", "PLUIE légère"]), "01d", rng.random() * 10,
                          rng.choice([None, 0.25])))
    df = spark.createDataFrame(steps, "location_id long, dt long, timezone int, temp double, hum int, d string, "
                                      "icon string, wind double, pop double")
    df = df.select("location_id", "dt", "timezone", F.struct(F.col("temp").alias("temp"),
                                                             F.col("hum").alias("humidity")).alias("main"),
                   F.array(F.struct(F.col("d").alias("description"), F.col("icon").alias("icon"))).alias("weather"),
                   F.struct(F.col("wind").alias("speed")).alias("wind"), "pop")
    got = {(r.location_id, str(r.date)): r for r in forecast.forecast_rollup(df).collect()}
    import datetime as dtm
    days = {}
    for s in sorted(steps, key=lambda s: s[1]):
        day = dtm.datetime.fromtimestamp(s[1] + s[2], dtm.timezone.utc).date()
        days.setdefault((s[0], str(day)), []).append(s)
    assert set(got) == set(days)
    for key, items in days.items():
        r = got[key]
        temps = [i[3] for i in items]
        assert (r.temp_min, r.temp_max) == (round(min(temps)), round(max(temps)))
        assert r.description == items[0][5].capitalize() and r.humidity == items[0][4]
        assert r.rain_probability == pytest.approx((items[0][8] or 0) * 100)
        day = dtm.date.fromisoformat(key[1])
        assert r.day_name == forecast.DAY_NAMES[day.weekday()]
    limited = forecast.forecast_rollup(df, days=2)
    assert limited.count() == 4 and limited.agg(F.max("date")).first()[0] == dtm.date(2024, 6, 2)


def test_normalize_observations(spark):
    rows = [(1, 1717236000, 7200, 20.5, 21.5, 55, 1013, "ciel dégagé", "01d", None, None, None,
             1717213680, 1717270260),
            (2, 1717236000, -3600, -2.5, None, 80, None, None, None, 3.5, 270, 8000, 1717213680, 1717270260)]
    df = spark.createDataFrame(rows, "location_id long, dt long, timezone int, temp double, feels double, "
                                     "hum int, pres int, d string, icon string, ws double, wd int, vis int, "
                                     "rise long, sset long")
    df = df.select("location_id", "dt", "timezone",
                   F.struct(F.col("temp").alias("temp"), F.col("feels").alias("feels_like"),
                            F.col("hum").alias("humidity"), F.col("pres").alias("pressure")).alias("main"),
                   F.array(F.struct(F.col("d").alias("description"), F.col("icon").alias("icon"))).alias("weather"),
                   F.struct(F.col("ws").alias("speed"), F.col("wd").alias("deg")).alias("wind"),
                   F.col("vis").alias("visibility"),
                   F.struct(F.lit("FR").alias("country"), F.col("rise").alias("sunrise"),
                            F.col("sset").alias("sunset")).alias("sys"))
    got = {r.location_id: r for r in forecast.normalize_observations(df).collect()}
    a, b = got[1], got[2]
    assert (a.temperature, a.feels_like, a.description, a.wind_speed, a.wind_direction, a.visibility_km) == \
        (20, 22, "Ciel dégagé", 0.0, 0, 0.0)
    assert (a.sunrise, a.sunset) == ("05:48", "21:31")       # UTC 03:48 and 19:31 at +02:00
    assert (b.temperature, b.feels_like, b.description, b.visibility_km) == (-2, None, None, 8.0)
    assert (b.sunrise, b.sunset) == ("02:48", "18:31")


def test_event_documents(spark):
    rows = [("e1", "t", "Marché", "Produits", ["marché", "noël"], "2024-01-01 16:00:00"),
            ("e2", "t", "Concert", "Jazz", [], "2024-01-02 20:30:00"),
            ("e3", "t", "Expo", None, None, "2023-12-20 10:00:00"),
            ("e4", "t", "Sans date", "x", ["a"], None)]
    df = spark.createDataFrame(rows, "id string, tenant_id string, title string, description string, "
                                     "tags array<string>, start string")
    df = df.withColumn("start_time", F.to_timestamp("start")).withColumn(
        "end_time", F.col("start_time") + F.expr("INTERVAL 2 HOURS")).withColumns(
        {"latitude": F.lit(45.0), "longitude": F.lit(6.0)}).drop("start")
    got = {r.doc_id: r for r in events.event_documents(df, "2024-01-01T12:00:00Z").collect()}
    assert got["event_e1"].content == "Marché. Produits. Tags: marché, noël"
    assert (got["event_e1"].is_upcoming, got["event_e1"].starts_today, got["event_e1"].display_time) == \
        (True, True, "Aujourd'hui 16:00")
    assert got["event_e2"].display_time == "Demain 20:30" and got["event_e2"].starts_today is False
    assert (got["event_e3"].is_upcoming, got["event_e3"].display_time) == (False, "20/12 10:00")
    assert got["event_e3"].content == "Expo. . Tags: "
    assert (got["event_e4"].is_upcoming, got["event_e4"].display_time) == (None, None)


def test_event_date_warnings(spark):
    rows = [("a", "Fête", "2023-12-20"), ("b", "Salon", "2025-06-01T10:00:00+02:00"), ("c", "Marché", "2023-12-28"),
            ("d", "Foire", "bientôt"), ("e", None, None)]
    df = spark.createDataFrame(rows, "id string, name string, start_date string")
    got = {r.id: (r.date_flag, r.warning) for r in events.event_date_warnings(df, "2024-01-01T00:00:00Z").collect()}
    assert got["a"] == ("past", "past|2023-12-20|Fête")
    assert got["b"] == ("far_future", "far_future|2025-06-01|Salon")
    assert got["c"] == (None, None) and got["d"] == (None, None) and got["e"] == (None, None)


def _hav(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def test_nearest_points_brute_force(spark):
    rng = random.Random(11)
    # A crowded centre, a spread of far points, points near the antimeridian and a pole.
    left = [(f"p{i}", 47.2 + rng.gauss(0, 0.02), 1.6 + rng.gauss(0, 0.02)) for i in range(150)]
    left += [(f"q{i}", rng.uniform(-60, 70), rng.uniform(-180, 180)) for i in range(80)]
    left += [("east", 10.0, 179.99), ("pole", 89.9, 0.0), ("nowhere", None, 3.0)]
    right = [(f"c{i}", 47.2 + rng.gauss(0, 0.05), 1.6 + rng.gauss(0, 0.05)) for i in range(60)]
    right += [(f"d{i}", rng.uniform(-50, 60), rng.uniform(-30, 40)) for i in range(40)]
    right += [("west", 10.0, -179.99), ("twin_a", 20.0, 20.0), ("twin_b", 20.0, 20.0)]
    ldf = spark.createDataFrame(left, "k string, latitude double, longitude double")
    rdf = spark.createDataFrame(right, "c string, latitude double, longitude double")
    got = {r.k: (r.c, r.distance_km) for r in nearest_points(ldf, rdf, "k", "c").collect()}
    assert "nowhere" not in got and len(got) == len(left) - 1
    for k, la, lo in left:
        if la is None:
            continue
        best = min((_hav((la, lo), (rl, ro)), c) for c, rl, ro in right)
        assert got[k][1] == pytest.approx(best[0], abs=1e-6), k
        assert _hav((la, lo), [(rl, ro) for c, rl, ro in right if c == got[k][0]][0]) == pytest.approx(best[0],
                                                                                                     abs=1e-6)
    assert got["east"][0] == "west"
