"""Local days, outdoor windows and notices, across both changes of summer time. All plans and locations are made up."""

import datetime
from zoneinfo import ZoneInfo

from lieux.operators import local_time

UTC = datetime.UTC
PLACE = "location_id long, latitude double, longitude double, timezone string"


def test_locations_get_a_valid_zone_and_both_coordinates_or_none(spark):
    known = [(1, 45.0, 5.0, "America/Cayenne"), (2, 95.0, 5.0, "europe/paris"), (3, 45.0, float("nan"), " Europe/Paris"), (4, None, 5.0, None),
             (5, -90.0, 180.0, "Asia/Kolkata"), (6, 1.0, 1.0, "UTC")]
    users = spark.createDataFrame([(7,), (1,), (None,), (7,)], "location_id long")
    got = local_time.weather_locations(spark.createDataFrame(known, PLACE), users, users)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        1: (45.0, 5.0, "America/Cayenne"), 2: (None, None, "Europe/Paris"), 3: (None, None, "Europe/Paris"), 4: (None, None, "Europe/Paris"),
        5: (-90.0, 180.0, "Asia/Kolkata"), 6: (1.0, 1.0, "Europe/Paris"), 7: (None, None, "Europe/Paris")}


def test_windows_equal_a_plain_reading_of_the_clock(spark):
    zones = {1: "Europe/Paris", 2: "Asia/Kolkata", 3: "Pacific/Noumea"}
    hours = [datetime.datetime(2024, m, d, tzinfo=UTC) + datetime.timedelta(hours=h) for m, d in ((3, 30), (10, 26)) for h in range(72)]
    rows = [(place, t.date(), t.hour, (t.hour * 7 + t.day + place) % 5 != 0) for place in zones for t in hours if (t.hour + t.day) % 11 != 3 or place == 1]
    days = {}
    for place, date, hour, ok in rows:
        t = datetime.datetime(date.year, date.month, date.day, hour, tzinfo=UTC)
        clock = t.astimezone(ZoneInfo(zones[place]))
        days.setdefault((place, clock.date()), []).append((t, ok and 7 <= clock.hour <= 20))
    want = {}
    for key, found in days.items():
        best, run = (0, None), 0
        for i, (t, fit) in enumerate(sorted(found)):
            run = 0 if not fit else run + 1 if run and sorted(found)[i - 1][0] == t - datetime.timedelta(hours=1) else 1
            if run > best[0]:
                best = (run, t - datetime.timedelta(hours=run - 1))
        want[key] = (best[1] and int(best[1].timestamp()), best[0])
    conditions = spark.createDataFrame(rows + rows[:5], "location_id long, date date, hour int, outdoor_ok boolean")
    places = spark.createDataFrame(list(zones.items()), "location_id long, time_zone string")
    got = local_time.outdoor_windows(conditions, places).selectExpr("location_id", "local_date", "unix_seconds(start)", "hours")
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.collect()} == want


def test_notices_respect_the_local_night(spark):
    days = [(2024, 7, 10), (2024, 3, 31), (2024, 10, 27), (2024, 3, 10)]
    zones = {1: "Europe/Paris", 2: "America/New_York"}
    acts = [(f"{place}-{i}-{hour}", f"u{i}", place, datetime.date(*d), hour) for place in zones for i, d in enumerate(days) for hour in range(6, 24)]
    activities = spark.createDataFrame([a[:4] for a in acts], "id string, user_id string, location_id long, planned_date date")
    conflicts = spark.createDataFrame([(a[0], "heat", a[4]) for a in acts], "activity_id string, risk string, first_hour int")
    want = set()
    for id_, user, place, date, hour in acts:
        for before in (24, 6, 1):
            t = datetime.datetime(date.year, date.month, date.day, tzinfo=UTC) + datetime.timedelta(hours=hour - before)
            clock = t.astimezone(ZoneInfo(zones[place]))
            if 7 <= clock.hour < 22:
                want.add((user, id_, "heat", before, int(t.timestamp()), clock.strftime("%Y-%m-%d %H:%M")))
    places = spark.createDataFrame(list(zones.items()), "location_id long, time_zone string")
    got = local_time.alert_schedule(conflicts, activities, places).selectExpr("user_id", "activity_id", "risk", "hours_before", "unix_seconds(send_at)", "local_time")
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)
