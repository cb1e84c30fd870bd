"""Weather by the clock of the place: time zones of locations, outdoor windows of local days, and timed notices.

Local times are computed row by row from each location's own zone, whatever the session's time zone is.
"""

from __future__ import annotations

import zoneinfo
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lieux.operators.weather import hour_stamp

DEFAULT_ZONE = "Europe/Paris"
HOURS_BEFORE = [24, 6, 1]
QUIET_FROM, QUIET_TO = 22, 7  # hours of the local clock


def zone_names() -> list[str]:
    """All area/place names of the time zone database (about 600)."""
    names = sorted(n for n in zoneinfo.available_timezones() if "/" in n)
    if not names:
        raise RuntimeError("no time zone database found")
    return names


def weather_locations(known: DataFrame, *users: DataFrame) -> DataFrame:
    """(location_id, latitude, longitude, time_zone) of every location in ``known`` or in one of ``users``.

    Coordinates are those of ``known`` if both are in range, else null. A time zone that is missing or not spelled
    like an area/place name becomes ``Europe/Paris``.
    """
    ids = reduce(DataFrame.union, [t.select("location_id").distinct() for t in (known, *users)]).where("location_id is not null").distinct()
    in_range = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    return ids.join(known.select("location_id", "latitude", "longitude", "timezone"), "location_id", "left").select(
        "location_id", F.when(in_range, F.col("latitude")).alias("latitude"), F.when(in_range, F.col("longitude")).alias("longitude"),
        F.when(F.col("timezone").isin(zone_names()), F.col("timezone")).otherwise(DEFAULT_ZONE).alias("time_zone"))


def local_clock(date: Column, hours: Column, zone: Column) -> Column:
    """What the clock in ``zone`` shows (a timestamp without zone) ``hours`` after the start of ``date`` in UTC."""
    return F.convert_timezone(F.lit("UTC"), zone, date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours))


def outdoor_windows(conditions: DataFrame, locations: DataFrame) -> DataFrame:
    """(location_id, local_date, start, hours): the longest unbroken run of hours fit for outdoor plans of each local day.

    ``conditions`` has location_id, date, hour (in UTC) and outdoor_ok. Hours count from 07:00 to 20:59 local time; a
    missing hour ends a run; of equal runs the earliest is taken. Without a fit hour, hours is 0 and start null.
    """
    rows = conditions.select("location_id", "date", "hour", "outdoor_ok").distinct().join(locations.select("location_id", "time_zone"), "location_id")
    clock = local_clock(F.col("date"), F.col("hour"), F.col("time_zone"))
    timed = rows.withColumn("clock", clock).select(
        "location_id", F.to_date("clock").alias("local_date"), hour_stamp(F.col("date"), F.col("hour")).alias("at"),
        (F.col("outdoor_ok") & F.hour("clock").between(QUIET_TO, 20)).alias("fit"))
    day = Window.partitionBy("location_id", "local_date")
    so_far = F.count_if("fit").over(day.orderBy("at"))
    # Fit hours in a row are as far from the start of time as from the start of their count.
    runs = (timed.withColumn("run", F.when(F.col("fit"), F.unix_seconds("at") / 3600 - so_far)).groupBy("location_id", "local_date", "run")
            .agg(F.min("at").alias("start"), F.count("run").cast("int").alias("hours")))
    best = F.max_by(F.struct("start", "hours"), F.struct("hours", -F.unix_seconds("start")))
    return runs.groupBy("location_id", "local_date").agg(best.alias("best")).select(
        "location_id", "local_date", F.when(F.col("best.hours") > 0, F.col("best.start")).alias("start"), "best.hours")


def alert_schedule(conflicts: DataFrame, activities: DataFrame, locations: DataFrame) -> DataFrame:
    """When each traveller is told of weather that threatens an activity: one row for each notice.

    A notice is due 24, 6 and 1 hours before the threat begins, and dropped if the clock at the place then shows a
    time from 22:00 to 06:59.
    """
    planned = activities.select(F.col("id").alias("activity_id"), "user_id", "location_id", "planned_date")
    notices = (conflicts.select("activity_id", "risk", "first_hour").join(planned, "activity_id").join(locations.select("location_id", "time_zone"), "location_id")
               .withColumn("hours_before", F.explode(F.array(*map(F.lit, HOURS_BEFORE)))))
    hour = F.col("first_hour") - F.col("hours_before")
    clock = local_clock(F.col("planned_date"), hour, F.col("time_zone"))
    return notices.withColumn("clock", clock).where(F.hour("clock").between(QUIET_TO, QUIET_FROM - 1)).select(
        "user_id", "activity_id", "risk", "hours_before",
        (hour_stamp(F.col("planned_date"), F.col("first_hour")) - F.make_dt_interval(F.lit(0), F.col("hours_before"))).alias("send_at"),
        F.substring(F.col("clock").cast("string"), 1, 16).alias("local_time"))
