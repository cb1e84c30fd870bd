"""Forecast-step rollups and current-observation flattening for weather feeds shaped like API payloads.

Both inputs carry epoch seconds (``dt``, ``sys.sunrise``, ``sys.sunset``) and
the location's offset from UTC in seconds (``timezone``); local days and clock
times are derived arithmetically, so the session time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# French weekday names, Monday first.
DAY_NAMES = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]

_DAY_SECONDS = 86_400


def capitalize(s: Column) -> Column:
    """First character upper-cased and the rest lower-cased (null stays null)."""
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def local_day(epoch: Column, offset: Column) -> Column:
    """Calendar day of an epoch second at a UTC offset in seconds."""
    return F.date_from_unix_date(F.floor((epoch + F.coalesce(offset, F.lit(0))) / _DAY_SECONDS).cast("int"))


def local_clock(epoch: Column, offset: Column) -> Column:
    """'HH:mm' of an epoch second at a UTC offset in seconds."""
    secs = F.pmod(epoch + F.coalesce(offset, F.lit(0)), F.lit(_DAY_SECONDS))
    return F.concat(F.lpad(F.floor(secs / 3600).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("string"), 2, "0"))


def day_name(day: Column) -> Column:
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, F.weekday(day) + 1)


def forecast_rollup(steps: DataFrame, days: int | None = None) -> DataFrame:
    """Daily summaries of three-hourly forecast steps, one row per location and local day.

    ``steps``: ``location_id, dt, timezone, main struct<temp, humidity>,
    weather array<struct<description, icon>>, wind struct<speed>, pop``.
    Minimum and maximum temperatures are rounded half to even over the day's
    steps; description, icon, humidity, wind and rain probability (``pop`` in
    percent) come from the day's first step. ``days`` keeps the first days
    of each location when given (a forecast horizon), else every day.
    """
    day = local_day(F.col("dt"), F.col("timezone"))
    first = F.struct(
        capitalize(F.col("weather")[0]["description"]).alias("description"),
        F.col("weather")[0]["icon"].alias("icon"), F.col("main")["humidity"].alias("humidity"),
        F.coalesce(F.col("wind")["speed"], F.lit(0.0)).alias("wind_speed"),
        (F.coalesce(F.col("pop"), F.lit(0.0)) * 100).alias("rain_probability"))
    daily = steps.withColumn("date", day).groupBy("location_id", "date").agg(
        F.bround(F.min(F.col("main")["temp"]), 0).cast("int").alias("temp_min"),
        F.bround(F.max(F.col("main")["temp"]), 0).cast("int").alias("temp_max"),
        F.min_by(first, F.col("dt")).alias("_first"),
        F.count(F.lit(1)).alias("steps"))
    out = daily.select("location_id", "date", day_name(F.col("date")).alias("day_name"), "temp_min", "temp_max",
                       "_first.*", "steps")
    if days is not None:
        rank = F.row_number().over(Window.partitionBy("location_id").orderBy("date"))
        out = out.withColumn("_n", rank).where(F.col("_n") <= days).drop("_n")
    return out


def normalize_observations(obs: DataFrame) -> DataFrame:
    """Flat current-weather rows from observation payloads.

    ``obs``: ``location_id, dt, timezone, main struct<temp, feels_like,
    humidity, pressure>, weather array<struct<description, icon>>,
    wind struct<speed, deg>, visibility`` (metres) and ``sys struct<country,
    sunrise, sunset>``. Temperatures are rounded half to even, the description
    is capitalised, missing wind and visibility read as 0, and sunrise and
    sunset are local 'HH:mm' clock times.
    """
    tz = F.col("timezone")
    return obs.select(
        "location_id", F.timestamp_seconds("dt").alias("observed_at"),
        F.col("sys")["country"].alias("country"),
        F.bround(F.col("main")["temp"], 0).cast("int").alias("temperature"),
        F.bround(F.col("main")["feels_like"], 0).cast("int").alias("feels_like"),
        F.col("main")["humidity"].alias("humidity"), F.col("main")["pressure"].alias("pressure"),
        capitalize(F.col("weather")[0]["description"]).alias("description"),
        F.col("weather")[0]["icon"].alias("icon"),
        F.coalesce(F.col("wind")["speed"], F.lit(0.0)).alias("wind_speed"),
        F.coalesce(F.col("wind")["deg"], F.lit(0)).alias("wind_direction"),
        (F.coalesce(F.col("visibility"), F.lit(0)) / 1000).alias("visibility_km"),
        local_clock(F.col("sys")["sunrise"], tz).alias("sunrise"),
        local_clock(F.col("sys")["sunset"], tz).alias("sunset"))
