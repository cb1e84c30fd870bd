"""Weather jobs over the hourly and daily feeds and planned activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lieux.operators import local_time, weather
from lieux.sources.tables import read_table


def _hourly(spark, folder):
    return read_table(spark, folder, "weather_hourly")


def _daily(spark, folder):
    return read_table(spark, folder, "weather_daily")


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    return weather.daily_weather(_hourly(spark, folder), _daily(spark, folder))


def weather_risks(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_risks(_hourly(spark, folder))


def outdoor_score(spark: SparkSession, folder: str) -> DataFrame:
    return weather.outdoor_score(daily_weather(spark, folder), weather_risks(spark, folder))


def short_term_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return weather.short_term_outlook(_hourly(spark, folder))


def classify_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return weather.classify_conditions(_hourly(spark, folder))


def planning_scores(spark: SparkSession, folder: str) -> DataFrame:
    return weather.planning_scores(_daily(spark, folder)).select("location_id", "time", "score", "plan")


def trip_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return weather.trip_outlook(read_table(spark, folder, "planned_activities"), _daily(spark, folder))


def select_planned(spark: SparkSession, folder: str) -> DataFrame:
    acts = read_table(spark, folder, "planned_activities")
    on_date = weather.select_planned(acts, date="2024-07-14").select(F.lit("on_date").alias("selection"), "id")
    exposed = weather.select_planned(acts, exposed=True).select(F.lit("exposed").alias("selection"), "id")
    return on_date.unionByName(exposed)


def weather_activity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    acts = read_table(spark, folder, "planned_activities")
    return weather.activity_conflicts(acts, weather_risks(spark, folder)).select(
        "activity_id", "risk", "severity", "first_hour", "impact", "suggestion")


def conflict_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    acts = read_table(spark, folder, "planned_activities")
    return weather.conflict_alternatives(weather.activity_conflicts(acts, weather_risks(spark, folder)))


ADVICE_AS_OF = ("2024-07-15", 9)


def weather_advice(spark: SparkSession, folder: str, as_of: tuple[str, int] = ADVICE_AS_OF) -> DataFrame:
    """Advice for every planning user at the hour ``as_of`` (date, hour) of their activity locations."""
    day, hour = F.lit(as_of[0]).cast("date"), F.lit(as_of[1])
    acts = read_table(spark, folder, "planned_activities")
    users = acts.groupBy("user_id", "location_id").agg(
        F.bool_or(F.col("activity_type") == "nature").alias("likes_nature"))
    hourly = _hourly(spark, folder)
    now = hourly.where((F.col("date") == day) & (F.col("hour") == hour))
    conditions = weather.classify_conditions(now).join(now.select("location_id", "precipitation"), "location_id")
    start = weather.hour_stamp(day, hour)
    ahead = weather.short_term_outlook(hourly.where(F.col("date").between(day, F.date_add(day, 1))))
    outlook = ahead.where(F.col("start") == start)
    return weather.weather_advice(users, conditions, outlook)


def weather_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates and time zone of every location that a weather table or a planned activity names."""
    return local_time.weather_locations(*(read_table(spark, folder, t) for t in (
        "weather_locations", "weather_daily", "weather_hourly", "planned_activities")))


def outdoor_windows(spark: SparkSession, folder: str) -> DataFrame:
    return local_time.outdoor_windows(classify_conditions(spark, folder), weather_locations(spark, folder)).select(
        "location_id", "local_date", "start", "hours")


def weather_alert_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return local_time.alert_schedule(weather_activity_conflicts(spark, folder), read_table(spark, folder, "planned_activities"),
                                     weather_locations(spark, folder))
