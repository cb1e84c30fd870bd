"""Yearly climate per region from the daily weather feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Day-of-year ranges: summer is days 152-243; winter is days 1-90 and from day 336.
SUMMER_DAYS = (152, 243)
WINTER_END, WINTER_START = 90, 336


def climate_class(t_max_mean, annual_rain):
    """mediterranean, oceanic, mountain or continental from mean daily maximum and annual rain."""
    return (F.when((t_max_mean > 14) & (annual_rain < 700), "mediterranean")
            .when((annual_rain > 1000) & (t_max_mean < 13), "oceanic")
            .when(t_max_mean < 11, "mountain")
            .otherwise("continental"))


def climate_summary(daily: DataFrame) -> DataFrame:
    """One row per region and calendar year; null measures are ignored."""
    doy = F.dayofyear("time")
    summer = doy.between(*SUMMER_DAYS)
    winter = (doy <= WINTER_END) | (doy >= WINTER_START)
    agg = (daily.groupBy("region", F.year("time").alias("year"))
           .agg(F.avg((F.col("temperature_2m_max") + F.col("temperature_2m_min")) / 2).alias("_tmean"),
                F.avg(F.when(summer, F.col("temperature_2m_max"))).alias("_smax"),
                F.avg(F.when(winter, F.col("temperature_2m_min"))).alias("_wmin"),
                F.sum(F.when(winter, F.col("precipitation_sum"))).alias("_wrain"),
                F.sum("precipitation_sum").alias("_rain"),
                F.sum("sunshine_duration").alias("_sun"),
                F.avg("temperature_2m_max").alias("_tmax")))
    return agg.select(
        "region", "year",
        F.round("_tmean", 1).alias("temp_mean"), F.round("_smax", 1).alias("summer_max"),
        F.round("_wmin", 1).alias("winter_min"), F.round("_wrain", 1).alias("winter_rain"),
        F.round("_rain", 1).alias("annual_rain"),
        F.floor(F.col("_sun") / 3600).cast("long").alias("sunshine_hours"),
        climate_class(F.col("_tmax"), F.col("_rain")).alias("climate_class"),
    )


def climate_extremes(climate: DataFrame) -> DataFrame:
    """Per year: warmest and coldest (temp_mean), wettest (annual_rain), sunniest (sunshine_hours)."""
    long = climate.select("year", "region", F.inline(F.array(
        F.struct(F.lit("warmest").alias("measure"), F.col("temp_mean").cast("double").alias("value"), F.lit(-1).alias("dir")),
        F.struct(F.lit("coldest").alias("measure"), F.col("temp_mean").cast("double").alias("value"), F.lit(1).alias("dir")),
        F.struct(F.lit("wettest").alias("measure"), F.col("annual_rain").cast("double").alias("value"), F.lit(-1).alias("dir")),
        F.struct(F.lit("sunniest").alias("measure"), F.col("sunshine_hours").cast("double").alias("value"), F.lit(-1).alias("dir")),
    ))).where(F.col("value").isNotNull())
    w = Window.partitionBy("year", "measure").orderBy((F.col("value") * F.col("dir")).asc(), F.col("region").asc())
    return long.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("year", "measure", "region", "value")


# Reference SQL (DuckDB) for the yearly climate per region.
CLIMATE_SQL = r"""
SELECT region, CAST(year(time) AS INTEGER) AS year,
  round(avg((temperature_2m_max + temperature_2m_min) / 2), 1) AS temp_mean,
  round(avg(CASE WHEN dayofyear(time) BETWEEN 152 AND 243 THEN temperature_2m_max END), 1) AS summer_max,
  round(avg(CASE WHEN dayofyear(time) <= 90 OR dayofyear(time) >= 336 THEN temperature_2m_min END), 1) AS winter_min,
  round(sum(CASE WHEN dayofyear(time) <= 90 OR dayofyear(time) >= 336 THEN precipitation_sum END), 1) AS winter_rain,
  round(sum(precipitation_sum), 1) AS annual_rain,
  CAST(floor(sum(sunshine_duration) / 3600) AS BIGINT) AS sunshine_hours,
  CASE WHEN avg(temperature_2m_max) > 14 AND sum(precipitation_sum) < 700 THEN 'mediterranean'
       WHEN sum(precipitation_sum) > 1000 AND avg(temperature_2m_max) < 13 THEN 'oceanic'
       WHEN avg(temperature_2m_max) < 11 THEN 'mountain' ELSE 'continental' END AS climate_class
FROM weather_daily GROUP BY region, year(time)
"""
