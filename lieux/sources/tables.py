"""Explicit schemas and the Parquet scan/sink for every source table.

Every table is read with its declared schema, so a reader never infers types
from the data and a missing optional column reads as a typed null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    # Catalog objects as landed: nested fields are JSON text, catalog order is (page, pos).
    "raw_pois": T.StructType([
        T.StructField("uuid", _S), T.StructField("uri", _S), T.StructField("lastUpdate", _S),
        T.StructField("label", _S), T.StructField("type", _S), T.StructField("isLocatedAt", _S),
        T.StructField("hasDescription", _S), T.StructField("hasContact", _S),
        T.StructField("page", T.LongType()), T.StructField("pos", T.IntegerType()),
    ]),
    "osm_elements": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("type", _S),
        T.StructField("lat", _D), T.StructField("lon", _D),
        T.StructField("center", T.StructType([T.StructField("lat", _D), T.StructField("lon", _D)])),
        T.StructField("tags", T.MapType(_S, _S)),
    ]),
    "commune_census": T.StructType([T.StructField(c, _S) for c in (
        "code_insee", "nom_de_la_commune", "population_municipale", "superficie",
        "code_region", "nom_de_la_region", "code_departement", "annee_recensement")]),
    "salary_obs": T.StructType([
        T.StructField("GEO", _S), T.StructField("GEO_OBJECT", _S), T.StructField("SEX", _S),
        T.StructField("AGE", _S), T.StructField("CONF_STATUS", _S),
        T.StructField("OBS_VALUE", _D), T.StructField("TIME_PERIOD", T.IntegerType()),
    ]),
    "territories": T.StructType([
        T.StructField("id", _S), T.StructField("slug", _S), T.StructField("name", _S),
        T.StructField("active", T.BooleanType()),
        T.StructField("north", _D), T.StructField("south", _D),
        T.StructField("east", _D), T.StructField("west", _D),
        T.StructField("water_bodies", T.ArrayType(T.StructType([
            T.StructField("name", _S), T.StructField("type", _S), T.StructField("source", _S),
            T.StructField("confidence", _S),
            T.StructField("seasons", T.ArrayType(T.StructType([
                T.StructField("season", _S), T.StructField("min", T.IntegerType()),
                T.StructField("max", T.IntegerType()), T.StructField("typical", T.IntegerType()),
            ]))),
        ]))),
    ]),
    "partners": T.StructType([
        T.StructField("id", _S), T.StructField("tier", _S), T.StructField("status", _S),
        T.StructField("allowed_territories", T.ArrayType(_S)),
        T.StructField("trial_ends_at", T.TimestampType()),
        T.StructField("subscription_ends_at", T.TimestampType()),
    ]),
    "api_usage": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("partner_id", _S), T.StructField("endpoint", _S),
        T.StructField("territory_slug", _S), T.StructField("status_code", T.IntegerType()),
        T.StructField("response_time_ms", T.IntegerType()), T.StructField("error_message", _S),
    ]),
    "chat_turns": T.StructType([
        T.StructField("session_id", _S), T.StructField("turn", T.IntegerType()),
        T.StructField("ts", T.TimestampType()), T.StructField("territory", _S),
        T.StructField("language", _S), T.StructField("message", _S), T.StructField("intent", _S),
        T.StructField("slots", T.MapType(_S, _S)),
    ]),
    "session_updates": T.StructType([
        T.StructField("user_id", _S), T.StructField("territory_slug", _S),
        T.StructField("ts", T.TimestampType()), T.StructField("op", _S),
        T.StructField("context", T.MapType(_S, _S)),
    ]),
    "weather_daily": T.StructType([
        T.StructField("location_id", T.LongType()), T.StructField("region", _S),
        T.StructField("time", T.DateType()),
        *[T.StructField(c, _D) for c in (
            "temperature_2m_max", "temperature_2m_min", "precipitation_sum",
            "precipitation_probability_max", "windspeed_10m_max", "sunshine_duration")],
        T.StructField("weather_code", T.IntegerType()),
    ]),
    "weather_locations": T.StructType([
        T.StructField("location_id", T.LongType()), T.StructField("latitude", _D), T.StructField("longitude", _D),
        T.StructField("timezone", T.StringType()),
    ]),
    "weather_hourly": T.StructType([
        T.StructField("location_id", T.LongType()), T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        *[T.StructField(c, _D) for c in (
            "temperature", "precipitation", "wind_speed", "cloud_cover", "humidity",
            "precipitation_probability")],
        T.StructField("weather_code", T.IntegerType()),
    ]),
    "planned_activities": T.StructType([
        T.StructField("id", _S), T.StructField("user_id", _S), T.StructField("poi_id", _S),
        T.StructField("activity_type", _S), T.StructField("planned_date", T.DateType()),
        T.StructField("time_slot", _S), T.StructField("location_id", T.LongType()),
        T.StructField("is_outdoor", T.BooleanType()), T.StructField("weather_sensitive", T.BooleanType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, optional: bool = False) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with the table's declared schema.

    An ``optional`` table that is absent reads as an empty DataFrame of that schema.
    """
    schema = SCHEMAS[name]
    path = table_path(folder, name)
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the path does not exist
        if optional and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with the table's declared schema.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is streamed from its parent folder, filtered to
    that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    local = "://" not in path or path.startswith("file:")
    if local and not os.path.isdir(path.removeprefix("file:")):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def with_columns_as_null(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add every column of ``schema`` that ``df`` lacks as a typed null."""
    missing = [f for f in schema.fields if f.name not in df.columns]
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}) if missing else df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, skip_empty: bool = False) -> bool:
    """Overwrite ``path`` with ``df`` as snappy Parquet; returns whether a write happened.

    With ``skip_empty`` an empty result leaves the path untouched, as the
    collectors do when a feed returned nothing.
    """
    if skip_empty and df.isEmpty():
        return False
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True
