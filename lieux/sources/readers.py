"""Readers of feeds as they land before they become tables: catalog pages, JSON envelopes,
semicolon CSV (plain or zipped) and parallel-array weather payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lieux.functions import jsonfields as J
from lieux.sources.tables import SCHEMAS

# Catalog fields kept as text and fields kept as JSON text, in table order.
CATALOG_TEXT_FIELDS = ("uuid", "uri", "lastUpdate")
CATALOG_JSON_FIELDS = ("label", "type", "isLocatedAt", "hasDescription", "hasContact")


def read_catalog_pages(spark: SparkSession, path: str, limit: int | None = None) -> DataFrame:
    """``raw_pois`` rows from catalog API pages, one JSON document with ``objects[]`` per file.

    The page number is the last run of digits in the file name; ``pos`` is the
    object's place in its page. Text fields stay text, nested fields become
    JSON text, and an absent field is null. With ``limit`` only the first
    objects in (page, pos) order are kept, as a collector stops after that
    many. Files that are not JSON or have no ``objects`` list give no rows.
    """
    pages = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"(\d+)\D*$", 1).try_cast("long").alias("page"),
        J.get(J.parse("value"), "$.objects", "array<variant>").alias("_objs"))
    objs = pages.select("page", F.posexplode("_objs").alias("pos", "_o"))

    def text(name):
        return J.get(F.col("_o"), f'$["{name}"]', "string")

    def json_text(name):
        return F.to_json(J.get(F.col("_o"), f'$["{name}"]'))
    rows = objs.select(*[text(c).alias(c) for c in CATALOG_TEXT_FIELDS],
                       *[json_text(c).alias(c) for c in CATALOG_JSON_FIELDS],
                       "page", F.col("pos").cast("int").alias("pos"))
    return rows.orderBy("page", "pos").limit(limit) if limit is not None else rows


def read_envelopes(spark: SparkSession, path: str, field: str, item_schema: T.StructType) -> DataFrame:
    """Rows of the list ``field`` (``results``, ``elements``, ``list``) of JSON envelope files.

    Each file is one JSON document (multi-line); items are read with
    ``item_schema`` and keep their file and position.
    """
    envelope = T.StructType([T.StructField(field, T.ArrayType(item_schema))])
    docs = spark.read.schema(envelope).option("multiLine", True).json(path).select(
        F.col("_metadata.file_name").alias("source_file"), F.posexplode(field).alias("position", "_item"))
    return docs.select("source_file", "position", "_item.*")


def _salary_rows(df: DataFrame) -> DataFrame:
    schema = SCHEMAS["salary_obs"]
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType()
                       else F.col(f.name) for f in schema.fields])


def read_salary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Salary observations from semicolon CSV files with a header; ``GEO`` stays text (leading zeros kept).

    Columns are matched by header name; unparseable numbers read as null.
    """
    raw = spark.read.option("header", True).option("sep", ";").option("inferSchema", False).csv(path)
    return _salary_rows(raw)


def read_salary_zip(spark: SparkSession, path: str) -> DataFrame:
    """Salary observations from the ``.csv`` members of the ``.zip`` archives under ``path``.

    Members are unzipped on executors and split into lines; each member's
    first line is its header, and columns are matched by the header of the
    first member.
    """
    from lieux.operators.ingest import read_zip_members
    members = read_zip_members(spark, path, ".csv")
    header = members.select(F.substring_index("text", "\n", 1).alias("h")).first()
    if header is None:
        return spark.createDataFrame([], SCHEMAS["salary_obs"])
    names = [n.strip().strip('"') for n in header["h"].strip().split(";")]
    ddl = ", ".join(f"`{n}` string" for n in names)
    lines = members.select(F.posexplode(F.split("text", r"\r?\n")).alias("_n", "_line")).where(
        (F.col("_n") > 0) & (F.length(F.trim("_line")) > 0))
    parsed = lines.select(F.from_csv("_line", ddl, {"sep": ";"}).alias("_r")).select("_r.*")
    return _salary_rows(parsed)


# Values used for hours and days missing from a payload's arrays.
HOURLY_DEFAULTS = {"temperature_2m": 15.0, "precipitation": 0.0, "windspeed_10m": 10.0, "cloudcover": 50.0,
                   "relativehumidity_2m": 70.0}
DAILY_DEFAULTS = {"temperature_2m_min": 10.0, "temperature_2m_max": 20.0, "precipitation_sum": 0.0,
                  "precipitation_probability_max": 0.0, "weather_code": 1}
HOURLY_NAMES = {"temperature_2m": "temperature", "precipitation": "precipitation", "windspeed_10m": "wind_speed",
                "cloudcover": "cloud_cover", "relativehumidity_2m": "humidity"}


def _at(arr, i, default):
    """``arr[i]`` (0-based) when ``i`` is inside the array, even if that value is null; else ``default``."""
    return F.when(i < F.coalesce(F.size(arr), F.lit(0)), F.try_element_at(arr, i + 1)).otherwise(F.lit(default))


def unnest_weather(payloads: DataFrame, grain: str = "hourly") -> DataFrame:
    """Rows of parallel-array weather payloads (``location_id, daily struct, hourly struct``).

    ``daily``: one row per date of ``daily.time``; a short value array gives
    the default for that day. ``hourly``: 24 rows per day of ``daily.time``
    (or per started day of ``hourly.time`` without daily data), hour ``h`` of
    day ``d`` at position ``24 d + h``; positions past ``hourly.time`` take
    every default, and short value arrays take that value's default.
    """
    if grain == "daily":
        d = F.col("daily")
        rows = payloads.select("location_id", "daily", F.posexplode(d["time"]).alias("_i", "_t"))
        return rows.select("location_id", F.col("_t").try_cast("date").alias("date"),
                           *[_at(d[k], F.col("_i"), v).alias(k) for k, v in DAILY_DEFAULTS.items()])
    if grain != "hourly":
        raise ValueError("grain is 'hourly' or 'daily'")
    h = F.col("hourly")
    n_hours = F.coalesce(F.size(h["time"]), F.lit(0))
    n_days = F.coalesce(F.size(F.col("daily")["time"]), F.ceil(n_hours / 24).cast("int"))
    rows = payloads.where(n_days > 0).select("location_id", "daily", "hourly",
                                             F.explode(F.sequence(F.lit(0), n_days * 24 - 1)).alias("_i"))
    i = F.col("_i")
    inside = i < n_hours
    day = F.floor(i / 24).cast("int")
    date = F.coalesce(F.try_element_at(F.col("daily")["time"], day + 1).try_cast("date"),
                      F.substring(F.try_element_at(h["time"], i + 1), 1, 10).try_cast("date"),
                      F.date_add(F.substring(F.try_element_at(h["time"], F.lit(1)), 1, 10).try_cast("date"), day))
    values = [F.when(inside, _at(h[k], i, v)).otherwise(F.lit(v)).alias(HOURLY_NAMES[k])
              for k, v in HOURLY_DEFAULTS.items()]
    return rows.select("location_id", day.alias("day"), date.alias("date"), F.pmod(i, F.lit(24)).alias("hour"),
                       *values)
