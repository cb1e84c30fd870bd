"""Catalog feature jobs: field extraction, sub-scores, the feature table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lieux.operators import extract, quality
from lieux.session import job_dir
from lieux.sources.tables import read_table, write_table

AS_OF = quality.DEFAULT_AS_OF


def _fields(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_fields(read_table(spark, folder, "raw_pois"))


def features(spark: SparkSession, folder: str, keep_order_columns: bool = False) -> DataFrame:
    """The POI feature table as a lazy plan (no write)."""
    return quality.build_features(read_table(spark, folder, "raw_pois"),
                                  read_table(spark, folder, "salary_obs"), AS_OF,
                                  keep_order_columns=keep_order_columns)


# Feature tables written by this application, keyed by (application id, source folder).
_WRITTEN: dict[tuple[str, str], str] = {}


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The written feature table, built once per application and source folder.

    Many jobs read the features; they share one Parquet copy instead of each
    re-parsing the catalog, and lineage stops at the written table.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(folder))
    out = job_dir(spark, "poi_features", folder)
    if key not in _WRITTEN:
        write_table(features(spark, folder), out)
        _WRITTEN[key] = out
    return spark.read.parquet(out)


def poi_feature_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table and write it as Parquet; a rerun in a new application rewrites it."""
    return feature_table(spark, folder)


def poi_name(spark: SparkSession, folder: str) -> DataFrame:
    return _fields(spark, folder).select("page", "pos", "name")


def poi_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return _fields(spark, folder).select("uuid", "page", "pos", "latitude", "longitude")


def poi_description(spark: SparkSession, folder: str) -> DataFrame:
    return _fields(spark, folder).select("page", "pos", "description", "description_length")


def poi_main_type(spark: SparkSession, folder: str) -> DataFrame:
    return _fields(spark, folder).select("page", "pos", F.col("type_main").alias("type"))


def poi_contact_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _fields(spark, folder).select("page", "pos", "has_email", "has_phone", "has_website")


def poi_language_count(spark: SparkSession, folder: str) -> DataFrame:
    return _fields(spark, folder).select("page", "pos", "nb_languages")


def poi_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return quality.with_grid_density(_fields(spark, folder)).select("page", "pos", "poi_density")


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return quality.score_catalog(read_table(spark, folder, "raw_pois"), AS_OF)


def completeness_score(spark: SparkSession, folder: str) -> DataFrame:
    return _fields(spark, folder).select("page", "pos", quality.completeness_expr().alias("completeness_score"))


def richness_score(spark: SparkSession, folder: str) -> DataFrame:
    return _fields(spark, folder).select("page", "pos", quality.richness_expr().alias("richness_score"))


def context_score(spark: SparkSession, folder: str) -> DataFrame:
    df = quality.with_grid_density(_fields(spark, folder))
    return df.select("page", "pos", quality.context_expr().alias("context_score"))


def freshness_score(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "raw_pois")
    return raw.select("page", "pos", quality.freshness_expr(F.col("lastUpdate"), AS_OF).alias("freshness_score"))


def salary_context(spark: SparkSession, folder: str) -> DataFrame:
    salaries = quality.clean_salary_rows(read_table(spark, folder, "salary_obs"))
    df = quality.with_salary_context(_fields(spark, folder), salaries)
    return df.select("page", "pos", F.col("mean_salary").cast("double"), F.col("salary_points").cast("double"))


def baseline_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.baseline_completeness(read_table(spark, folder, "raw_pois"))


def poi_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_pois(features(spark, folder))


def notebook_field_check(spark: SparkSession, folder: str) -> DataFrame:
    """Where the first exploration of the catalog reads an object differently from the feature build."""
    return extract.exploration_reading(read_table(spark, folder, "raw_pois"))
