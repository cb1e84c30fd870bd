"""Market-gap jobs over the POI feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lieux.operators import gaps
from lieux.plans.features import feature_table, features
from lieux.session import job_dir


def opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Scored opportunities as a lazy plan (no export)."""
    return gaps.market_gaps(feature_table(spark, folder))


def market_gap_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect and score gaps, export them (CSV, best 50 as JSON) and return the CSV's rows."""
    out = job_dir(spark, "opportunities", folder)
    opps = opportunities(spark, folder)
    gaps.export_opportunities(opps, out)
    return opps


def opportunity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.opportunity_summary(opportunities(spark, folder))


def list_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.list_opportunities(opportunities(spark, folder), min_score=0.0, level="low", limit=20)


def zone_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.zone_sizes(feature_table(spark, folder))
