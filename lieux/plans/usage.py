"""Partner usage jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lieux.operators import usage
from lieux.sources.tables import read_table


def partner_entitlement_audit(spark: SparkSession, folder: str) -> DataFrame:
    return usage.audit_entitlements(read_table(spark, folder, "api_usage"), read_table(spark, folder, "partners"))


def usage_stats(spark: SparkSession, folder: str) -> DataFrame:
    return usage.usage_stats(read_table(spark, folder, "api_usage"), "2024-01-01T00:00:00Z", "2024-04-01T00:00:00Z")


def usage_alerts_batch(spark: SparkSession, folder: str) -> DataFrame:
    reqs = usage.distinct_requests(read_table(spark, folder, "api_usage"))
    return usage.usage_alerts(usage.hourly_usage(reqs), read_table(spark, folder, "partners"))


def error_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    return usage.error_message_counts(read_table(spark, folder, "api_usage"))


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    sessions = usage.approx_daily_distinct(read_table(spark, folder, "session_updates"), "ts", "user_id", "sessions")
    requests = usage.approx_daily_distinct(read_table(spark, folder, "api_usage"), "ts", "partner_id", "requests")
    return sessions.unionByName(requests)
