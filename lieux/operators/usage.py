"""Partner API usage: entitlement audit, usage statistics, hourly alerts and error counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lieux.functions.timeparse import utc_date, utc_hour
from lieux.operators.dimensions import broadcast_if_small

# Endpoints each tier may call (enterprise may call all of them).
TIER_ENDPOINTS = {
    "free": ["/pois", "/health"],
    "basic": ["/pois", "/health", "/score-poi", "/weather"],
    "premium": ["/pois", "/health", "/score-poi", "/weather", "/analyze-zone", "/opportunities", "/chat"],
}
ALL_ENDPOINTS_TIER = "enterprise"
# Requests per hour each tier may send (enterprise has no limit).
TIER_HOURLY_LIMIT = {"free": 100, "basic": 1_000, "premium": 10_000}
LATENCY_ALERT_MS = 2000
ERROR_ALERT_SHARE = 0.05
QUOTA_ALERT_SHARE = 0.9


def distinct_requests(usage: DataFrame) -> DataFrame:
    """One row per request id (logged copies are identical)."""
    return usage.dropDuplicates(["request_id"])


def _partners(partners: DataFrame) -> DataFrame:
    dim = partners.select(F.col("id").alias("partner_id"), F.lower("tier").alias("_tier"),
                          F.lower("status").alias("_status"), "allowed_territories",
                          "trial_ends_at", "subscription_ends_at", F.lit(True).alias("_known"))
    return broadcast_if_small(dim)[0]


def tier_allows(tier: Column, endpoint: Column) -> Column:
    lists = F.create_map(*[x for t, eps in TIER_ENDPOINTS.items()
                           for x in (F.lit(t), F.array(*[F.lit(e) for e in eps]))])
    return (tier == ALL_ENDPOINTS_TIER) | F.coalesce(F.array_contains(F.try_element_at(lists, tier), endpoint), F.lit(False))


def audit_entitlements(usage: DataFrame, partners: DataFrame) -> DataFrame:
    """Whether each request was allowed at its timestamp, with the first failing check."""
    rows = distinct_requests(usage).join(_partners(partners), "partner_id", "left")
    ts = F.col("ts")
    running = (F.coalesce(F.col("trial_ends_at") > ts, F.lit(False))
               | F.coalesce(F.col("subscription_ends_at") > ts, F.lit(False)))
    allowed_terr = F.col("allowed_territories")
    territory_ok = (allowed_terr.isNull() | (F.size(allowed_terr) == 0)
                    | F.coalesce(F.array_contains(allowed_terr, F.col("territory_slug")), F.lit(False)))
    reason = (F.when(F.col("_known").isNull(), "unknown_partner")
              .when(F.col("_status") == "suspended", "suspended")
              .when(~running, "expired")
              .when(~tier_allows(F.col("_tier"), F.col("endpoint")), "tier")
              .when(~territory_ok, "territory"))
    return rows.select("request_id", "partner_id", reason.isNull().alias("allowed"), reason.alias("reason"))


def usage_stats(usage: DataFrame, start: str, end: str) -> DataFrame:
    """Per partner: totals overall and by endpoint, territory and UTC day, as grouping sets."""
    rows = distinct_requests(usage).where((F.col("ts") >= F.lit(start).cast("timestamp"))
                                          & (F.col("ts") < F.lit(end).cast("timestamp")))
    rows = rows.withColumns({"_terr": F.coalesce("territory_slug", F.lit("(none)")), "_day": utc_date(F.col("ts"))})
    p, e, t, d = F.col("partner_id"), F.col("endpoint"), F.col("_terr"), F.col("_day")
    g = rows.groupingSets([[p], [p, e], [p, t], [p, d]], p, e, t, d).agg(
        F.count(F.lit(1)).alias("requests"), F.avg("response_time_ms").alias("mean_latency_ms"),
        F.avg((F.col("status_code") >= 400).cast("double")).alias("error_rate"),
        F.grouping_id().alias("_g"))
    label = (F.when(F.col("_g") == 7, "all").when(F.col("_g") == 3, "endpoint")
             .when(F.col("_g") == 5, "territory").otherwise("day"))
    return g.select("partner_id", label.alias("grouping"), "endpoint", F.col("_terr").alias("territory_slug"),
                    F.col("_day").alias("day"), "requests", "mean_latency_ms", "error_rate")


def hourly_limit(tier: Column) -> Column:
    limits = F.create_map(*[F.lit(x) for kv in TIER_HOURLY_LIMIT.items() for x in kv])
    return F.try_element_at(limits, tier).cast("long")


def usage_alerts(hourly: DataFrame, partners: DataFrame) -> DataFrame:
    """Attach tier limits and alert codes to per-partner hourly aggregates."""
    dim = _partners(partners).select("partner_id", "_tier")
    rows = hourly.join(dim, "partner_id", "left").withColumn("hourly_limit", hourly_limit(F.col("_tier")))
    alerts = F.array_compact(F.array(
        F.when(F.col("mean_latency_ms") > LATENCY_ALERT_MS, F.lit("latency")),
        F.when(F.col("error_share") > ERROR_ALERT_SHARE, F.lit("errors")),
        F.when(F.col("requests") >= F.col("hourly_limit") * QUOTA_ALERT_SHARE, F.lit("quota")),
    ))
    return rows.select("partner_id", "hour", "requests", "hourly_limit", "mean_latency_ms", "error_share",
                       alerts.alias("alerts"))


def hourly_usage(requests: DataFrame) -> DataFrame:
    """Requests, mean latency and error share per partner and UTC hour."""
    return requests.groupBy("partner_id", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.avg("response_time_ms").alias("mean_latency_ms"),
        F.avg((F.col("status_code") >= 400).cast("double")).alias("error_share"))


def daily_usage(requests: DataFrame) -> DataFrame:
    """Requests, errors, error rate and mean latency per partner, endpoint and UTC day."""
    return requests.groupBy("partner_id", "endpoint", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.avg("response_time_ms").alias("mean_latency_ms")).select(
        "partner_id", "endpoint", "day", "requests", "errors",
        (F.col("errors") / F.col("requests")).alias("error_rate"), "mean_latency_ms")


def error_message_counts(usage: DataFrame) -> DataFrame:
    rows = distinct_requests(usage).where(F.col("status_code") >= 400)
    return rows.groupBy(F.lower(F.trim("error_message")).alias("message"), "status_code").agg(
        F.count(F.lit(1)).alias("count"))


def approx_daily_distinct(rows: DataFrame, ts: str, col: str, source: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct ``col`` values per UTC day.

    The sketch holds at most 2**lg_k registers per group (about 0.8% standard
    error at lg_k 14) and counts small sets exactly in its sparse mode.
    """
    sketch = F.hll_sketch_agg(col, lg_k)
    return rows.groupBy(utc_date(F.col(ts)).alias("day")).agg(
        F.hll_sketch_estimate(sketch).alias("estimate")).select(
        F.lit(source).alias("source"), "day", "estimate")


# Reference SQL (DuckDB) for error counts per normalised message.
ERROR_MESSAGE_COUNTS_SQL = r"""
SELECT lower(trim(error_message)) AS message, status_code, count(*) AS count
FROM (SELECT DISTINCT * FROM api_usage) WHERE status_code >= 400 GROUP BY ALL
"""

# Reference SQL for daily per-partner, per-endpoint usage.
DAILY_USAGE_SQL = r"""
SELECT partner_id, endpoint, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status_code >= 400) AS errors,
       count(*) FILTER (WHERE status_code >= 400) / count(*) AS error_rate,
       avg(response_time_ms) AS mean_latency_ms
FROM (SELECT DISTINCT * FROM api_usage) GROUP BY ALL
"""

# Reference SQL for the entitlement audit of each request.
ENTITLEMENT_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM api_usage),
p AS (SELECT id, lower(tier) AS tier, lower(status) AS status, allowed_territories, trial_ends_at,
             subscription_ends_at FROM partners),
j AS (SELECT r.request_id, r.partner_id, r.ts, r.endpoint, r.territory_slug, p.* FROM r LEFT JOIN p ON r.partner_id = p.id),
c AS (SELECT request_id, partner_id,
  CASE WHEN id IS NULL THEN 'unknown_partner'
       WHEN status = 'suspended' THEN 'suspended'
       WHEN NOT (coalesce(trial_ends_at > ts, false) OR coalesce(subscription_ends_at > ts, false)) THEN 'expired'
       WHEN NOT (tier = 'enterprise'
                 OR (tier = 'free' AND endpoint IN ('/pois', '/health'))
                 OR (tier = 'basic' AND endpoint IN ('/pois', '/health', '/score-poi', '/weather'))
                 OR (tier = 'premium' AND endpoint IN ('/pois', '/health', '/score-poi', '/weather',
                                                       '/analyze-zone', '/opportunities', '/chat'))) THEN 'tier'
       WHEN NOT (allowed_territories IS NULL OR len(allowed_territories) = 0
                 OR coalesce(list_contains(allowed_territories, territory_slug), false)) THEN 'territory'
  END AS reason FROM j)
SELECT request_id, partner_id, reason IS NULL AS allowed, reason FROM c
"""
