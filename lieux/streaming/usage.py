"""Partner-usage statistics kept up to date from the request log read as a stream.

A batch of requests is kept by day, and the days it touches are counted anew, so a request counts in its own
hour and day however late it arrives, and a repeated one counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lieux.functions.timeparse import utc_date
from lieux.operators import usage as usage_ops
from lieux.session import job_dir
from lieux.sources.tables import read_stream, read_table
from lieux.streaming.sinks import recount_days, run_to_completion

WATERMARK = "1 day"
COUNTS = {
    "daily": lambda requests: usage_ops.daily_usage(usage_ops.distinct_requests(requests)),
    "hourly": lambda requests: usage_ops.hourly_usage(usage_ops.distinct_requests(requests)).withColumn("day", utc_date(F.col("hour"))),
}


def keep_usage(requests: DataFrame, base: str) -> None:
    """Bring the tables ``daily`` and ``hourly`` below ``base`` up to date with all ``requests`` that have arrived.

    The watermark drops nothing: it shows in the query's progress how far the log has come.
    """
    stamped = requests.withWatermark("ts", WATERMARK).withColumn("day", utc_date(F.col("ts")))
    run_to_completion(stamped, recount_days(base, COUNTS), f"{base}/checkpoint", "append")


def _kept(spark: SparkSession, folder: str, table: str) -> DataFrame:
    base = job_dir(spark, "usage_stream", folder)
    keep_usage(read_stream(spark, folder, "api_usage"), base)
    return spark.read.parquet(f"{base}/{table}")


def api_usage_stream_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner, endpoint and UTC day: requests, errors, error rate and mean latency, from the stream."""
    return _kept(spark, folder, "daily").select("partner_id", "endpoint", "day", "requests", "errors", "error_rate", "mean_latency_ms")


def usage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-partner counts from the stream, checked against tier limits."""
    return usage_ops.usage_alerts(_kept(spark, folder, "hourly").drop("day"), read_table(spark, folder, "partners"))
