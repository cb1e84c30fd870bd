"""Session jobs over the session-write log, in batch form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lieux.operators import sessions
from lieux.sources.tables import read_table


def sessionize_updates_batch(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.sessionize(read_table(spark, folder, "session_updates"))


def session_state_batch(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_state(read_table(spark, folder, "session_updates"))
