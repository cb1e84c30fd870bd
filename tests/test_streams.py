"""Streaming jobs end with the same table as their batch forms, and restarts add nothing."""

import datetime

import pandas as pd

from lieux.operators import usage
from lieux.sources.tables import read_table
from lieux.streaming import usage as usage_streams


def frame(df, cols):
    pdf = df.select(*cols).toPandas().astype(str)
    return pdf.sort_values(cols).reset_index(drop=True)


def test_daily_usage_stream_equals_batch_and_restarts(spark, small):
    cols = ["partner_id", "endpoint", "day", "requests", "errors"]
    stream = frame(usage_streams.api_usage_stream_stats(spark, small), cols)
    batch = frame(usage.daily_usage(usage.distinct_requests(read_table(spark, small, "api_usage"))), cols)
    pd.testing.assert_frame_equal(stream, batch)
    again = frame(usage_streams.api_usage_stream_stats(spark, small), cols)
    pd.testing.assert_frame_equal(again, stream)
