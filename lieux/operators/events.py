"""Local events as search documents, and date warnings on retrieved events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lieux.functions.timeparse import utc_date
from lieux.operators.catalog import flag_event_dates

# Display prefixes of events starting on the reference day and on the next day.
TODAY_LABEL = "Aujourd'hui"
TOMORROW_LABEL = "Demain"


def event_documents(events: DataFrame, as_of: str) -> DataFrame:
    """One search document per event, with upcoming/today flags and a display label.

    ``events`` has ``id, tenant_id, title, description, tags (array<string>),
    start_time, end_time, latitude, longitude`` and optional ``is_free,
    audience, weather_dependent, indoor, url, capacity``. ``as_of`` is the
    reference instant (UTC). The label is "Aujourd'hui HH:mm" for an event
    starting on the reference day, "Demain HH:mm" for the next day and
    "dd/MM HH:mm" otherwise; an event without a start has null flags and label.
    """
    now = F.lit(as_of).cast("timestamp")
    start = F.col("start_time")
    day_gap = F.datediff(utc_date(start), utc_date(now))
    hhmm = F.date_format(start, "HH:mm")
    label = (F.when(start.isNull(), F.lit(None))
             .when(day_gap == 0, F.concat(F.lit(TODAY_LABEL + " "), hhmm))
             .when(day_gap == 1, F.concat(F.lit(TOMORROW_LABEL + " "), hhmm))
             .otherwise(F.date_format(start, "dd/MM HH:mm")))
    tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    content = F.concat_ws(". ", F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("description"), F.lit("")),
                          F.concat(F.lit("Tags: "), F.array_join(tags, ", ")))
    optional = {c: F.col(c) for c in ("is_free", "audience", "weather_dependent", "indoor", "url", "capacity")
                if c in events.columns}
    return events.select(
        F.concat(F.lit("event_"), F.col("id")).alias("doc_id"), F.lit("event").alias("kind"),
        F.col("title"), content.alias("content"), F.col("tenant_id"), start.alias("start_time"),
        F.col("end_time"), F.col("latitude"), F.col("longitude"),
        (start > now).alias("is_upcoming"), (day_gap == 0).alias("starts_today"), label.alias("display_time"),
        *[c.alias(n) for n, c in optional.items()])


def event_date_warnings(rows: DataFrame, as_of: str, name_col: str = "name") -> DataFrame:
    """Date flags of retrieved events with a warning code for the interface to word.

    The code is the flag, "past" (over seven days before ``as_of``) or "far_future" (over a year
    after), followed by the event's date and name: ``past|2024-05-01|Fair``. Others have none.
    """
    flagged = flag_event_dates(rows, as_of)
    code = F.concat_ws("|", "date_flag", F.date_format("event_time", "yyyy-MM-dd"), F.coalesce(F.col(name_col), F.lit("")))
    return flagged.withColumn("warning", F.when(F.col("date_flag").isin("past", "far_future"), code))
