"""Sessionization of user events into activity spans, based on an inactivity timeout.

A span has ``user_id, started_at, ended_at, event_count``. Events are pre-aggregated into time
slots no longer than the timeout, so a user's events in one slot always share a span. The window
that merges slots therefore sees at most one row per slot, however many events a user has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros, when

from shoptally.functions.calendar import time_slot

VISIT_TIMEOUT_SECONDS = 1_800


def activity_spans(events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Return each user's activity spans, with a 1-based ``span_no``.

    A gap of exactly ``timeout_seconds`` does not start a new span.
    """
    partial_spans = assign_span_numbers(
        partial_spans_per_slot(events, timeout_seconds), timeout_seconds
    )
    return partial_spans.groupBy("user_id", "span_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("event_count").alias("event_count"),
    )


def partial_spans_per_slot(events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Aggregate events into one partial span per user and non-empty time slot."""
    return (
        events.groupBy(
            "user_id", time_slot("event_time", timeout_seconds).alias("slot")
        )
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("event_count"),
        )
        .drop("slot")
    )


def assign_span_numbers(partial_spans: DataFrame, timeout_seconds: int) -> DataFrame:
    """Label each partial span with its ``span_no``. Partial spans may overlap or be nested."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    max_prev_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_timeout = (
        unix_micros("started_at") - unix_micros(max_prev_end)
        <= timeout_seconds * 1_000_000
    )
    return (
        partial_spans.withColumn("starts_span", when(within_timeout, 0).otherwise(1))
        .withColumn("span_no", F.sum("starts_span").over(user_window))
        .drop("starts_span")
    )
