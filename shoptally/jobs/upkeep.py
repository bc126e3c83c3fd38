"""Event store maintenance: compaction, retention and sampling for development."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shoptally.functions.calendar import midnight, utc_date
from shoptally.functions.days import DaySet
from shoptally.operators.unwanted import mark_older, mark_rejected_older
from shoptally.schemas import WEEK
from shoptally.sources.event_store import EventStore
from shoptally.sources.scratch import materialize

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
SAMPLE_SEED = 20_191_027


def compact(
    store: EventStore,
    target_file_bytes: int = TARGET_FILE_BYTES,
    only_fragmented: bool = True,
) -> DataFrame:
    """Compact each day into key-sorted files of about the target size and return weekly stats.

    A day's file count never increases. With ``only_fragmented``, days whose count would not drop
    are skipped. Old files are kept until the new ones are complete, so interruptions lose no data.
    """
    store.finish_interrupted_swap()
    sizes = materialize(store.day_sizes())
    target_file_count = ceil(col("bytes") / target_file_bytes)
    days_to_compact = (
        sizes.filter(target_file_count < col("files")) if only_fragmented else sizes
    )
    log.info("compacting %s", store.path)
    store.rewrite_files(
        days_to_compact.withColumn("files", least("files", target_file_count))
    )

    def count_files_by_week(day_sizes: DataFrame, output_column: str) -> DataFrame:
        return day_sizes.groupBy(*WEEK).agg(F.sum("files").alias(output_column))

    return (
        describe_weeks(store.read())
        .join(count_files_by_week(sizes, "files_before"), list(WEEK))
        .join(count_files_by_week(store.day_sizes(), "files_after"), list(WEEK))
    )


def describe_weeks(events: DataFrame) -> DataFrame:
    """Return the row count, distinct user count and event time range per (year, week)."""
    return events.groupBy(*WEEK).agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("user_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def expire_events(store: EventStore, cutoff_date: date) -> DataFrame:
    """Delete events before UTC midnight on ``cutoff_date`` and return a summary per week.

    Age is based on ``event_time``, since week 1 can contain days from both ends of its year. Only
    that column is scanned, and whole days are dropped, so no store file is rewritten. Expired rows
    are also deleted from the history and quarantine, and the cutoff is recorded so that repairs
    cannot restore them.
    """
    store.finish_interrupted_swap()
    cutoff = midnight(cutoff_date)
    records = store.records
    daily_stats = materialize(
        store.read()
        .groupBy(*WEEK, utc_date().alias("date1"))
        .agg(count("*").alias("rows"), F.min("event_time").alias("first_event"))
    )
    is_retained = col("first_event") >= cutoff
    expired_days = DaySet.of(daily_stats.filter(~is_retained), "date1")
    log.info("dropping %d days of %s", len(expired_days.numbers), store.path)
    records.expiries.append(
        store.spark.range(1, numPartitions=1).withColumn("cutoff", cutoff)
    )
    records.history.versions.discard(partial(mark_older, cutoff))
    records.quarantine.discard(partial(mark_rejected_older, cutoff))
    store.clear_days(expired_days)

    action = (
        when(col("rows_kept") == 0, "dropped")
        .when(col("rows_removed") == 0, "untouched")
        .otherwise("trimmed")
    )
    weekly_stats = daily_stats.groupBy(*WEEK).agg(
        F.sum(when(is_retained, 0).otherwise(col("rows"))).alias("rows_removed"),
        F.sum(when(is_retained, col("rows")).otherwise(0)).alias("rows_kept"),
        F.min(when(is_retained, col("first_event"))).alias("first_kept"),
    )
    return weekly_stats.withColumn("action", action)


def sample_users(events: DataFrame, share: float, seed: int = SAMPLE_SEED) -> DataFrame:
    """Return all events for a fraction of users, sampled deterministically by user id and seed."""
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "user_id"), 11) / 2**53
    return events.filter(normalized_hash < share)


def write_sample(source: EventStore, target: EventStore, share: float) -> None:
    """Overwrite ``target`` with all events for a sampled fraction of the users in ``source``."""
    if source.path == target.path:
        raise ValueError("a sample needs a store of its own")
    target.overwrite(sample_users(source.read(), share))
