"""Count job: aggregate the event store into the hourly and daily collections."""

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shoptally.functions.days import DaySet
from shoptally.jobs.arguments import CountJobArgs
from shoptally.jobs.storage import DEFAULT_STORAGE, AnyStore, Storage
from shoptally.operators.counts import user_counts
from shoptally.schemas import EVENT_KEY
from shoptally.sources.collections import CountCollections

log = logging.getLogger(__name__)


def run_count(
    spark: SparkSession,
    args: CountJobArgs,
    *,
    run_date: date | None = None,
    append: bool = False,
    storage: Storage = DEFAULT_STORAGE,
) -> CountCollections:
    """Count active users per hour and day and publish the documents.

    A full run counts the whole store and overwrites both collections. An incremental run counts
    ``run_date`` (default: the current UTC day) and overwrites that day's documents. With
    ``append`` it appends instead, preserving the output of earlier runs.
    """
    store = storage.store(spark, args.store_space, args.store_table)
    collections = storage.collections(
        spark, args.result_db, args.hourly_collection, args.daily_collection
    )
    day = run_date or datetime.now(timezone.utc).date()
    if not args.incremental:
        count_all(store, collections)
    elif append:
        log.info("appending the counts of %s in %s", day, store.path)
        collections.append(user_counts(read_user_activity(store, DaySet.only(day))))
    else:
        recount(store, collections, DaySet.only(day))
    return collections


def read_user_activity(store: AnyStore, days: DaySet | None = None) -> DataFrame:
    """Read only ``event_time`` and ``user_id``, optionally filtered to ``days``."""
    return (store.read() if days is None else store.read_days(days)).select(*EVENT_KEY)


def count_all(store: AnyStore, collections: CountCollections) -> None:
    """Overwrite both collections with counts computed from the whole store."""
    log.info("counting all of %s", store.path)
    collections.replace_all(user_counts(read_user_activity(store)))


def recount(store: AnyStore, collections: CountCollections, days: DaySet) -> None:
    """Recompute and overwrite the counts for ``days``, reading only those days from the store."""
    log.info("recounting %d days of %s", len(days.numbers), store.path)
    collections.replace_days(user_counts(read_user_activity(store, days)), days)


def backfill(
    store: AnyStore, collections: CountCollections, start: date, end: date
) -> None:
    """Recount an inclusive date range in one pass. Safe to overlap, interrupt and rerun."""
    recount(store, collections, DaySet.between(start, end))
