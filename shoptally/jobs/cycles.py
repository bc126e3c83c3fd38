"""Load-then-count pipelines. The count starts only after the load has succeeded."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shoptally.functions.days import DaySet
from shoptally.jobs.count import count_all, recount
from shoptally.jobs.load import load_full, load_incremental
from shoptally.jobs.storage import AnyStore
from shoptally.session import run_concurrently
from shoptally.sources.collections import CountCollections
from shoptally.sources.deliveries import Delivery
from shoptally.sources.scratch import materialize


def run_full_refresh(
    store: AnyStore, collections: CountCollections, delivery: Delivery
) -> None:
    """Overwrite the store with a delivery and rebuild both count collections."""
    load_full(store, delivery)
    count_all(store, collections)


def run_daily_incremental(
    store: AnyStore, collections: CountCollections, delivery: Delivery, run_date: date
) -> None:
    """Upsert a delivery and overwrite the counts for ``run_date``. Idempotent."""
    load_incremental(store, delivery)
    recount(store, collections, DaySet.only(run_date))


def load_and_recount(
    store: AnyStore, collections: CountCollections, delivery: Delivery
) -> DataFrame:
    """Upsert a delivery and recount all affected days, including those of late-arriving events.

    Returns all published counts, each with its ``previous_count`` and a ``recounted`` flag.
    """
    affected_days, previous_counts = run_concurrently(
        store.spark,
        lambda: load_incremental(store, delivery),
        lambda: materialize(_latest_counts(collections)),
    )
    recount(store, collections, affected_days)
    same_period = expr("now.date1 = before.date1 AND now.hour <=> before.hour")
    return (
        collections.read()
        .alias("now")
        .join(previous_counts.alias("before"), same_period, "left")
        .select("now.*", "previous_count")
        .withColumn("recounted", affected_days.contain_date("date1"))
    )


def _latest_counts(collections: CountCollections) -> DataFrame:
    # Append runs can publish a period repeatedly. Counts never decrease, so the max is the latest.
    by_period = collections.read().groupBy("date1", "hour")
    return by_period.agg(F.max("user_count").alias("previous_count"))
