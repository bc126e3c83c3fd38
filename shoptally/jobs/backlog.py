"""Backlog ingestion that can resume after an interruption at any point.

Consecutive loads are batched into one commit because they affect the same days, which each commit
has to rewrite. A commit has three steps:

1. Record its load statistics in the ledger as unfinished. This comes first because inserts and
   updates can't be distinguished once the store has changed.
2. Upsert its rows. This step is idempotent.
3. Record the statistics again, marked as finished.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull

from shoptally.functions.calendar import utc_date
from shoptally.functions.days import DaySet
from shoptally.jobs.load import Batch, load_incremental, merge, parsed
from shoptally.schemas import EVENT_KEY
from shoptally.session import cached
from shoptally.sources.deliveries import Delivery
from shoptally.sources.event_store import EventStore
from shoptally.sources.records import Ledger

# One week of loads at six-hour intervals.
LOADS_PER_COMMIT = 28


def load_backlog(
    store: EventStore, raw_df: DataFrame, loads_per_commit: int = LOADS_PER_COMMIT
) -> DataFrame:
    """Upsert the pending loads in ``raw_df`` in ``load_id`` order and return the ledger."""
    if loads_per_commit < 1:
        raise ValueError("loads_per_commit must be at least 1")
    store.create_if_missing()
    store.finish_interrupted_swap()
    ledger = store.records.ledger
    if interrupted_ids := _collect_load_ids(ledger.unfinished()):
        load_incremental(store, _build_delivery(raw_df, interrupted_ids))
        ledger.finish(interrupted_ids)
    with cached(raw_df.select("load_id").distinct()) as loads_df:
        while load_ids := _get_next_load_ids(loads_df, ledger, loads_per_commit):
            with parsed(_build_delivery(raw_df, load_ids)) as batch:
                ledger.begin(_compute_load_stats(batch, store))
                merge(store, batch)
            ledger.finish(load_ids)
    return ledger.finished()


def _get_next_load_ids(
    loads_df: DataFrame, ledger: Ledger, batch_size: int
) -> list[int]:
    pending_df = loads_df.join(ledger.finished(), "load_id", "left_anti")
    return _collect_load_ids(pending_df.orderBy("load_id").limit(batch_size))


def _collect_load_ids(loads_df: DataFrame) -> list[int]:
    load_ids = [row.load_id for row in loads_df.collect()]
    if None in load_ids:
        raise ValueError("every row of a backlog needs a load_id")
    return sorted(load_ids)


def _build_delivery(raw_df: DataFrame, load_ids: list[int]) -> Delivery:
    batch_df = raw_df.filter(col("load_id").isin(load_ids))
    return Delivery(
        f"loads {load_ids[0]} to {load_ids[-1]}", batch_df, ("load_id", "ingest_seq")
    )


def _compute_load_stats(batch: Batch, store: EventStore) -> DataFrame:
    """Compute per-load statistics for the ledger. Must run before the batch is merged."""
    stored_df = store.read_days(DaySet.of(batch.events, utc_date()))
    # Each key has one row per load here, so window partitions are bounded by the loads per commit.
    first_load_id = F.min("load_id").over(Window.partitionBy(*EVENT_KEY))
    key_stats_df = (
        batch.events.groupBy("load_id", *EVENT_KEY)
        .agg(count("*").alias("copies"))
        .join(
            stored_df.selectExpr(*EVENT_KEY, "true AS is_stored"),
            list(EVENT_KEY),
            "left",
        )
        .withColumn("is_new", isnull("is_stored") & (col("load_id") == first_load_id))
    )
    return (
        key_stats_df.unionByName(
            batch.rejected.select("load_id"), allowMissingColumns=True
        )
        .groupBy("load_id")
        .agg(
            expr("sum(coalesce(copies, 1)) AS rows_read"),
            expr("count_if(copies IS NULL) AS rows_rejected"),
            expr("count_if(is_new) AS keys_inserted"),
            expr("count_if(NOT is_new) AS keys_replaced"),
            expr("sum(coalesce(copies, 1) - 1) AS rows_collapsed"),
        )
    )
