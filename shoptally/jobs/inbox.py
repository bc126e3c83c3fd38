"""Load a folder's plain exports in batches, tracking processed files in a ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptally.functions.days import DaySet
from shoptally.jobs.load import Batch, merge, parsed
from shoptally.jobs.storage import AnyStore
from shoptally.sources.deliveries import export_delivery, list_files
from shoptally.sources.event_store import EventStore
from shoptally.sources.scratch import temporary_table

FILES_PER_COMMIT = 1000


def load_files(store: AnyStore, inbox: str, paths: Sequence[str]) -> DaySet:
    """Upsert the given export files, then record them as processed. Idempotent."""
    store.require()
    with export_delivery(store.spark, inbox, only=paths) as delivery, parsed(
        delivery
    ) as batch:
        affected_days = merge(store, batch)
        store.records.finished_files.record(_compute_file_stats(batch), delivery.name)
    return affected_days


def load_pending_files(
    store: EventStore, inbox: str, files_per_commit: int = FILES_PER_COMMIT
) -> DataFrame:
    """Upsert unprocessed exports in file name order and return the ledger."""
    if files_per_commit < 1:
        raise ValueError("files_per_commit must be at least 1")
    store.create_if_missing()
    ledger = store.records.finished_files
    with temporary_table(list_files(store.spark, inbox)) as files:
        while paths := _get_next_file_paths(files, ledger.read(), files_per_commit):
            load_files(store, inbox, paths)
    return ledger.read().select("file_name", "rows_read", "rows_rejected")


def _get_next_file_paths(
    files: DataFrame, processed: DataFrame, batch_size: int
) -> list[str]:
    pending = files.select("file_name").subtract(processed.select("file_name"))
    next_batch = files.join(pending.orderBy("file_name").limit(batch_size), "file_name")
    return [file.path for file in next_batch.select("path").collect()]


def _compute_file_stats(batch: Batch) -> DataFrame:
    """Return ``file_name, rows_read, rows_rejected`` per file, including files with no rows."""
    events = batch.events.selectExpr("file_name", "false AS is_rejected")
    rows = events.union(batch.rejected.selectExpr("file_name", "true"))
    return (
        rows.unionByName(batch.delivery.files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            expr("count(is_rejected) rows_read"),
            expr("count_if(is_rejected) rows_rejected"),
        )
    )
