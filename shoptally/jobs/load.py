"""Load job: ingest delivered CSV files into the keyed event store.

A full load overwrites the store. An incremental load upserts into it and fails if it is missing.
Rows without a valid key are quarantined and never fail a load. Rows belonging to erased users are
dropped.

The input is parsed once and staged as a typed table in the scratch folder. Later steps read only
the columns they need from it, and an unreadable delivery fails before the store is modified.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.functions.calendar import utc_date
from shoptally.functions.days import DaySet
from shoptally.jobs.arguments import LoadJobArgs
from shoptally.jobs.storage import DEFAULT_STORAGE, AnyStore, Storage
from shoptally.operators.ingest import (
    HAS_KEY,
    get_rejected_rows,
    prepare_for_upsert,
    validate_events,
    with_typed_values,
)
from shoptally.operators.repair import with_repaired_key
from shoptally.operators.unwanted import (
    mark_older,
    mark_rejected_users,
    mark_users,
    drop_unwanted_rows,
)
from shoptally.schemas import EVENT_KEY
from shoptally.session import cached, run_concurrently
from shoptally.sources.deliveries import Delivery, open_delivery
from shoptally.sources.event_store import EventStore
from shoptally.sources.records import DeliveryLog
from shoptally.sources.scratch import temporary_table

log = logging.getLogger(__name__)

# Spark limits the number of files per task, so small files bound the rows a task has to sort.
_PARSED_WRITE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": "100000"}


@dataclass(frozen=True)
class Batch:
    """A parsed ``delivery``, split into valid ``events`` (with duplicates) and ``rejected`` rows."""

    delivery: Delivery
    events: DataFrame
    rejected: DataFrame


def run_load(
    spark: SparkSession,
    args: LoadJobArgs,
    *,
    numbered: bool = False,
    csv_options: Mapping[str, str] | None = None,
    storage: Storage = DEFAULT_STORAGE,
) -> AnyStore:
    """Load ``args.csv_file`` as plain exports, or as ``numbered`` files using ``csv_options``."""
    store = storage.store(spark, args.store_space, args.store_table)
    load = load_incremental if args.incremental else load_full
    with open_delivery(spark, args.csv_file, numbered, csv_options) as delivery:
        load(store, delivery)
    return store


def load_full(store: AnyStore, delivery: Delivery) -> None:
    """Overwrite the store with a delivery and reset its load metadata."""
    log.info("replacing %s with %s", store.path, delivery.name)
    with parsed(delivery) as batch:
        batch = _exclude_erased_users(store, batch)
        store.records.forget_loads()
        run_concurrently(
            store.spark,
            lambda: store.reload(batch.events, delivery.version),
            lambda: _record_rejections(store, batch, DeliveryLog.start_over),
        )


def load_incremental(store: AnyStore, delivery: Delivery) -> DaySet:
    """Upsert a delivery and return the affected days. Idempotent."""
    store.require()
    with parsed(delivery) as batch:
        return merge(store, batch)


@contextmanager
def parsed(delivery: Delivery) -> Iterator[Batch]:
    """Parse and stage a delivery, yielding a batch that is valid only inside the context."""
    # Shuffle compression only exploits nearby repeats, so sort by user. In arrival order, higher
    # traffic spreads a session's rows further apart, until each stores its session token in full.
    sorted_rows = validate_events(delivery.rows).sortWithinPartitions(
        "user_id", "event_time"
    )
    with temporary_table(sorted_rows, **_PARSED_WRITE_OPTIONS) as staged:
        yield Batch(
            delivery,
            staged.filter(HAS_KEY).drop("rejection"),
            get_rejected_rows(staged),
        )


def merge(store: AnyStore, batch: Batch) -> DaySet:
    """Upsert a batch, record its rejected rows and files, and return the affected days."""
    log.info("merging %s into %s", batch.delivery.name, store.path)
    batch = _exclude_erased_users(store, batch)
    affected_days, _ = run_concurrently(
        store.spark,
        lambda: _upsert(store, batch),
        lambda: _record_rejections(store, batch, DeliveryLog.record),
    )
    return affected_days


def load_repaired(store: EventStore) -> DaySet:
    """Insert quarantined rows whose key can be repaired and return the affected days.

    A repaired row never replaces a stored one, so no file is rewritten and reruns are idempotent.
    Erased users and expired days are excluded. The quarantine is left unchanged as an audit trail
    of what was delivered.
    """
    store.finish_interrupted_swap()
    records = store.records
    repaired = with_typed_values(
        with_repaired_key(records.quarantine.read()).filter(HAS_KEY)
    )
    cutoff = records.expiries.read().select(F.max("cutoff")).scalar()
    repaired = drop_unwanted_rows(
        mark_older(
            cutoff,
            drop_unwanted_rows(mark_users(records.erased_users.read(), repaired)),
        )
    )
    with cached(
        prepare_for_upsert(
            repaired, ("ingest_seq", "file_name", "line_no"), store.columns
        )
    ) as events:
        affected_days = DaySet.of(events, utc_date())
        store.append_missing(events, EVENT_KEY, affected_days)
    return affected_days


def _exclude_erased_users(store: AnyStore, batch: Batch) -> Batch:
    if not store.records.erased_users.exists():
        return batch
    erased_ids = store.records.erased_users.read()
    events = mark_users(erased_ids, batch.events)
    rejected = mark_rejected_users(erased_ids, batch.rejected)
    return Batch(
        batch.delivery, drop_unwanted_rows(events), drop_unwanted_rows(rejected)
    )


def _upsert(store: AnyStore, batch: Batch) -> DaySet:
    """Upsert a batch's events.

    With history enabled, each key gets the highest ``ingest_seq`` among loads not rolled back.
    """
    history = store.records.history
    if not history.is_kept():
        return store.upsert(batch.events, batch.delivery.version)
    store.finish_interrupted_swap()
    affected_days = DaySet.of(batch.events, utc_date())
    with history.enter(
        batch.events, store.read_days(affected_days), affected_days
    ) as versions:
        return store.upsert(versions, ["ingest_seq"])


def _record_rejections(
    store: AnyStore, batch: Batch, write: Callable[[DeliveryLog, DataFrame, str], None]
) -> None:
    delivery, records = batch.delivery, store.records
    write(records.quarantine, batch.rejected, delivery.name)
    if delivery.refused_files is not None:
        write(records.refused_files, delivery.refused_files, delivery.name)
        if num_rejected := delivery.refused_files.count():
            log.warning(
                "%d files have a wrong header; see %s",
                num_rejected,
                records.refused_files.path,
            )
