"""Rebuild the store and the published counts by replaying a history of submitted runs.

Runs are not executed individually. An accepted full run overwrites all earlier state, so only the
last one and the accepted runs after it matter. These are applied together in one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    unix_date,
    when,
)

from shoptally.functions.calendar import utc_date
from shoptally.jobs.arguments import FULL, CountJobArgs, LoadJobArgs, JobArgs
from shoptally.jobs.load import load_full
from shoptally.jobs.storage import AnyStore
from shoptally.operators.counts import user_counts
from shoptally.operators.ingest import valid_events, with_arrival_time
from shoptally.session import run_concurrently
from shoptally.sources.collections import CountCollections
from shoptally.sources.deliveries import Delivery
from shoptally.sources.tables import Table

REJECTED_RUN_SCHEMA = {"run_id": "bigint", "reason": "string"}
RUN_LABEL_SCHEMA = {"run_id": "bigint"}

# Sentinel day number meaning "all days"; it is earlier than any valid timestamp.
_ALL_DAYS = -(2**31)


def replay_loads(
    store: AnyStore, runs: DataFrame, raw_events: DataFrame, refused: Table
) -> None:
    """Rebuild the store as if each of ``runs`` had loaded the ``raw_events`` with its ``load_id``.

    Rejected runs are skipped and written to ``refused``, a table with ``REJECTED_RUN_SCHEMA``.
    """
    effective_loads = _get_effective_runs(runs, LoadJobArgs, order=col("load_id"))
    rows = raw_events.join(effective_loads, "load_id", "left_semi")
    run_concurrently(
        store.spark,
        lambda: refused.overwrite(_get_rejected_runs(runs, LoadJobArgs, "load_id")),
        lambda: load_full(
            store, Delivery("replayed loads", rows, ("load_id", "ingest_seq"))
        ),
    )


def replay_counts(
    collections: CountCollections,
    runs: DataFrame,
    load_runs: DataFrame,
    raw_events: DataFrame,
    refused: Table,
) -> None:
    """Rebuild the collections, labelled with ``RUN_LABEL_SCHEMA``, by replaying the count ``runs``.

    Rejected runs are skipped and written to ``refused``, a table with ``REJECTED_RUN_SCHEMA``.
    """
    run_concurrently(
        collections.spark,
        lambda: refused.overwrite(_get_rejected_runs(runs, CountJobArgs, "run_id")),
        lambda: collections.replace_all(published_counts(runs, load_runs, raw_events)),
    )


def published_counts(
    runs: DataFrame, load_runs: DataFrame, raw_events: DataFrame
) -> DataFrame:
    """Return the counts per ``run_id`` left after replaying ``runs``; incremental runs append.

    Each run counts the valid ``raw_events`` from loads that started at or before it.
    """
    run_scope = when(col("incremental_run") == FULL, _ALL_DAYS).otherwise(
        unix_date(utc_date("started_at"))
    )
    effective_runs = _get_effective_runs(
        runs, CountJobArgs, order=struct("started_at", "run_id")
    )
    scoped_runs = effective_runs.select(
        "run_id", "started_at", run_scope.alias("scope")
    )

    # Give each event two join keys, so an equi-join matches both its day's runs and the full run.
    event_scopes = explode(array(unix_date(utc_date()), lit(_ALL_DAYS)))
    visible_events = (
        with_arrival_time(valid_events(raw_events), load_runs)
        .select("event_time", "user_id", "arrived_at", event_scopes.alias("scope"))
        .join(scoped_runs, "scope")
        .filter("arrived_at <= started_at")
    )
    return user_counts(visible_events, by=["run_id"])


def _get_effective_runs(
    runs: DataFrame, args_cls: type[JobArgs], order: Column
) -> DataFrame:
    """Return the accepted runs from the last full one onward, or all of them if none is full."""
    accepted = runs.filter(args_cls.refusal().isNull())
    last_full = (
        accepted.filter(col("incremental_run") == FULL).select(F.max(order)).scalar()
    )
    return accepted.filter(coalesce(order >= last_full, lit(True)))


def _get_rejected_runs(
    runs: DataFrame, args_cls: type[JobArgs], id_column: str
) -> DataFrame:
    validated = runs.select(
        col(id_column).alias("run_id"), args_cls.refusal().alias("reason")
    )
    return validated.filter("reason IS NOT NULL")
