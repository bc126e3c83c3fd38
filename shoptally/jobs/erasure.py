"""Erase users from the event store, its auxiliary tables and the published counts."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from shoptally.functions.calendar import utc_date
from shoptally.functions.days import DaySet
from shoptally.operators.counts import user_counts
from shoptally.operators.unwanted import (
    mark_rejected_users,
    mark_users,
    drop_unwanted_rows,
)
from shoptally.session import run_concurrently
from shoptally.sources.collections import CountCollections
from shoptally.sources.event_store import EventStore
from shoptally.sources.scratch import temporary_table
from shoptally.sources.tables import Table

log = logging.getLogger(__name__)


def erase_users(
    store: EventStore,
    collections: CountCollections,
    users: DataFrame,
    extra_tables: Sequence[Table] = (),
) -> DaySet:
    """Permanently delete the events of each ``user_id`` in ``users``; return the affected days.

    Rows are deleted from the store, its history, its quarantine and any ``extra_tables`` with a
    ``user_id``, such as the user-hours table. The ids are recorded so that later loads and repairs
    skip them.

    One scan of the key columns finds the affected days, and only those are rewritten. Counts are
    updated first: once the events are deleted, a retry could not tell which days to recount.
    """
    store.finish_interrupted_swap()
    records = store.records
    with temporary_table(users.select("user_id").dropna().distinct()) as erased_ids:
        mark_erased = partial(mark_users, erased_ids)
        affected_days = DaySet.of(
            mark_erased(store.read()).filter("unwanted"), utc_date()
        )
        log.info(
            "erasing users from %d days of %s", len(affected_days.numbers), store.path
        )
        records.erased_users.append(erased_ids.subtract(records.erased_users.read()))
        remaining_events = drop_unwanted_rows(
            mark_erased(store.read_days(affected_days))
        )
        collections.replace_days(user_counts(remaining_events), affected_days)
        run_concurrently(
            store.spark,
            partial(store.rewrite_days, remaining_events, affected_days),
            partial(
                records.quarantine.discard, partial(mark_rejected_users, erased_ids)
            ),
            *(
                partial(table.discard, mark_erased)
                for table in (records.history.versions, *extra_tables)
            ),
        )
    return affected_days
