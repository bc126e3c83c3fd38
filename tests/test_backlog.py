"""Tests for backlog loading and load replay. The malformed rows are synthetic test data."""

import pytest

from shoptally import schemas
from shoptally.jobs.backlog import load_backlog
from shoptally.jobs.replay import REJECTED_RUN_SCHEMA, replay_loads
from shoptally.sources.event_store import EventStore
from shoptally.sources.records import Ledger
from shoptally.sources.tables import Table
from tests.rows import at, data_files, make_df, make_raw_event, make_raw_df, values
from tests.stops import stopped_after

NOON = "2019-12-29 12:00"
BACKLOG = [
    make_raw_event(10, NOON, 1, load_id=1, brand="first"),
    make_raw_event(10, NOON, 1, load_id=1, brand="first"),
    make_raw_event(11, NOON, "guest", load_id=1),
    make_raw_event(12, NOON, 2, load_id=2),
    make_raw_event(5, NOON, 1, load_id=4, brand="later load"),
    make_raw_event(13, "2020-01-06", 3, load_id=4),
    make_raw_event(14, "2020-01-06", 3, load_id=7),
    make_raw_event(15, NOON, "guest", load_id=7),
]
# load_id, rows_read, rows_rejected, keys_inserted, keys_replaced, rows_collapsed
LEDGER = [
    (1, 3, 1, 1, 0, 1),
    (2, 1, 0, 1, 0, 0),
    (4, 2, 0, 1, 1, 0),
    (7, 2, 1, 0, 1, 0),
]


def assert_backlog_is_loaded(store, ledger_df):
    assert values(ledger_df) == LEDGER
    assert values(store.read(), "user_id", "brand") == [
        (1, "later load"),
        (2, None),
        (3, None),
    ]
    assert values(store.records.quarantine.read(), "ingest_seq") == [(11,), (15,)]


def test_ledger_accounts_for_all_rows_and_rerun_skips_completed_loads(spark, store):
    raw_df = make_raw_df(spark, *BACKLOG)
    load_backlog(store, raw_df)
    files_before = data_files(store.path)
    assert_backlog_is_loaded(store, load_backlog(store, raw_df))
    assert data_files(store.path) == files_before


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [(Ledger, "begin", 1), (Ledger, "finish", 1), (EventStore, "upsert", 2)],
)
def test_backlog_load_recovers_from_failure_at_any_step(
    spark, store, owner, step, call
):
    raw_df = make_raw_df(spark, *BACKLOG)
    with stopped_after(owner, step, call):
        load_backlog(store, raw_df, loads_per_commit=2)
    assert_backlog_is_loaded(store, load_backlog(store, raw_df, loads_per_commit=3))


def test_replayed_full_load_truncates_store_unless_rejected(spark, store, tmp_path):
    modes = {1: "1", 2: "1", 3: "0", 4: "1", 5: "00"}
    runs = [
        (load_id, at(NOON), mode, "shop", "events", "a.csv")
        for load_id, mode in modes.items()
    ]
    runs.append((7, at(NOON), "0", "shop", "", "a.csv"))
    rejected_runs = Table(spark, str(tmp_path / "refused"), REJECTED_RUN_SCHEMA)
    replay_loads(
        store,
        make_df(spark, schemas.LOAD_RUN, runs),
        make_raw_df(spark, *BACKLOG),
        rejected_runs,
    )
    assert values(store.read(), "user_id") == [(1,), (3,)]
    assert values(rejected_runs.read()) == [
        (5, "incremental_run must be 0 or 1"),
        (7, "missing arguments: store_table"),
    ]
