"""Tests for the load job. The invalid rows are synthetic."""

from datetime import date

import pytest

from shoptally import schemas
from shoptally.jobs.arguments import CountJobArgs, LoadJobArgs
from shoptally.jobs.load import load_full, load_incremental, load_repaired, run_load
from shoptally.sources.deliveries import Delivery
from shoptally.sources.event_store import EventStore
from tests.rows import (
    at,
    data_files,
    make_event,
    make_events_df,
    make_df,
    make_raw_event,
    make_raw_df,
    values,
    write_csv,
)
from tests.work import make_large_rows, measure_shuffle_ratio

NOON = "2019-12-29 12:00"
ARGUMENTS = {
    "store_space": "shop",
    "store_table": "e",
    "incremental_run": "0",
    "csv_file": "a.csv",
}
INVALID_ARGUMENTS = [
    {"store_space": None},
    {"store_table": "", "csv_file": ""},
    *({"incremental_run": mode} for mode in (None, "", "2", "00", " 1", "true")),
]


def delivery(spark, name, *rows):
    return Delivery(name, make_raw_df(spark, *rows))


def make_full_load_run(base_dir, csv_file):
    return LoadJobArgs(
        **ARGUMENTS | {"store_space": str(base_dir), "csv_file": str(csv_file)}
    )


def test_argument_validation_matches_between_python_and_spark(spark):
    invalid_runs = [ARGUMENTS | overrides for overrides in INVALID_ARGUMENTS]
    errors = [
        str(pytest.raises(ValueError, LoadJobArgs, **run).value) for run in invalid_runs
    ]
    run_rows = [
        run | {"load_id": load_id}
        for load_id, run in enumerate([*invalid_runs, ARGUMENTS])
    ]
    validation_df = make_df(spark, schemas.LOAD_RUN, run_rows).select(
        "load_id", LoadJobArgs.refusal()
    )
    assert values(validation_df) == list(enumerate([*errors, None]))


def test_count_job_requires_collection_names():
    valid_args = dict.fromkeys(CountJobArgs.argument_names(), "1")
    with pytest.raises(ValueError, match="missing arguments: daily_collection"):
        CountJobArgs(**valid_args | {"daily_collection": ""})


def test_full_load_overwrites_store_with_latest_row_per_key(spark, store):
    load_full(
        store,
        delivery(
            spark,
            "old",
            make_raw_event(9, "2019-10-01", 9),
            make_raw_event(10, NOON, "nobody"),
        ),
    )
    rows = [
        make_raw_event(2, NOON, "007", event_type="cart"),
        make_raw_event(2, NOON, "007", event_type="cart"),
        make_raw_event(1, NOON, 7, event_type="view", brand="acme"),
        make_raw_event(3, NOON, "guest"),
    ]
    load_full(store, delivery(spark, "new", *rows))
    assert store.read().dtypes == list(schemas.STORED_EVENT.items())
    assert values(store.read(), "user_id", "event_type", "brand") == [(7, "cart", None)]
    assert values(store.records.quarantine.read(), "user_id", "reason") == [
        ("guest", "user_id")
    ]


def test_full_load_shuffles_rows_once(spark, store):
    rows = make_large_rows()
    batch = delivery(spark, "all", *rows)
    assert 0.5 < measure_shuffle_ratio(spark, lambda: load_full(store, batch)) < 1.5
    assert values(store.read(), "user_session") == sorted(
        (row["user_session"],) for row in rows
    )


def test_incremental_load_upserts_whole_rows_and_preserves_other_partitions(
    spark, store
):
    existing_events = [
        make_event("2019-12-20", 1, brand="other week"),
        make_event("2019-01-02", 2, brand="same partition"),
        make_event(NOON, 3, brand="same second"),
        make_event(NOON, 4, brand="replaced", price=1.0),
    ]
    store.overwrite(make_events_df(spark, *existing_events))
    files_before = data_files(f"{store.path}/year=2019/week=51")
    batch = delivery(
        spark,
        "a",
        make_raw_event(-5, NOON, 4),
        make_raw_event(2, "2020-01-06", 5),
        make_raw_event(3, NOON, "guest"),
    )

    for _ in range(2):
        affected_days = load_incremental(store, batch)
        assert affected_days.dates() == [date(2019, 12, 29), date(2020, 1, 6)]
        assert values(store.read(), "user_id", "brand", "price") == [
            (1, "other week", None),
            (2, "same partition", None),
            (3, "same second", None),
            (4, None, None),
            (5, None, None),
        ]
        assert store.records.quarantine.read().count() == 1
    assert data_files(f"{store.path}/year=2019/week=51") == files_before


def test_delivery_without_valid_rows_only_updates_quarantine(spark, store):
    load_full(
        store,
        delivery(
            spark, "a", make_raw_event(1, NOON, 1), make_raw_event(2, NOON, "guest")
        ),
    )
    files_before = data_files(store.path)
    assert not load_incremental(
        store, delivery(spark, "b", make_raw_event(3, NOON, "guest"))
    )
    assert data_files(store.path) == files_before
    assert values(store.records.quarantine.read(), "delivery", "ingest_seq") == [
        ("a", 2),
        ("b", 3),
    ]


def test_incremental_load_requires_existing_store(spark, store):
    with pytest.raises(FileNotFoundError, match="run a full load first"):
        load_incremental(store, delivery(spark, "a", make_raw_event(1, NOON, 1)))


def test_loads_extreme_timestamps(spark, store):
    timestamps = [
        "0001-01-01 00:00:00 GMT+05:00",
        "1582-10-10 12:00:00 UTC",
        "9999-12-31 23:00:00 GMT-05:00",
    ]
    batch = delivery(
        spark,
        "a",
        *(make_raw_event(n, NOON, n, event_time=ts) for n, ts in enumerate(timestamps)),
    )
    load_full(store, batch)
    load_incremental(store, batch)
    assert values(store.read(), "year") == [(0,), (1582,), (10_000,)]


def test_reopened_store_retains_ingest_seq_versioning(spark, store):
    EventStore(spark, store.path, keep_ingest_seq=True).create_if_missing()
    reopened = EventStore(spark, store.path)
    load_incremental(
        reopened, delivery(spark, "a", make_raw_event(5, NOON, 1, brand="newer"))
    )
    load_incremental(
        reopened, delivery(spark, "b", make_raw_event(4, NOON, 1, brand="older"))
    )
    assert values(reopened.read(), "brand", "ingest_seq") == [("newer", 5)]


def test_export_deduplication_keeps_last_row_by_file_and_line(spark, tmp_path):
    inbox = tmp_path / "inbox"
    first_file_rows = [
        make_raw_event(0, NOON, 1, brand="x"),
        make_raw_event(0, NOON, 1, brand="y"),
        make_raw_event(0, NOON, 2, brand="x"),
    ]
    write_csv(inbox / "a.csv", schemas.EVENT, first_file_rows)
    write_csv(
        inbox / "b.csv",
        schemas.EVENT,
        [make_raw_event(0, NOON, 2, brand="z"), make_raw_event(0, NOON, "guest")],
    )
    write_csv(inbox / "c.csv", ["when", "who"], [])
    store = run_load(spark, make_full_load_run(tmp_path, inbox))
    assert values(store.read(), "user_id", "brand") == [(1, "y"), (2, "z")]
    [(file_name, line_no)] = values(
        store.records.quarantine.read(), "file_name", "line_no"
    )
    assert file_name.endswith("/b.csv") and line_no == 3
    assert values(store.records.refused_files.read(), "header") == [("when,who",)]


def test_unreadable_delivery_fails_before_store_is_dropped(spark, tmp_path):
    valid_csv = write_csv(
        tmp_path / "good.csv", schemas.RAW_EVENT, [make_raw_event(1, NOON, 1)]
    )
    invalid_csv = write_csv(
        tmp_path / "bad.csv",
        list(schemas.RAW_EVENT)[::-1],
        [make_raw_event(2, NOON, 2)],
    )
    store = run_load(spark, make_full_load_run(tmp_path, valid_csv), numbered=True)
    with pytest.raises(Exception, match="bad.csv"):
        run_load(spark, make_full_load_run(tmp_path, invalid_csv), numbered=True)
    assert values(store.read(), "user_id") == [(1,)]


def test_load_repaired_is_idempotent_and_insert_only(spark, store):
    rows = [
        make_raw_event(1, NOON, 1, brand="stored"),
        make_raw_event(2, NOON, "u1"),
        make_raw_event(3, NOON, "u2", price="2.5"),
    ]
    load_full(store, delivery(spark, "a", *rows, make_raw_event(4, NOON, "guest")))
    for _ in range(2):
        load_repaired(store)
    assert values(store.read(), "event_time", "user_id", "brand", "price") == [
        (at(NOON), 1, "stored", None),
        (at(NOON), 2, None, 2.5),
    ]


def test_quarantine_keeps_rejected_rows_when_input_path_is_reused(
    spark, store, tmp_path
):
    store.create_if_missing()
    arguments = {
        "store_space": str(tmp_path),
        "store_table": "events",
        "incremental_run": "1",
    }
    for user_id in ("monday", "tuesday"):
        write_csv(
            tmp_path / "inbox/today.csv",
            schemas.EVENT,
            [make_raw_event(0, NOON, user_id)],
        )
        for _ in range(2):
            run_load(spark, LoadJobArgs(**arguments, csv_file=str(tmp_path / "inbox")))
    assert values(store.records.quarantine.read(), "user_id") == [
        ("monday",),
        ("tuesday",),
    ]


@pytest.mark.parametrize("numbered", [False, True])
def test_empty_input_directory_does_not_truncate_store(spark, tmp_path, numbered):
    store = EventStore(spark, f"{tmp_path}/e")
    store.overwrite(make_events_df(spark, make_event(NOON, 1)))
    (tmp_path / "inbox").mkdir()
    with pytest.raises(FileNotFoundError, match="no file to load"):
        run_load(
            spark, make_full_load_run(tmp_path, tmp_path / "inbox"), numbered=numbered
        )
    assert store.read().count() == 1


def test_interleaved_sessions_do_not_shuffle_token_with_every_row(spark, store):
    rows = make_large_rows()
    num_users = len(rows) // 10
    tokens = [row["user_session"] for row in rows[:num_users]]
    rows = [
        row | {"user_id": str(n % num_users), "user_session": tokens[n % num_users]}
        for n, row in enumerate(rows)
    ]
    batch = Delivery("a", delivery(spark, "a", *rows).rows.coalesce(1))
    store.create_if_missing()
    assert (
        0.05
        < measure_shuffle_ratio(spark, lambda: load_incremental(store, batch))
        < 0.5
    )
    assert values(store.read(), "user_session") == sorted(
        (row["user_session"],) for row in rows
    )
