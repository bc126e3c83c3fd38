"""Tests for rolling back loads. All rows, including malformed ones, are synthetic."""

import pytest

from shoptally.jobs.count import count_all
from shoptally.jobs.load import load_incremental
from shoptally.jobs.rollback import roll_back_loads
from shoptally.sources.deliveries import Delivery
from tests.rows import (
    expected_user_counts,
    data_files,
    make_event,
    make_events_df,
    make_df,
    make_raw_event,
    make_raw_df,
    values,
)
from tests.stops import stopped_after
from tests.work import make_large_rows, measure_shuffle_ratio

NOON = "2019-12-29 12:00"


def make_load_ids_df(spark, *load_ids):
    return make_df(spark, {"load_id": "bigint"}, zip(load_ids))


def test_rollback_fully_reverts_load_after_interruption(spark, store, collections):
    def make_delivery(load_id, *users, extra_rows=()):
        brand = f"load {load_id}"
        rows = (
            make_raw_event(10 * load_id + n, NOON, u, load_id, brand=brand)
            for n, u in enumerate(users)
        )
        return Delivery(brand, make_raw_df(spark, *rows, *extra_rows))

    store.overwrite(
        make_events_df(
            spark, make_event(NOON, 1, brand="stored"), make_event("2019-12-30", 9)
        )
    )
    store.records.history.begin()
    bad_delivery = make_delivery(
        2, 1, 2, 3, "faulty", extra_rows=[make_raw_event(29, "2020-01-06", 4, 2)]
    )
    for delivery in (make_delivery(1, 2, "guest"), bad_delivery, make_delivery(3, 3)):
        load_incremental(store, delivery)
    count_all(store, collections)
    unaffected_files = data_files(f"{store.path}/year=2019/week=1/epoch_day=18260")

    with stopped_after(store, "replace_partitions"):
        roll_back_loads(store, collections, make_load_ids_df(spark, 2))
    changes_df = roll_back_loads(store, collections, make_load_ids_df(spark, 2))
    assert values(changes_df, "user_id", "action", "brand") == [
        (1, "restored", "stored"),
        (2, "restored", "load 1"),
        (4, "removed", None),
    ]
    assert values(store.records.quarantine.read(), "user_id") == [("guest",)]
    event_keys = values(store.read(), "event_time", "user_id")
    assert values(collections.read()) == expected_user_counts(event_keys)
    assert unaffected_files and unaffected_files <= data_files(store.path)

    load_incremental(store, bad_delivery)
    roll_back_loads(store, collections, make_load_ids_df(spark, 3, 77))
    assert values(store.read(), "user_id", "brand") == [
        (1, "stored"),
        (2, "load 1"),
        (9, None),
    ]


def test_rollback_rejects_store_without_history(spark, store, collections):
    store.create_if_missing()
    with pytest.raises(ValueError, match="keeps no history"):
        roll_back_loads(store, collections, make_load_ids_df(spark, 1))


def test_load_and_rollback_each_shuffle_rows_once(spark, store, collections):
    store.create_if_missing()
    store.records.history.begin()
    rows = make_large_rows()
    delivery = Delivery("all", make_raw_df(spark, *rows))
    load_ids_df = make_load_ids_df(spark, 3)
    assert (
        0.5
        < measure_shuffle_ratio(spark, lambda: load_incremental(store, delivery))
        < 1.5
    )
    assert (
        0.5
        < measure_shuffle_ratio(
            spark, lambda: roll_back_loads(store, collections, load_ids_df)
        )
        < 1.5
    )
    expected = sorted((row["user_session"],) for row in rows if row["load_id"] != 3)
    assert values(store.read(), "user_session") == expected


def test_history_records_each_version_once_despite_duplicates_and_retry(spark, store):
    store.overwrite(make_events_df(spark, make_event(NOON, 1, brand="stored")))
    history = store.records.history
    history.begin()
    rows = [
        make_raw_event(1, NOON, 1, brand="a"),
        *[make_raw_event(2, NOON, 2, brand="b")] * 2,
        make_raw_event(None, NOON, 3),
    ]
    delivery = Delivery("all", make_raw_df(spark, *rows))
    with stopped_after(history.versions, "append", call=2):
        load_incremental(store, delivery)
    load_incremental(store, delivery)
    recorded_versions = values(history.versions.read(), "user_id", "ingest_seq")
    assert recorded_versions == [(1, None), (1, 1), (2, 2), (3, None)]
    assert values(store.read(), "user_id", "brand") == [(1, "a"), (2, "b"), (3, None)]
