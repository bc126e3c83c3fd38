from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from shoptally.jobs.count import count_all
from shoptally.jobs.erasure import erase_users
from shoptally.jobs.load import load_full, load_incremental, load_repaired
from shoptally.jobs.summaries import ActiveUserHours
from shoptally.jobs.upkeep import compact, expire_events, sample_users, write_sample
from shoptally.reports.audits import audit_store
from shoptally.sources.deliveries import Delivery
from tests.rows import (
    at,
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


@pytest.fixture
def fragmented(spark, store):
    """Return a store with a day of week 52 in six unsorted files and a day of week 51 in one file."""
    times = (at("2019-12-22") + timedelta(seconds=n * 37 % 6000) for n in range(6000))
    unsorted_df = make_events_df(
        spark, *(make_event(time, n % 50) for n, time in enumerate(times))
    )
    events_df = unsorted_df.union(
        make_events_df(spark, make_event("2019-12-20", 1))
    ).repartition(6)
    with_epoch_day_df = events_df.selectExpr(
        "*", "unix_seconds(event_time) DIV 86400 AS epoch_day"
    )
    with_epoch_day_df.write.partitionBy(*store.partition_by).parquet(store.path)
    return store


def read_sort_keys(file):
    return [
        (row["event_time"], row["user_id"])
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def test_compaction_sorts_and_rewrites_only_fragmented_weeks(fragmented):
    rows = values(fragmented.read())
    unaffected_files = data_files(f"{fragmented.path}/year=2019/week=51")
    report_df = compact(fragmented)
    assert values(
        report_df, "week", "row_count", "user_count", "files_before", "files_after"
    ) == [
        (51, 1, 1, 1, 1),
        (52, 6000, 50, 6, 1),
    ]
    [compacted_file] = data_files(fragmented.path) - unaffected_files
    assert read_sort_keys(compacted_file) == sorted(read_sort_keys(compacted_file))
    assert values(fragmented.read()) == rows


def test_compaction_splits_large_day_into_non_overlapping_sorted_files(fragmented):
    week_dir = f"{fragmented.path}/year=2019/week=52"
    total_bytes = sum(file.stat().st_size for file in data_files(week_dir))
    compact(fragmented, target_file_bytes=total_bytes // 3 + 1)
    keys_per_file = sorted(read_sort_keys(file) for file in data_files(week_dir))
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) == 3 and len(keys) == 6000 and keys == sorted(keys)


def test_expiry_uses_event_time_not_week_number(spark, store):
    expired_times = ["2019-01-02", "2019-11-20", "2019-12-03 23:59:59"]
    retained_times = ["2019-12-04", "2019-12-10", "2019-12-30"]
    store.overwrite(
        make_events_df(
            spark, *(make_event(time, 1) for time in expired_times + retained_times)
        )
    )
    unaffected_files = data_files(f"{store.path}/year=2019/week=50")

    assert values(expire_events(store, date(2019, 12, 4))) == [
        (2019, 1, 1, 1, at("2019-12-30"), "trimmed"),
        (2019, 47, 1, 0, None, "dropped"),
        (2019, 49, 1, 1, at("2019-12-04"), "trimmed"),
        (2019, 50, 0, 1, at("2019-12-10"), "untouched"),
    ]
    assert values(store.read(), "event_time") == [
        (at(time),) for time in retained_times
    ]
    assert data_files(f"{store.path}/year=2019/week=50") == unaffected_files
    assert not data_files(f"{store.path}/year=2019/week=47")
    assert set(values(expire_events(store, date(2019, 12, 4)), "action")) == {
        ("untouched",)
    }


def test_erasure_removes_users_from_store_and_counts_after_interruption(
    spark, store, collections
):
    retained_keys = [(at("2019-12-10 10:00"), 1), (at("2019-12-28 10:00"), 1)]
    erased_keys = [
        (at("2019-12-28 10:00"), 2),
        (at("2019-12-27 11:00"), 2),
        (at("2020-01-06"), 3),
    ]
    store.overwrite(
        make_events_df(
            spark, *(make_event(*key) for key in retained_keys + erased_keys)
        )
    )
    count_all(store, collections)
    unaffected_files = data_files(f"{store.path}/year=2019/week=50")
    users_df = make_df(spark, {"user_id": "bigint"}, [(2,), (2,), (3,), (4,), (None,)])

    with stopped_after(store, "replace_partitions"):
        erase_users(store, collections, users_df)
    erase_users(store, collections, users_df)
    assert values(store.read(), "event_time", "user_id") == retained_keys
    assert values(collections.read()) == expected_user_counts(retained_keys)
    assert data_files(f"{store.path}/year=2019/week=50") == unaffected_files


def test_repair_and_load_do_not_restore_erased_users(
    spark, store, collections, tmp_path
):
    # The malformed IDs and timestamps are synthetic.
    rows = [
        make_raw_event(n, f"2019-12-2{n}", user)
        for n, user in enumerate([7, "u7", 8, "u8", "guest"])
    ]
    rows.append(make_raw_event(5, "2019-12-29", 7, event_time="2019-12-29T10:00:00Z"))
    store.create_if_missing()
    store.records.history.begin()
    load_incremental(store, Delivery("a", make_raw_df(spark, *rows)))
    user_hours = ActiveUserHours(spark, str(tmp_path / "user_hours"))
    user_hours.build(store.read())

    erase_users(
        store, collections, make_df(spark, {"user_id": "bigint"}, [(7,)]), [user_hours]
    )
    load_incremental(store, Delivery("b", make_raw_df(spark, *rows[:2])))
    load_repaired(store)
    assert values(store.read(), "user_id") == [(8,), (8,)]
    assert values(store.records.quarantine.read(), "user_id") == [("guest",), ("u8",)]
    for table in (user_hours, store.records.history.versions):
        assert values(table.read(), "user_id") == [(8,)]


def test_repair_does_not_restore_expired_events(spark, store):
    # The malformed IDs are synthetic.
    expired_row = make_raw_event(1, "2019-11-01", "u1")
    retained_row = make_raw_event(2, "2019-12-10", "u2")
    load_full(store, Delivery("a", make_raw_df(spark, expired_row, retained_row)))
    load_repaired(store)
    expire_events(store, date(2019, 12, 4))
    assert values(store.records.quarantine.read(), "user_id") == [("u2",)]
    load_incremental(store, Delivery("again", make_raw_df(spark, expired_row)))
    load_repaired(store)
    assert values(store.read(), "user_id") == [(2,)]


def test_sample_keeps_all_events_per_user_regardless_of_id_pattern(spark):
    events_df = spark.range(30_000).selectExpr("id DIV 3 * 1024 AS user_id")
    sampled_counts = values(sample_users(events_df, 0.1).groupBy("user_id").count())
    assert abs(len(sampled_counts) - 1000) <= 150 and {
        count for _, count in sampled_counts
    } == {3}
    subset_sample = values(
        sample_users(events_df.filter("user_id < 1e6").distinct(), 0.1)
    )
    assert subset_sample == [(user,) for user, _ in sampled_counts if user < 1e6]


def test_write_sample_rejects_source_as_target(store):
    with pytest.raises(ValueError, match="of its own"):
        write_sample(store, store, 0.1)


def test_store_audit_detects_null_keys_wrong_partitions_and_duplicates(spark):
    valid_row = make_event("2019-12-29", 1)
    rows = [
        valid_row,
        valid_row,
        valid_row | {"user_id": None},
        valid_row | {"week": 52},
        make_event("2020-01-05", 1),
    ]
    assert values(audit_store(make_events_df(spark, *rows))) == [
        (2019, 1, 3, 1, 0, 1, False),
        (2019, 52, 1, 0, 1, 0, False),
        (2020, 2, 1, 0, 0, 0, True),
    ]
