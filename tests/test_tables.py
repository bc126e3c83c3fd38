import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from shoptally.functions.days import DaySet
from shoptally.sources.event_store import EventStore
from shoptally.sources.tables import FileFormat, InterruptedWrite
from tests.rows import at, data_files, make_event, make_events_df, values

DECEMBER_28 = make_event("2019-12-28", 1)
DECEMBER_29 = make_event("2019-12-29", 2)


def test_store_is_partitioned_by_week_and_day_and_sorted_within_files(spark, store):
    times = (at("2019-12-27") + timedelta(hours=n * 37 % 200) for n in range(400))
    store.overwrite(
        make_events_df(spark, *(make_event(time, -n) for n, time in enumerate(times)))
    )
    files = data_files(store.path)
    assert len({file.parent for file in files}) == 9
    assert {str(file.parents[1].relative_to(store.path)) for file in files} == {
        "year=2019/week=52",
        "year=2019/week=1",
        "year=2020/week=1",
    }
    for file in files:
        parquet_file = pq.ParquetFile(file)
        keys = [
            (row["event_time"], row["user_id"])
            for row in parquet_file.read().to_pylist()
        ]
        assert keys == sorted(keys)
        assert parquet_file.metadata.row_group(0).column(0).statistics.has_min_max


def test_read_days_prunes_other_partitions(spark, store):
    store.overwrite(
        make_events_df(spark, make_event("2019-01-02", 3), DECEMBER_28, DECEMBER_29)
    )
    for file in data_files(f"{store.path}/year=2019/week=52"):
        file.write_text("corrupted on purpose for this test")
    assert values(store.read_days(DaySet.only(date(2019, 12, 29))), "user_id") == [(2,)]


def test_read_days_lists_only_files_for_requested_day(spark, store):
    store.overwrite(
        make_events_df(spark, DECEMBER_28, DECEMBER_29, make_event("2019-12-30", 3))
    )
    [file] = store.read_days(DaySet.only(date(2019, 12, 29))).inputFiles()
    assert "/year=2019/week=1/epoch_day=18259/" in file
    assert store.read_days(DaySet.only(date(2019, 12, 31))).inputFiles() == []


def test_late_row_upsert_rewrites_only_its_day_partition(spark, store):
    store.overwrite(
        make_events_df(
            spark, *(make_event(f"2019-12-{day}", 1) for day in range(22, 29))
        )
    )
    files_before = data_files(store.path)
    store.upsert(make_events_df(spark, make_event("2019-12-24", 2)), version=[])
    assert [file.parent.name for file in files_before - data_files(store.path)] == [
        "epoch_day=18254"
    ]
    assert store.read().count() == 8


def test_reads_unpartitioned_table_and_rejects_upsert_without_day_partitions(
    spark, store, tmp_path
):
    events_df = make_events_df(spark, DECEMBER_28, DECEMBER_29)
    day = DaySet.only(date(2019, 12, 29))
    events_df.write.parquet(f"{tmp_path}/plain")
    assert values(EventStore(spark, f"{tmp_path}/plain").read_days(day), "user_id") == [
        (2,)
    ]
    events_df.write.partitionBy("year", "week").parquet(store.path)
    with pytest.raises(ValueError, match="outside the days' folders"):
        store.upsert(events_df, version=[])


def test_write_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    config_key = "spark.sql.parquet.outputTimestampType"
    session.conf.set(config_key, "INT96")
    EventStore(session, str(tmp_path)).overwrite(make_events_df(session, DECEMBER_28))
    assert session.conf.get(config_key) == "INT96"


@pytest.mark.parametrize("name", ["orc", "json"])
def test_store_supports_other_file_formats(spark, tmp_path, name):
    store = EventStore(spark, str(tmp_path), FileFormat(name))
    store.overwrite(make_events_df(spark, DECEMBER_28, DECEMBER_29))
    store.upsert(make_events_df(spark, DECEMBER_29 | {"price": 2.5}), version=[])
    assert values(store.read(), "event_time", "price", "week") == [
        (at("2019-12-28"), None, 52),
        (at("2019-12-29"), 2.5, 1),
    ]


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        EventStore(spark, str(tmp_path)).overwrite(make_events_df(spark, DECEMBER_28))
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


def test_read_raises_for_missing_store_but_not_for_empty_store(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read()
    store.overwrite(make_events_df(spark))
    assert store.read().isEmpty()


def test_failed_partition_overwrite_preserves_existing_rows(spark, store):
    store.overwrite(make_events_df(spark, DECEMBER_28, DECEMBER_29))
    failing_col = when(col("user_id") == 2, raise_error("lost task")).cast("string")
    with pytest.raises(PySparkException, match="lost task"):
        store.replace_partitions(store.read().withColumn("brand", failing_col))
    assert values(store.read(), "user_id") == [(1,), (2,)]


def test_interrupted_partition_swap_is_detected_and_completed(spark, store):
    store.overwrite(make_events_df(spark, DECEMBER_28, DECEMBER_29))
    # Simulate a crash after Spark deletes the old partition but before it moves the staged one in.
    staging_dir = Path(store.path, ".spark-staging-1")
    (staging_dir / "year=2019").mkdir(parents=True)
    shutil.move(f"{store.path}/year=2019/week=1", staging_dir / "year=2019")
    (staging_dir / "_SUCCESS").touch()

    with pytest.raises(InterruptedWrite):
        store.read()
    store.upsert(make_events_df(spark, make_event("2019-12-29", 3)), version=[])
    store.finish_interrupted_swap()
    assert values(store.read(), "user_id") == [(1,), (2,), (3,)]


def test_uncommitted_staging_files_are_ignored(spark, store):
    store.overwrite(make_events_df(spark, DECEMBER_28))
    uncommitted_dir = Path(store.path, ".spark-staging-1/_temporary/0")
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text(
        "cut short on purpose for this test"
    )
    store.finish_interrupted_swap()
    assert values(store.read(), "user_id") == [(1,)]
