from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_from_unix_date

from shoptally.functions import calendar
from shoptally.functions.days import DaySet
from tests.rows import at, make_event, make_events_df, make_df, values, week_of

KNOWN_WEEKS = {
    date(2019, 10, 5): (2019, 40),
    date(2019, 10, 6): (2019, 41),
    date(2019, 12, 28): (2019, 52),
    date(2019, 12, 29): (2019, 1),
    date(2020, 1, 4): (2020, 1),
    date(2020, 1, 5): (2020, 2),
    date(2022, 12, 31): (2022, 53),
}


@pytest.mark.parametrize(("day", "partition"), KNOWN_WEEKS.items(), ids=str)
def test_weeks_start_on_sunday_and_new_year_is_in_week_one(day, partition):
    assert (
        calendar.partition_for_day(calendar.day_number(day))
        == week_of(day)
        == partition
    )


def test_read_and_write_partitions_match_for_every_day(spark):
    days = [date(1965, 1, 1) + timedelta(days=n) for n in range(40 * 365)]
    partition_cols = calendar.partition_columns(col("day"))
    actual = values(
        make_df(spark, {"day": "date"}, zip(days)).withColumns(partition_cols)
    )
    assert actual == [(day, *week_of(day)) for day in days]
    assert actual == [
        (day, *calendar.partition_for_day(calendar.day_number(day))) for day in days
    ]


def test_utc_date_and_hour_handle_pre_epoch_and_subsecond_timestamps(spark):
    timestamps = [
        at(t)
        for t in ("1969-12-31 23:59:59.500", "2019-12-28 23:59:59.999", "2019-12-29")
    ]
    df = make_df(spark, {"event_time": "timestamp"}, zip(timestamps))
    result_df = df.select(calendar.utc_date(), calendar.utc_hour())
    assert values(result_df) == [(ts.date(), ts.hour) for ts in timestamps]


def test_day_filter_is_start_inclusive_and_end_exclusive(spark):
    timestamps = (
        "2019-01-02",
        "2019-12-28 23:59:59",
        "2019-12-29",
        "2019-12-29 23:59:59",
        "2019-12-30",
    )
    events_df = make_events_df(
        spark, *(make_event(ts, user_id) for user_id, ts in enumerate(timestamps))
    )
    filtered_df = events_df.filter(DaySet.only(date(2019, 12, 29)).contain_event())
    assert values(filtered_df, "user_id") == [(2,), (3,)]


def test_day_filter_supports_thousands_of_non_contiguous_days(spark):
    df = spark.range(6000).select(
        date_from_unix_date(col("id").cast("int")).alias("day")
    )
    assert (
        df.filter(DaySet(frozenset(range(0, 6000, 3))).contain_date("day")).count()
        == 2000
    )


def test_empty_day_set_matches_no_rows(spark):
    events_df = make_events_df(spark, make_event("2019-12-29", 1))
    assert events_df.filter(DaySet(frozenset()).contain_event()).isEmpty()


def test_rejects_reversed_date_range():
    with pytest.raises(ValueError, match="lies after"):
        DaySet.between(date(2020, 1, 2), date(2020, 1, 1))
