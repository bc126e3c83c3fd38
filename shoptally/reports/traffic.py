"""Hourly and daily user count reports for dashboards and alerts.

After the first aggregation these reports have one row per day or hour, so later stages scale with
the date range rather than the number of events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    day,
    dayofweek,
    expr,
    format_string,
    from_utc_timestamp,
    inline,
    lag,
    lit,
    map_from_entries,
    month,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    year,
)

from shoptally.functions.calendar import (
    HOUR_SECONDS,
    hour_start,
    partition_columns,
    utc_date,
)
from shoptally.operators.counts import (
    aggregate_daily_activity,
    build_date_spine,
    user_counts,
    user_days,
    users_per_day,
    users_per_hour,
    with_day_and_hour,
)
from shoptally.operators.spans import partial_spans_per_slot

ANOMALY_SCORE = 4.0
ONLINE_SECONDS = 300


def hourly_calendar(events: DataFrame) -> DataFrame:
    """Return hourly user counts with each hour's start timestamp and date parts."""
    return users_per_hour(events).select(
        hour_start("date1", col("hour")).alias("date"),
        year("date1").alias("year"),
        month("date1").alias("month"),
        day("date1").alias("day"),
        "hour",
        "user_count",
    )


def month_maps_by_day(events: DataFrame) -> DataFrame:
    """Return one row per month with a map from day ('1' to '31') to user count."""
    return _month_maps(users_per_day(events), day("date1").cast("string"))


def month_maps_by_hour(events: DataFrame) -> DataFrame:
    """Return one row per month with a map from day and hour ('05-09') to user count."""
    return _month_maps(
        users_per_hour(events), format_string("%02d-%02d", day("date1"), "hour")
    )


def _month_maps(counts: DataFrame, map_key: Column) -> DataFrame:
    entries = sort_array(collect_list(struct(map_key, "user_count")))
    by_month = counts.groupBy(
        year("date1").alias("year"), month("date1").alias("month")
    )
    return by_month.agg(map_from_entries(entries).alias("user_count"))


def daily_users_with_unidentified(events: DataFrame) -> DataFrame:
    """Return daily ``known_users`` and a ``user_count`` that treats all null ids as one user."""
    by_day = user_days(events.filter("event_time IS NOT NULL")).groupBy("date1")
    return by_day.agg(
        count("*").alias("user_count"), count("user_id").alias("known_users")
    )


def local_user_counts(events: DataFrame, time_zones: Sequence[str]) -> DataFrame:
    """Count hourly and daily users in the local time of each time zone, such as 'Asia/Kolkata'."""
    local_times = [
        struct(
            lit(zone).alias("zone"),
            from_utc_timestamp("event_time", zone).alias("clock"),
        )
        for zone in time_zones
    ]
    local_events = events.select(
        "user_id", inline(array(*local_times)).alias("zone", "event_time")
    )
    return user_counts(local_events, by=["zone"])


def unbroken_hourly_series(events: DataFrame) -> DataFrame:
    """Return zero-filled hourly user and event counts and store partitions over the date range."""
    counts = (
        with_day_and_hour(events)
        .groupBy("date1", "hour")
        .agg(
            count_distinct("user_id").alias("user_count"),
            count("*").alias("event_count"),
        )
    )
    return (
        build_date_spine(events.select(utc_date().alias("date1")))
        .withColumn("hour", expr("explode(sequence(0, 23))"))
        .withColumns(partition_columns(col("date1")))
        .join(counts, ["date1", "hour"], "left")
        .fillna(0, ["user_count", "event_count"])
    )


def peak_hours(events: DataFrame) -> DataFrame:
    """Return each day's peak hour by user count (the earliest on ties) and its daily totals."""
    return aggregate_daily_activity(with_day_and_hour(events)).selectExpr(
        "date1",
        "int(array_position(hour_users, array_max(hour_users)) - 1) AS peak_hour",
        "array_max(hour_users) AS peak_users",
        "day_users",
        "aggregate(hour_users, 0L, (total, users) -> total + users) AS user_hours",
        "size(array_remove(hour_users, 0L)) AS active_hours",
    )


def weekday_hour_profile(events: DataFrame) -> DataFrame:
    """Return mean and max user counts per weekday (1 is Sunday) and hour, over days with events."""
    return (
        zero_filled_hourly_counts(events)
        .groupBy(dayofweek("date1").alias("weekday"), "hour")
        .agg(
            count("*").alias("day_count"),
            avg("user_count").alias("mean_users"),
            F.max("user_count").alias("max_users"),
        )
    )


def hourly_anomalies(events: DataFrame, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Score each hour against the median of the same weekday and hour in the previous four weeks.

    The score is the difference in Poisson standard deviations. A day is scored if all four baseline
    days have events. The day itself may have none, so a full-day outage is still detected.
    """
    max_date = events.select(utc_date(F.max("event_time"))).scalar()
    prior_sql = "IF(weeks_back > 0, user_count, NULL)"
    return (
        zero_filled_hourly_counts(events)
        .withColumn("weeks_back", expr("explode(sequence(0, 4))"))
        .groupBy(expr("date_add(date1, 7 * weeks_back) AS date1"), "hour")
        .agg(
            expr("sum(IF(weeks_back = 0, user_count, 0)) AS user_count"),
            expr(
                f"(sum({prior_sql}) - min({prior_sql}) - max({prior_sql})) / 2 AS baseline"
            ),
            expr(f"count({prior_sql}) AS weeks_known"),
        )
        .filter((col("weeks_known") == 4) & (col("date1") <= max_date))
        .drop("weeks_known")
        .withColumn("score", expr("(user_count - baseline) / sqrt(baseline + 1)"))
        .withColumn("is_anomaly", F.abs("score") > threshold)
    )


def zero_filled_hourly_counts(events: DataFrame) -> DataFrame:
    """Return ``date1, hour, user_count`` for all 24 hours of each day with events."""
    hours = posexplode("hour_users").alias("hour", "user_count")
    return aggregate_daily_activity(with_day_and_hour(events)).select("date1", hours)


def peak_concurrency(
    events: DataFrame, online_seconds: int = ONLINE_SECONDS
) -> DataFrame:
    """Return peak concurrent users for each day with events, and when the peak was first reached.

    A user is online for ``online_seconds`` after each event. Intervals are split at hour
    boundaries, so the running sum of interval starts and ends is computed independently per hour.
    """
    intervals = _online_intervals_by_hour(events, online_seconds)
    deltas = expr("stack(2, arrives, 1, leaves, -1) AS (instant, change)")
    running_window = Window.partitionBy("hour_no").orderBy("instant")
    concurrency = (
        intervals.select("hour_no", "day_has_event", deltas)
        .groupBy("hour_no", "instant")
        .agg(
            F.sum("change").alias("change"),
            bool_or("day_has_event").alias("day_has_event"),
        )
        .withColumn("users", F.sum("change").over(running_window))
        .filter("users > 0")
    )
    return (
        concurrency.groupBy(utc_date(timestamp_micros("instant")).alias("date1"))
        .agg(
            F.max("users").alias("peak_users"),
            expr("timestamp_micros(max_by(instant, (users, -instant))) AS peak_at"),
            bool_or("day_has_event").alias("day_has_event"),
        )
        .filter("day_has_event")
        .drop("day_has_event")
    )


def _online_intervals_by_hour(events: DataFrame, online_seconds: int) -> DataFrame:
    """Return each user's disjoint online intervals, split by hour, in epoch microseconds."""
    hour_us = f"{HOUR_SECONDS * 1_000_000}L"
    user_hour_window = Window.partitionBy("user_id", "hour_no").orderBy("begins")
    return (
        partial_spans_per_slot(events, online_seconds)
        .selectExpr(
            "user_id",
            "unix_micros(started_at) AS begins",
            "unix_micros(ended_at) AS last_event",
            f"unix_micros(ended_at) + {online_seconds * 1_000_000}L AS ends",
        )
        .withColumn(
            "hour_no",
            expr(
                f"explode(sequence(floor(begins / {hour_us}), floor((ends - 1) / {hour_us})))"
            ),
        )
        .withColumn("previous_ends", lag("ends").over(user_hour_window))
        .selectExpr(
            "hour_no",
            f"greatest(begins, previous_ends, hour_no * {hour_us}) AS arrives",
            f"least(ends, (hour_no + 1) * {hour_us}) AS leaves",
            f"last_event >= hour_no * {hour_us} AS day_has_event",
        )
        .filter("arrives < leaves")
    )
