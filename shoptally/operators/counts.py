"""Exact counts of active users per UTC hour and day.

``events`` only requires ``event_time`` and ``user_id``. Null user ids count as one user per period.
``by`` specifies additional grouping columns.

Hourly counts don't sum to daily counts, because a user can be active in several hours. To get both
from one scan and one large shuffle, events are first aggregated to one row per user and day, with
active hours stored as a 24-bit mask. Map-side aggregation limits a hot user to one row per day in
each task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, count, explode, expr, posexplode

from shoptally.functions.calendar import utc_date, utc_hour


def with_day_and_hour(events: DataFrame) -> DataFrame:
    """Add the UTC ``date1`` and ``hour`` of each event."""
    return events.withColumns({"date1": utc_date(), "hour": utc_hour()})


def user_hours(events: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, date1, hour`` combinations."""
    return with_day_and_hour(events).select("user_id", "date1", "hour").distinct()


def user_days(events: DataFrame) -> DataFrame:
    """Return the ``event_count`` for each ``user_id, date1`` pair."""
    by_user_day = events.groupBy("user_id", utc_date().alias("date1"))
    return by_user_day.agg(count("*").alias("event_count"))


def users_per_hour(events: DataFrame) -> DataFrame:
    """Return ``date1, hour, user_count`` for each hour with events."""
    return (
        user_hours(events).groupBy("date1", "hour").agg(count("*").alias("user_count"))
    )


def users_per_day(events: DataFrame) -> DataFrame:
    """Return ``date1, user_count`` for each day with events."""
    return user_days(events).groupBy("date1").agg(count("*").alias("user_count"))


def user_counts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``grain, date1, hour, user_count`` for each hour and each day with events."""
    return explode_count_grains(
        aggregate_daily_activity(with_day_and_hour(events), by), by
    )


def aggregate_daily_activity(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``user_id, date1, hour`` rows into one row per day.

    Each row has the ``day_users`` count and a 24-element ``hour_users`` array.
    """
    hourly_sums_sql = ", ".join(f"sum(bit_get(hours, {hour}))" for hour in range(24))
    return (
        activity.groupBy(*by, "date1", "user_id")
        .agg(expr("bit_or(shiftleft(1, hour))").alias("hours"))
        .groupBy(*by, "date1")
        .agg(
            count("*").alias("day_users"),
            expr(f"array({hourly_sums_sql})").alias("hour_users"),
        )
    )


def explode_count_grains(
    daily_activity: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Explode daily aggregates into rows at 'hour' and 'day' grain, omitting hours with no users."""
    counts = posexplode(array_append("hour_users", col("day_users")))
    return (
        daily_activity.select(*by, "date1", counts.alias("place", "user_count"))
        .filter("user_count > 0")
        .selectExpr(
            *by,
            "IF(place < 24, 'hour', 'day') AS grain",
            "date1",
            "IF(place < 24, place, NULL) AS hour",
            "user_count",
        )
    )


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one ``date1`` row per day from the input's minimum to maximum ``date1``, inclusive."""
    return df.agg(expr("sequence(min(date1), max(date1)) AS calendar")).select(
        explode("calendar").alias("date1")
    )
