"""Exact distinct user counts over longer periods, by segment and by cohort.

Windows partitioned by user run on one row per active day or week, so partition size is bounded by
the date range regardless of how many events a user has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
    posexplode,
    split,
    trunc,
    try_divide,
    when,
)

from shoptally.functions.calendar import explode_periods, utc_date, week_start
from shoptally.operators.counts import build_date_spine, user_days, with_day_and_hour

GRAINS = ("day", "week", "month", "year", "all")
ROLLING_DAYS = (1, 7, 30)


def activity_by_previous_date(events: DataFrame) -> DataFrame:
    """Count ``users`` and ``events`` by ``date1`` and ``previous_date``.

    ``previous_date`` is the user's previous active date, or null for new users. This makes distinct
    user counts additive: for any period, sum the rows whose ``previous_date`` is null or before the
    period start.
    """
    previous_date = lag("date1").over(Window.partitionBy("user_id").orderBy("date1"))
    return (
        user_days(events)
        .withColumn("previous_date", previous_date)
        .groupBy("date1", "previous_date")
        .agg(count("*").alias("users"), F.sum("event_count").alias("events"))
    )


def users_by_period(events: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Count distinct users and events per day, week (starting Sunday), month, year and overall."""
    return (
        activity_by_previous_date(events)
        .select("*", explode_periods(col("date1"), grains))
        .withColumn(
            "is_first", expr("previous_date IS NULL OR previous_date < period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            expr("sum(IF(is_first, users, 0)) AS user_count"),
            F.sum("events").alias("event_count"),
        )
    )


def rolling_users(events: DataFrame) -> DataFrame:
    """Compute trailing 1-, 7- and 30-day distinct users and stickiness (DAU/MAU) for each day."""
    max_window_days = max(ROLLING_DAYS)
    days_since_active = least(datediff("date1", "previous_date"), lit(max_window_days))
    # Count each user once per window, on their first active day within it.
    rolling_aggs = [
        expr(f"sum(IF(age < {n} AND age + days_away >= {n}, users, 0)) AS users_{n}d")
        for n in ROLLING_DAYS
    ]
    rolling_counts_df = (
        activity_by_previous_date(events)
        .select("date1", "users", days_since_active.alias("days_away"))
        .withColumn("age", expr(f"explode(sequence(0, {max_window_days - 1}))"))
        .groupBy(date_add("date1", "age").alias("date1"))
        .agg(*rolling_aggs)
    )
    return (
        build_date_spine(events.select(utc_date().alias("date1")))
        .join(rolling_counts_df, "date1", "left")
        .fillna(0)
        .withColumn("stickiness", try_divide("users_1d", "users_30d"))
    )


def new_and_returning(events: DataFrame) -> DataFrame:
    """Count new, returning and cumulative users for each day."""
    return (
        activity_by_previous_date(events)
        .groupBy("date1")
        .agg(
            F.sum("users").alias("user_count"),
            expr("sum(IF(previous_date IS NULL, users, 0)) AS new_users"),
        )
        .withColumn("returning_users", col("user_count") - col("new_users"))
        # An unpartitioned window is safe here: there is only one row per day.
        .withColumn("total_users", F.sum("new_users").over(Window.orderBy("date1")))
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    cohort_week = F.min("active_week").over(Window.partitionBy("user_id"))
    weeks_since = expr("int(datediff(active_week, cohort_week) DIV 7) AS weeks_since")
    # All members are active in their first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.select("user_id", week_start(utc_date()).alias("active_week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def weekly_growth(events: DataFrame) -> DataFrame:
    """Compute weekly growth accounting: new, retained, resurrected and churned users.

    The week-over-week change is new plus resurrected minus churned. A week without events is
    included if users churned in it, unless it falls after the last event.
    """
    weekly_df = (
        activity_by_previous_date(events)
        .withColumn("week_start", week_start("date1"))
        .withColumn("days_before", datediff("week_start", "previous_date"))
        .filter("days_before IS NULL OR days_before > 0")
        .groupBy("week_start")
        .agg(
            F.sum("users").alias("user_count"),
            expr("sum(IF(days_before IS NULL, users, 0)) AS new_users"),
            expr("sum(IF(days_before <= 7, users, 0)) AS retained_users"),
            expr("sum(IF(days_before > 7, users, 0)) AS resurrected_users"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per week.
    week_window = Window.orderBy("week_start")
    days_since_last = datediff("week_start", lag("week_start").over(week_window))
    days_to_next = datediff(lead("week_start").over(week_window), "week_start")
    prev_users = when(
        days_since_last == 7, lag("user_count").over(week_window)
    ).otherwise(0)
    growth_df = weekly_df.withColumn(
        "churned_users", prev_users - col("retained_users")
    )
    gap_week_sql = (
        "date_add(week_start, 7), 0L, 0L, 0L, 0L, IF(silence_follows, user_count, NULL)"
    )
    return (
        growth_df.withColumn("silence_follows", days_to_next > 7)
        .selectExpr(f"stack(2, {', '.join(growth_df.columns)}, {gap_week_sql})")
        .toDF(*growth_df.columns)
        .dropna()
    )


def monthly_frequency(events: DataFrame) -> DataFrame:
    """Return the count and share of each month's users by number of active days."""
    monthly_users = F.sum("user_count").over(Window.partitionBy("month_start"))
    return (
        events.withColumn("date1", utc_date())
        .groupBy(trunc("date1", "month").alias("month_start"), "user_id")
        .agg(expr("bit_count(bit_or(shiftleft(1L, day(date1)))) AS active_days"))
        .groupBy("month_start", "active_days")
        .agg(count("*").alias("user_count"))
        .withColumn("share", col("user_count") / monthly_users)
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Summarize each user: first/last seen, events, active hours/days and longest daily streak."""
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("date1"))
    activity_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("event_count").alias("event_count"),
        F.sum("active_hours").alias("active_hours"),
    ]
    return (
        with_day_and_hour(events)
        .groupBy("user_id", "date1")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("*").alias("event_count"),
            expr("bit_count(bit_or(shiftleft(1, hour))) AS active_hours"),
        )
        .withColumn("streak", date_sub("date1", row_number))
        .groupBy("user_id", "streak")
        .agg(*activity_aggs, count("*").alias("days"))
        .groupBy("user_id")
        .agg(
            *activity_aggs,
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )


def users_by_segment(events: DataFrame) -> DataFrame:
    """Count daily users and events by event type and brand, by each separately, and overall."""
    groupings = [
        ["date1", *dims]
        for dims in (["event_type", "brand"], ["event_type"], ["brand"], [])
    ]
    level = expr(
        "elt(int(grouping_id()) + 1, 'type_brand', 'type', 'brand', 'all') AS level"
    )
    return (
        events.withColumn("date1", utc_date())
        .groupingSets(groupings, *groupings[0])
        .agg(
            level,
            count_distinct("user_id").alias("user_count"),
            count("*").alias("event_count"),
        )
        .select("date1", "level", "event_type", "brand", "user_count", "event_count")
    )


def users_by_category(events: DataFrame) -> DataFrame:
    """Count monthly users and events per category path, rolling 'a.b.c' up into 'a.b' and 'a'."""
    path_segments = array_remove(split("category_code", r"\."), "")
    return (
        events.withColumn("month_start", trunc(utc_date(), "month"))
        .groupBy("month_start", "category_code", "user_id")
        .agg(count("*").alias("events"))
        .withColumn("pieces", path_segments)
        .select("*", array_join("pieces", ".").alias("full_path"))
        .select("*", posexplode("pieces").alias("place", "piece"))
        .groupBy(
            "month_start",
            expr("substring_index(full_path, '.', place + 1) AS path"),
            expr("place + 1 AS depth"),
        )
        .agg(
            count_distinct("user_id").alias("user_count"),
            F.sum("events").alias("event_count"),
        )
    )
