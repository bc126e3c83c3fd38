"""Sketch-based estimates. They scan every row, but shuffle compact sketches instead of keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    percentile_approx,
    row_number,
    spark_partition_id,
)

from shoptally.functions.calendar import utc_date, week_start
from shoptally.functions.sketches import user_sketch
from shoptally.operators.counts import user_days, with_day_and_hour

KEY_COLUMNS = ("user_id", "product_id", "user_session")

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Per-task sketches are pre-merged in this many groups, so no single task merges all of them.
_MERGE_GROUPS = 256


def user_count_estimates(events: DataFrame) -> DataFrame:
    """Count events and estimate users per hour and day, merging hourly sketches into daily ones."""
    return (
        with_day_and_hour(events)
        .groupBy("date1", "hour")
        .agg(count("*").alias("events"), user_sketch().alias("users"))
        .groupingSets([["date1", "hour"], ["date1"]], "date1", "hour")
        .agg(
            expr("IF(grouping(hour) = 1, 'day', 'hour') AS grain"),
            F.sum("events").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
        )
        .select("grain", "date1", "hour", "event_count", "user_estimate")
    )


def week_overlaps(events: DataFrame) -> DataFrame:
    """Estimate the union and intersection of active users for each pair of weeks with events.

    The self-join uses one sketch per week, so its size depends only on the number of weeks.
    """
    weekly_sketches = (
        events.groupBy(week_start(utc_date()).alias("sunday"))
        .agg(user_sketch().alias("users"))
        .withColumn("week_no", row_number().over(Window.orderBy("sunday")))
    )
    later_weeks = weekly_sketches.filter("week_no > 1").selectExpr(
        "sunday AS week_b",
        "users AS users_b",
        "explode(sequence(1, week_no - 1)) AS week_no",
    )
    overlap_sql = (
        "hll_sketch_estimate(users_a) + hll_sketch_estimate(users_b) - either_estimate"
    )
    return (
        weekly_sketches.toDF("week_a", "users_a", "week_no")
        .join(later_weeks, "week_no")
        .withColumn(
            "either_estimate", hll_sketch_estimate(hll_union("users_a", "users_b"))
        )
        .selectExpr(
            "week_a",
            "week_b",
            "either_estimate",
            f"least(greatest({overlap_sql}, 0), either_estimate) AS both_estimate",
        )
    )


def activity_quantiles(events: DataFrame) -> DataFrame:
    """Return each day's exact user count and approximate p50, p90 and p99 of events per user."""
    quantiles = percentile_approx("event_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        user_days(events)
        .groupBy("date1")
        .agg(count("*").alias("user_count"), quantiles.alias("q"))
        .selectExpr("date1", "user_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def heavy_keys(
    raw: DataFrame, columns: Sequence[str] = KEY_COLUMNS, share: float = 0.01
) -> DataFrame:
    """Find each column's heavy hitters: values that occur in at least ``share`` of the rows.

    Values below half of ``share`` are never returned. A frequent-items sketch that tracks n values
    has an error under 3 / n of the row count. The sketch is sized to keep that error below a fifth
    of ``share``, and the cutoff is three quarters of ``share``.
    """
    max_tracked, k = int(15 / share), int(2 / share)
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    total_rows = raw.select(count("*")).scalar()
    return (
        raw.unpivot([], list(columns), "column_name", "value")
        .filter("value != ''")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"))
        .groupBy("column_name")
        .agg(expr(f"{top_k_sql} AS top"))
        .select("column_name", inline("top").alias("value", "row_estimate"))
        .filter(col("row_estimate") >= total_rows * share * 0.75)
    )
