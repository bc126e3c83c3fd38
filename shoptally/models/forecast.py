"""Week-ahead forecasting of hourly user counts.

Each hourly forecast is level x weekday factor x hour share. Levels and factors use medians to be
robust to traffic spikes and outages. The level is extrapolated from a linear trend fitted to the
weekly levels, with recent weeks weighted most. After the hourly aggregation, table sizes depend
only on the date range.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, floor, lit, median, pmod

from shoptally.models.evaluation import EvaluationResult
from shoptally.reports.traffic import zero_filled_hourly_counts
from shoptally.sources.scratch import materialize

# Exponential decay for the trend fit: each week's weight relative to the following week.
WEEKLY_DECAY = 0.6
# Prior strength: at this many user-hours, the weekday and overall hourly profiles have equal weight.
SHAPE_PRIOR = 20_000


def forecast_week(events: DataFrame, first_day: date) -> EvaluationResult:
    """Forecast the 168 hours starting at ``first_day``, training only on earlier data.

    The metrics compare total absolute error against a baseline that repeats the previous week.
    """
    day_offset = datediff("date1", lit(first_day))
    hourly_counts = materialize(
        zero_filled_hourly_counts(events).withColumns(
            {"week": floor(day_offset / 7), "weekday": pmod(day_offset, lit(7))}
        )
    )
    forecasts = materialize(
        events.sparkSession.range(7 * 24, numPartitions=1)
        .selectExpr("int(id DIV 24) AS weekday", "int(id % 24) AS hour")
        .join(
            _compute_forecasts(hourly_counts.filter("week < 0")),
            ["weekday", "hour"],
            "left",
        )
        .join(
            _get_actual_and_baseline_counts(hourly_counts), ["weekday", "hour"], "left"
        )
        .fillna(0)
    )
    metrics = forecasts.selectExpr(
        "sum(abs(forecast - user_count)) AS forecast_error",
        "sum(abs(week_before - user_count)) AS previous_week_error",
        "sum(user_count) AS user_hours",
    ).first()
    forecast_date = date_add(lit(first_day), "weekday").alias("date1")
    predictions = forecasts.select(forecast_date, "hour", "user_count", "forecast")
    return EvaluationResult("hourly forecast", predictions, metrics.asDict())


def _get_actual_and_baseline_counts(hourly_counts: DataFrame) -> DataFrame:
    return hourly_counts.groupBy("weekday", "hour").agg(
        F.expr("sum(user_count) FILTER (WHERE week = 0) AS user_count"),
        F.expr("sum(user_count) FILTER (WHERE week = -1) AS week_before"),
    )


def _compute_forecasts(history: DataFrame) -> DataFrame:
    daily_totals = (
        history.groupBy("week", "weekday")
        .agg(F.sum("user_count").alias("total"))
        .withColumn(
            "relative", col("total") / median("total").over(Window.partitionBy("week"))
        )
        .withColumn("factor", median("relative").over(Window.partitionBy("weekday")))
    )
    level = _forecast_weekly_level(daily_totals).scalar()
    return (
        _compute_hour_shares(history)
        .join(daily_totals.select("weekday", "factor").distinct(), "weekday")
        .select(
            "weekday", "hour", (level * col("factor") * col("share")).alias("forecast")
        )
    )


def _forecast_weekly_level(daily_totals: DataFrame) -> DataFrame:
    """Fit a weighted least-squares trend to the weekly levels and extrapolate to week 0."""
    moments = {"x": "week", "y": "level", "xx": "week * week", "xy": "week * level"}
    # The regularisation term shrinks the slope when there are only one or two weeks of history.
    slope = "(xy - x * y) / (xx - x * x + 0.5)"
    return (
        daily_totals.groupBy("week")
        .agg(F.expr("median(total / factor) AS level"))
        .withColumn("weight", F.pow(lit(WEEKLY_DECAY), -col("week")))
        .selectExpr(
            *(
                f"try_divide(sum(weight * {expr}), sum(weight)) AS {name}"
                for name, expr in moments.items()
            )
        )
        .selectExpr(f"greatest(y - x * {slope}, 0)")
    )


def _compute_hour_shares(history: DataFrame) -> DataFrame:
    """Compute each hour's share of a weekday's user-hours, smoothed towards the overall profile."""
    prior_share = "sum(users) OVER (PARTITION BY hour) / all_users"
    weekday_total = "sum(users) OVER (PARTITION BY weekday)"
    share = (
        f"(users + {SHAPE_PRIOR} * {prior_share}) / ({weekday_total} + {SHAPE_PRIOR})"
    )
    return (
        history.groupBy("weekday", "hour")
        .agg(F.sum("user_count").alias("users"))
        .withColumn("all_users", history.select(F.sum("user_count")).scalar())
        .selectExpr("weekday", "hour", f"{share} AS share")
    )
