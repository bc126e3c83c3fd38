"""Retention prediction: whether existing users will return within a given horizon."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, explode, expr, lit

from shoptally.models.evaluation import EvaluationResult
from shoptally.models.logistic import fit_probability_model, evaluate_probabilities
from shoptally.operators.counts import user_days
from shoptally.sources.scratch import materialize

HORIZON_DAYS = 14

FEATURES = (
    "ln(idle_days)",
    "least(idle_days, 42)",
    "ln(known_days)",
    "ln(active_days)",
    "log1p(days_in_last_week)",
    "log1p(days_in_last_month)",
    "ln(events / active_days)",
    # Expected active days during the idle period, given the user's historical activity rate.
    "log1p(idle_days * (active_days - 1) / (known_days - idle_days + 7))",
)


def predict_returns(
    events: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> EvaluationResult:
    """Predict whether each user seen before ``cutoff`` returns within the next ``horizon_days``.

    The model is trained on a snapshot taken one horizon earlier, so all training labels are
    observed before the cutoff. Both snapshots are built in a single scan.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    snapshots = materialize(
        _build_user_snapshots(events, [training_cutoff, cutoff], horizon_days)
    )
    training_data = snapshots.filter(col("as_of") == training_cutoff)
    probability, is_fitted = fit_probability_model(
        training_data, FEATURES, col("returned")
    )
    predictions = snapshots.filter(col("as_of") == cutoff).select(
        "user_id", "returned", probability.alias("probability")
    )
    metrics = evaluate_probabilities(predictions, "returned") | {"fitted": is_fitted}
    return EvaluationResult("user return", predictions, metrics)


def _build_user_snapshots(
    events: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``returned`` label for users seen before each date."""
    return (
        user_days(events)
        .withColumn("as_of", explode(lit(snapshot_dates)))
        .withColumn("age", datediff("as_of", "date1"))
        .groupBy("as_of", "user_id")
        .agg(
            expr("min(age) FILTER (WHERE age > 0) AS idle_days"),
            expr("max(age) AS known_days"),
            expr("count_if(age > 0) AS active_days"),
            expr("count_if(age BETWEEN 1 AND 7) AS days_in_last_week"),
            expr("count_if(age BETWEEN 1 AND 28) AS days_in_last_month"),
            expr("sum(event_count) FILTER (WHERE age > 0) AS events"),
            expr(f"bool_or(age <= 0 AND age > -{horizon_days}) AS returned"),
        )
        .filter("active_days > 0")
    )
