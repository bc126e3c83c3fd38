"""Session purchase prediction using features available at the session's first event."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    min_by,
    zeroifnull,
)

from shoptally.functions.actions import CART, PURCHASE, REMOVE_FROM_CART, event_time_if
from shoptally.functions.calendar import midnight, utc_hour
from shoptally.models.evaluation import EvaluationResult
from shoptally.models.logistic import fit_probability_model, evaluate_probabilities
from shoptally.operators.ordered import with_time_slice
from shoptally.schemas import SESSION_KEY
from shoptally.session import cached
from shoptally.sources.scratch import materialize

FEATURES = (
    "carted_at = event_time",
    "removed_at = event_time",
    "purchased_at = event_time",
    "log1p(least(greatest(first_price, 0), 1e6))",
    "sin(hour * pi() / 12)",
    "cos(hour * pi() / 12)",
    "log1p(past_sessions)",
    "log1p(past_carting)",
    "log1p(past_buying)",
    # The user's historical log-odds, smoothed towards a weak prior when they have few sessions.
    "ln((past_carting + 1) / (past_sessions - past_carting + 3))",
    "ln((past_buying + 0.5) / (past_sessions - past_buying + 3))",
)


def predict_purchases(events: DataFrame, cutoff: date) -> EvaluationResult:
    """Train on events before ``cutoff`` and score each session that starts at or after it."""
    with cached(_aggregate_sessions(events)) as sessions:
        with_history = with_time_slice(sessions).join(
            _user_history_features(sessions), ["user_id", "slice"]
        )
        session_features = materialize(with_history)
    is_training = col("event_time") < midnight(cutoff)
    purchased_before_cutoff = coalesce(
        col("purchased_at") < midnight(cutoff), lit(False)
    )
    probability, is_fitted = fit_probability_model(
        session_features.filter(is_training), FEATURES, purchased_before_cutoff
    )
    predictions = session_features.filter(~is_training).select(
        *SESSION_KEY,
        isnotnull("purchased_at").alias("purchased"),
        probability.alias("probability"),
    )
    metrics = evaluate_probabilities(predictions, "purchased") | {"fitted": is_fitted}
    return EvaluationResult("session purchase", predictions, metrics)


def _aggregate_sessions(events: DataFrame) -> DataFrame:
    """Return each session's first ``event_time``, first price and first timestamp per action."""
    return (
        events.filter("user_session IS NOT NULL")
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("event_time").alias("event_time"),
            min_by("price", "event_time").alias("first_price"),
            F.min(event_time_if(CART)).alias("carted_at"),
            F.min(event_time_if(REMOVE_FROM_CART)).alias("removed_at"),
            F.min(event_time_if(PURCHASE)).alias("purchased_at"),
        )
        .withColumn("hour", utc_hour())
    )


def _user_history_features(sessions: DataFrame) -> DataFrame:
    """Count each user's sessions with a start, add-to-cart or purchase before each time slice."""
    timestamp_cols = {
        "sessions": "event_time",
        "carting": "carted_at",
        "buying": "purchased_at",
    }
    user_window = Window.partitionBy("user_id").orderBy("slice")
    history_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    unpivoted = sessions.unpivot(
        "user_id", list(timestamp_cols.values()), "milestone", "moment"
    ).dropna()
    return (
        with_time_slice(unpivoted.withColumnRenamed("moment", "event_time"))
        .groupBy("user_id", "slice")
        .agg(
            *(
                count_if(col("milestone") == column).alias(name)
                for name, column in timestamp_cols.items()
            )
        )
        .select(
            "user_id",
            "slice",
            *(
                zeroifnull(F.sum(name).over(history_window)).alias(f"past_{name}")
                for name in timestamp_cols
            ),
        )
    )
