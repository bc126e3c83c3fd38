"""Model training queries. Those with a cutoff log evaluation metrics to the ``QualityLog``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptally.models import recommend
from shoptally.models.automation import score_accounts
from shoptally.models.forecast import forecast_week
from shoptally.models.households import households_per_day
from shoptally.models.segments import segment_users
from shoptally.models.session_purchase import predict_purchases
from shoptally.models.user_return import predict_returns
from shoptally.sources.inputs import stored_events

TRAINING_CUTOFF = date(2019, 12, 22)
FORECAST_CUTOFF = date(2019, 12, 29)


def forecast_hourly_users(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly user counts for the week starting at the cutoff."""
    return forecast_week(stored_events(spark, data_dir), cutoff).report()


def predict_user_return(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each known user's probability of being active in the two weeks from the cutoff."""
    return predict_returns(stored_events(spark, data_dir), cutoff).report()


def predict_session_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the purchase probability of each session on or after the cutoff."""
    return predict_purchases(stored_events(spark, data_dir), cutoff).report()


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten products per user, excluding those they had seen before the cutoff."""
    return recommend.recommend_products(stored_events(spark, data_dir), cutoff).report()


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity, purchases and recency."""
    return segment_users(stored_events(spark, data_dir))


def automated_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user ID for crawler or shared-account behavior."""
    return score_accounts(stored_events(spark, data_dir))


def daily_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users, excluding automated accounts and grouping linked ones into households."""
    return households_per_day(stored_events(spark, data_dir))
