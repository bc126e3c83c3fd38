"""Approximate queries that trade accuracy for cost, with bounded error but no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.jobs import upkeep
from shoptally.jobs.summaries import DailyUserSketches
from shoptally.operators.ingest import valid_events
from shoptally.reports import estimates
from shoptally.sources.event_store import EventStore
from shoptally.sources.inputs import raw_events, stored_events
from shoptally.sources.scratch import create_scratch_folder


def approx_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily user counts."""
    return estimates.user_count_estimates(stored_events(spark, data_dir))


def approx_user_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sketches of the store, merge valid raw events and estimate users per period."""
    sketches = DailyUserSketches(spark, create_scratch_folder(spark, "sketches"))
    sketches.build(stored_events(spark, data_dir))
    sketches.merge(valid_events(raw_events(spark, data_dir)))
    return sketches.estimates()


def approx_week_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the intersection and union sizes of active users for each pair of weeks."""
    return estimates.week_overlaps(stored_events(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper quantiles of events per active user."""
    return estimates.activity_quantiles(stored_events(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users, products and sessions with at least 1% of the raw rows."""
    return estimates.heavy_keys(raw_events(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events of a deterministic 10% user sample to a scratch store and return them."""
    sample_store = EventStore(spark, f"{create_scratch_folder(spark, 'sample')}/events")
    sample_store.overwrite(
        upkeep.sample_users(stored_events(spark, data_dir), share=0.1)
    )
    return sample_store.read()
