"""Summary tables for computing user counts without rescanning the event store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hll_sketch_estimate, hll_union_agg, lit

from shoptally.functions.calendar import explode_periods, utc_date
from shoptally.functions.days import DaySet
from shoptally.functions.sketches import user_sketch
from shoptally.operators.counts import (
    explode_count_grains,
    aggregate_daily_activity,
    user_hours,
)
from shoptally.session import cached
from shoptally.sources.tables import WeeklyTable


class ActiveUserHours(WeeklyTable):
    """One row per user and UTC hour with activity. ``is_new`` marks rows added since the build."""

    KEY = ("date1", "hour", "user_id")

    def __init__(self, spark: SparkSession, path: str):
        columns = {
            "user_id": "bigint",
            "date1": "date",
            "hour": "int",
            "is_new": "boolean",
        }
        super().__init__(spark, path, columns, self.KEY)

    def build(self, events: DataFrame) -> None:
        self.overwrite(user_hours(events).withColumn("is_new", lit(False)))

    def merge(self, events: DataFrame) -> DaySet:
        """Append missing user-hours without rewriting any files, and return the batch's days."""
        with cached(user_hours(events)) as batch:
            days = DaySet.of(batch, "date1")
            self.append_missing(batch.withColumn("is_new", lit(True)), self.KEY, days)
        return days

    def user_counts(self, days: DaySet | None = None) -> DataFrame:
        """Return exact hourly and daily user counts, optionally filtered to ``days``."""
        return explode_count_grains(
            aggregate_daily_activity(
                self.read() if days is None else self.read_days(days)
            )
        )


class DailyUserSketches(WeeklyTable):
    """One HyperLogLog sketch of user ids per UTC day, bounded in size regardless of cardinality."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, {"date1": "date", "users": "binary"}, ["date1"])

    def build(self, events: DataFrame) -> None:
        with cached(_build_daily_sketches(events)) as sketches:
            self.overwrite(sketches)

    def merge(self, events: DataFrame) -> None:
        """Merge a batch into the daily sketches. Adding a user to a sketch again has no effect."""
        self.finish_interrupted_swap()
        with cached(_build_daily_sketches(events)) as batch:
            stored = self.read_weeks(DaySet.of(batch, "date1").weeks()).select(
                *batch.columns
            )
            by_day = stored.unionByName(batch).groupBy("date1")
            self.replace_partitions(by_day.agg(hll_union_agg("users").alias("users")))

    def estimates(
        self, grains: tuple[str, ...] = ("day", "week", "month", "all")
    ) -> DataFrame:
        """Return ``grain, period_start, user_estimate``, computed from the sketches alone."""
        return (
            self.read()
            .select("users", explode_periods(col("date1"), grains))
            .groupBy("grain", "period_start")
            .agg(hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"))
        )


def _build_daily_sketches(events: DataFrame) -> DataFrame:
    return events.groupBy(utc_date().alias("date1")).agg(user_sketch().alias("users"))
