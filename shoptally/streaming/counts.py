"""Streaming jobs that maintain exact user counts.

Each job appends the missing rows to a user activity table, then recomputes the counts for the
batch's days from that table. Both steps are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, timestamp_seconds

from shoptally import schemas
from shoptally.functions.calendar import HOUR_SECONDS, time_slot, utc_date
from shoptally.functions.days import DaySet
from shoptally.jobs.summaries import ActiveUserHours
from shoptally.operators.counts import with_day_and_hour
from shoptally.operators.ingest import valid_events, with_arrival_time
from shoptally.session import cached, run_concurrently
from shoptally.sources.collections import Collection, CountCollections
from shoptally.sources.scratch import temporary_table
from shoptally.sources.tables import WeeklyTable
from shoptally.streaming.feed import StreamJob


class LiveUserCounts(StreamJob):
    """Maintains the hourly and daily collections, updating past hours when late data arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.user_hours = ActiveUserHours(spark, f"{folder}/user_hours")
        self.collections = CountCollections.in_folder(spark, folder)

    def prepare(self, raw: DataFrame) -> DataFrame:
        return valid_events(raw).select(*schemas.EVENT_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = self.user_hours.merge(batch)
        self.collections.replace_days(self.user_hours.user_counts(days), days)

    def read(self) -> DataFrame:
        return self.collections.read()


class SlidingUserCounts(StreamJob):
    """Counts distinct users over a 60-minute window that slides every 15 minutes."""

    LENGTH, STEP = "60 minutes", "15 minutes"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        member_cols = {"window_start": "timestamp", "user_id": "bigint"}
        window_cols = {
            "window_start": "timestamp",
            "window_end": "timestamp",
            "user_count": "bigint",
        }
        self.members = WeeklyTable(
            spark, f"{folder}/members", member_cols, tuple(member_cols)
        )
        self.windows = WeeklyTable(
            spark, f"{folder}/windows", window_cols, ["window_start"]
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        window = F.window("event_time", self.LENGTH, self.STEP)
        return valid_events(raw).select(
            window["start"].alias("window_start"), "user_id"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.finish_interrupted_swap()
        with cached(batch.distinct()) as members:
            days = DaySet.of(members, utc_date("window_start"))
            self.members.append_missing(members, members.columns, days)
        counts = (
            self.members.read_days(days)
            .groupBy("window_start")
            .agg(count("*").alias("user_count"))
            .withColumn("window_end", expr(f"window_start + INTERVAL {self.LENGTH}"))
        )
        self.windows.replace_days(counts, days)

    def read(self) -> DataFrame:
        return self.windows.read().drop(*schemas.WEEK)


class OnTimeUserCounts(StreamJob):
    """Counts hourly users with a 12-hour grace period after each hour; stores late rows separately.

    A row's arrival time is the start time of its load, taken from the Parquet table at
    ``load_runs_path``, so lateness doesn't depend on how files are split into batches. That table
    is reread for every batch, and a load must be registered in it before its files appear.
    """

    GRACE_HOURS = 12
    takes_exports = False

    def __init__(self, spark: SparkSession, folder: str, load_runs_path: str):
        super().__init__(spark, folder)
        self.load_runs_path = load_runs_path
        self.user_hours = ActiveUserHours(spark, f"{folder}/user_hours")
        arrival_cols = {"arrived_at": "timestamp", "batch": "bigint"}
        late_row_cols = schemas.RAW_EVENT | schemas.EVENT | arrival_cols
        self.late_rows = WeeklyTable(
            spark,
            f"{folder}/late_rows",
            late_row_cols,
            ["event_time"],
            within_week=["batch"],
        )
        hourly_cols = schemas.HOURLY_COUNT | {"late_rows": "bigint"}
        self.hourly = Collection(spark, f"{folder}/hourly", hourly_cols)

    def prepare(self, raw: DataFrame) -> DataFrame:
        return raw

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        runs = self.spark.read.schema(schemas.ddl(schemas.LOAD_RUN)).parquet(
            self.load_runs_path
        )
        enriched = with_arrival_time(valid_events(batch), runs).withColumn(
            "batch", lit(batch_id)
        )
        cutoff_hour = time_slot("event_time", HOUR_SECONDS) + 1 + self.GRACE_HOURS
        is_late = col("arrived_at") > timestamp_seconds(cutoff_hour * HOUR_SECONDS)
        self.late_rows.finish_interrupted_swap()
        with temporary_table(enriched) as events:
            days, _, _ = run_concurrently(
                self.spark,
                lambda: DaySet.of(events, utc_date()),
                lambda: self.user_hours.merge(events.filter(~is_late)),
                lambda: self.late_rows.replace_partitions(events.filter(is_late)),
            )
        with temporary_table(self._counts(days)) as counts:
            self.hourly.replace_days(counts, days)

    def read(self) -> DataFrame:
        return self.hourly.documents()

    def _counts(self, days: DaySet) -> DataFrame:
        users = self.user_hours.read_days(days).selectExpr(
            "date1", "hour", "false AS is_late"
        )
        late_events = with_day_and_hour(self.late_rows.read_days(days))
        return (
            users.unionByName(
                late_events.selectExpr("date1", "hour", "true AS is_late")
            )
            .groupBy("date1", "hour")
            .agg(
                expr("count_if(NOT is_late) AS user_count"),
                expr("count_if(is_late) AS late_rows"),
            )
        )
