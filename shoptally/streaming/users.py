"""Per-user streaming jobs: lifetime activity, sessionization and cart-to-purchase matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    size,
    timestamp_seconds,
    unix_seconds,
    when,
)

from shoptally.functions.actions import CART, PURCHASE, is_event_type, event_time_if
from shoptally.functions.calendar import DAY_SECONDS, time_slot, utc_date
from shoptally.functions.days import DaySet
from shoptally.operators.ingest import valid_events
from shoptally.operators.keyed import latest_per_key
from shoptally.operators.ordered import with_running_max
from shoptally.operators.spans import (
    VISIT_TIMEOUT_SECONDS,
    assign_span_numbers,
    partial_spans_per_slot,
)
from shoptally.schemas import EVENT_KEY, WEEK
from shoptally.session import cached, run_concurrently
from shoptally.sources.scratch import temporary_table
from shoptally.sources.tables import Table, WeeklyTable
from shoptally.streaming.feed import StreamJob


class UserLifetimes(StreamJob):
    """Tracks each user's first and last event time and number of active days.

    The result isn't bounded by a time window, so it is a streaming aggregation in Spark's state
    store, with one row per user. Each batch writes only the users it updates, and reads take each
    user's row from the latest batch. Every 16th batch compacts the previous 15, every 256th the
    previous 255 and so on, so a row is rewritten a logarithmic number of times.
    """

    MERGE_EVERY = 16
    output_mode = "update"
    takes_exports = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = {
            "user_id": "bigint",
            "first_seen": "timestamp",
            "last_seen": "timestamp",
            "active_days": "bigint",
            "batch": "bigint",
        }
        self.users = Table(spark, f"{folder}/users", schema, ["batch"])

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return (
            valid_events(raw_df)
            .groupBy("user_id")
            .agg(
                F.min("event_time").alias("first_seen"),
                F.max("event_time").alias("last_seen"),
                # The set's size is bounded by the number of calendar days.
                size(collect_set(utc_date())).cast("bigint").alias("active_days"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.users.finish_interrupted_swap()
        compaction_size = 1
        while (batch_id + 1) % (compaction_size * self.MERGE_EVERY) == 0:
            compaction_size *= self.MERGE_EVERY
        old_partitions = [
            (old_id,) for old_id in range(batch_id + 1 - compaction_size, batch_id)
        ]
        users_df = batch_df.withColumn("batch", _bigint_literal(batch_id))
        if old_partitions:
            # On replay, this batch's own partition may already contain the compacted rows.
            stored_df = self.users.read_partitions([*old_partitions, (batch_id,)])
            users_df = latest_per_key(
                users_df.unionByName(stored_df), ["user_id"], ["batch"]
            )
        self.users.replace_partitions(
            users_df.withColumn("batch", _bigint_literal(batch_id)).hint("rebalance")
        )
        self.users.clear_partitions(old_partitions)

    def read(self) -> DataFrame:
        return latest_per_key(self.users.read(), ["user_id"], ["batch"]).drop("batch")


class LiveVisits(StreamJob):
    """Sessionizes events into visits separated by more than 30 minutes of inactivity.

    Each batch's new events are merged with the stored visits around their dates, so a late event
    can extend a visit or merge two. Events and visits record the ID of the batch that last wrote
    them, so a replayed batch identifies the same events as new and detects the visits that already
    include them. Visits are partitioned by start time, so the start and end dates of those spanning
    three or more calendar days are indexed separately to allow lookups from a later date.
    """

    VISIT = {
        "user_id": "bigint",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "event_count": "bigint",
        "batch": "bigint",
    }
    VISIT_KEY = ("started_at", "user_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        event_schema = {
            "event_time": "timestamp",
            "user_id": "bigint",
            "batch": "bigint",
        }
        self.events = WeeklyTable(spark, f"{folder}/events", event_schema, EVENT_KEY)
        self.visits = WeeklyTable(spark, f"{folder}/visits", self.VISIT, self.VISIT_KEY)
        span_schema = dict.fromkeys(("started_at", "ended_at"), "timestamp")
        self.long_spans = Table(spark, f"{folder}/long_spans", span_schema)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return valid_events(raw_df).select(*EVENT_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.visits.finish_interrupted_swap()
        with cached(batch_df.distinct()) as events_df:
            days = DaySet.of(events_df, utc_date())
            processed_df = self.events.read_days(days).filter(col("batch") < batch_id)
            new_events_df = events_df.join(processed_df, list(EVENT_KEY), "left_anti")
            tagged_df = events_df.withColumn("batch", _bigint_literal(batch_id))
            run_concurrently(
                self.spark,
                lambda: self.events.append_missing(tagged_df, EVENT_KEY, days),
                lambda: self._add_to_visits(new_events_df, days, batch_id),
            )

    def read(self) -> DataFrame:
        return self.visits.read().drop("batch", *WEEK)

    def _add_to_visits(
        self, new_events_df: DataFrame, days: DaySet, batch_id: int
    ) -> None:
        with temporary_table(
            self._pieces_of_changed_visits(new_events_df, days)
        ) as spans_df:
            self._replace_visits(spans_df, batch_id)

    def _pieces_of_changed_visits(
        self, new_events_df: DataFrame, days: DaySet
    ) -> DataFrame:
        """Return new spans (null ``batch``) and the stored visits they affect, with ``span_no``."""
        overlaps = days.widened(before=1, after=1).overlap("started_at", "ended_at")
        long_span_starts = DaySet.of(
            self.long_spans.read().filter(overlaps), utc_date("started_at")
        )
        new_spans_df = partial_spans_per_slot(new_events_df, VISIT_TIMEOUT_SECONDS)
        stored_df = (
            self.visits.read_days(days.widened(before=2, after=1) | long_span_starts)
            .filter(overlaps)
            .join(new_events_df.select("user_id").distinct(), "user_id", "left_semi")
            .drop(*WEEK)
        )
        has_new = expr("bool_or(batch IS NULL) OVER (PARTITION BY user_id, span_no)")
        return (
            assign_span_numbers(
                stored_df.unionByName(new_spans_df, allowMissingColumns=True),
                VISIT_TIMEOUT_SECONDS,
            )
            .withColumn("has_new", has_new)
            .filter("has_new")
        )

    def _replace_visits(self, spans_df: DataFrame, batch_id: int) -> None:
        already_merged_count = F.max(when(col("batch") == batch_id, col("event_count")))
        merged_df = spans_df.groupBy("user_id", "span_no").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            coalesce(already_merged_count, F.sum("event_count")).alias("event_count"),
            _bigint_literal(batch_id).alias("batch"),
        )
        self._note_long_spans(merged_df)
        weeks = DaySet.of(spans_df, utc_date("started_at")).weeks()
        updated_df = (
            self.visits.read_weeks(weeks)
            .join(spans_df, list(self.VISIT_KEY), "left_anti")
            .select(*self.VISIT)
            .unionByName(merged_df.select(*self.VISIT))
        )
        # A weekly partition becomes empty if all of its visits now start in an earlier week.
        self.visits.replace_weeks(updated_df, weeks)

    def _note_long_spans(self, visits_df: DataFrame) -> None:
        start_day, end_day = (
            time_slot(name, DAY_SECONDS) for name in self.long_spans.columns
        )
        day_starts = (
            timestamp_seconds(day * DAY_SECONDS) for day in (start_day, end_day)
        )
        spans_df = (
            visits_df.filter(end_day - start_day > 1)
            .select(*day_starts)
            .toDF(*self.long_spans.columns)
        )
        new_spans_df = spans_df.subtract(self.long_spans.read())
        if not new_spans_df.isEmpty():
            self.long_spans.append(new_spans_df)


class CartMatcher(StreamJob):
    """Matches each purchase to its user and product's latest cart event in a 24-hour lookback.

    A batch can affect only purchases on its own dates or, through a cart event, on the next day.
    These matches are recomputed from the stored cart events, so arrival order doesn't matter.
    """

    ITEM = ("user_id", "product_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        item_schema = dict.fromkeys(self.ITEM, "bigint")
        cart_schema = {"event_time": "timestamp"} | item_schema
        timestamp_fields = dict.fromkeys(("purchased_at", "carted_at"), "timestamp")
        match_schema = item_schema | timestamp_fields | {"wait_seconds": "bigint"}
        self.carts = WeeklyTable(
            spark, f"{folder}/carts", cart_schema, tuple(cart_schema)
        )
        self.matches = WeeklyTable(
            spark, f"{folder}/matches", match_schema, ("purchased_at", *self.ITEM)
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        events_df = valid_events(raw_df.filter(is_event_type(CART, PURCHASE)))
        return events_df.select(*self.ITEM, "event_time", "event_type").dropna()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.matches.finish_interrupted_swap()
        key_cols = (*self.ITEM, "event_time")
        with cached(batch_df.distinct()) as events_df:
            batch_days = DaySet.of(events_df, utc_date())
            self.carts.append_missing(
                events_df.filter(is_event_type(CART)), key_cols, batch_days
            )
            affected_days = batch_days.widened(after=1)
            purchases_df = (
                self.matches.read_days(affected_days)
                .selectExpr(*self.ITEM, "purchased_at AS event_time")
                .unionByName(
                    events_df.filter(is_event_type(PURCHASE)).select(*key_cols)
                )
                .distinct()
            )
            carts_df = self.carts.read_days(affected_days.widened(before=1)).select(
                *key_cols
            )
            self.matches.replace_days(
                match_carts(purchases_df, carts_df), affected_days
            )

    def read(self) -> DataFrame:
        return self.matches.read().drop(*WEEK)


def match_carts(purchases_df: DataFrame, carts_df: DataFrame) -> DataFrame:
    """As-of join two DataFrames of ``user_id, product_id, event_time`` without generating pairs."""
    events_df = purchases_df.withColumn("event_type", lit(PURCHASE)).unionByName(
        carts_df.withColumn("event_type", lit(CART))
    )
    wait_seconds = unix_seconds("event_time") - unix_seconds("last_cart")
    return (
        with_running_max(events_df, CartMatcher.ITEM, event_time_if(CART), "last_cart")
        .filter(is_event_type(PURCHASE))
        .select(
            *CartMatcher.ITEM,
            col("event_time").alias("purchased_at"),
            when(wait_seconds <= DAY_SECONDS, col("last_cart")).alias("carted_at"),
            when(wait_seconds <= DAY_SECONDS, wait_seconds).alias("wait_seconds"),
        )
    )


def _bigint_literal(value: int) -> Column:
    return lit(value).cast("bigint")
