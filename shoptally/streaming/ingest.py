"""Streaming jobs that ingest and deduplicate event rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shoptally import schemas
from shoptally.functions.calendar import EPOCH, utc_date
from shoptally.functions.days import DaySet
from shoptally.functions.parsing import parse_time, text_or_null
from shoptally.jobs.load import load_incremental
from shoptally.sources.deliveries import Delivery
from shoptally.sources.event_store import EventStore
from shoptally.sources.tables import WeeklyTable
from shoptally.streaming.feed import StreamJob


class StoreLoader(StreamJob):
    """Streaming load job. Keeps the highest ``ingest_seq`` per key, regardless of arrival order."""

    takes_exports = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = EventStore(spark, f"{folder}/events", keep_ingest_seq=True)
        self.store.create_if_missing()

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        load_incremental(self.store, Delivery(f"batch {batch_id}", batch_df))

    def read(self) -> DataFrame:
        return self.store.read()


class StreamDeduplicator(StreamJob):
    """Appends each distinct row once, no matter how late its duplicates arrive.

    Rows are duplicates if all nine event columns match as strings, treating empty strings as null.
    Duplicates share an event date, so a batch is compared only with stored rows for its own dates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = schemas.EVENT_TEXT | {"day": "date"}
        self.rows = WeeklyTable(
            spark, f"{folder}/rows", schema, ("day", *schemas.EVENT_KEY)
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        # Rows with a missing or unparseable timestamp are partitioned under the epoch date.
        event_date = coalesce(utc_date(parse_time(col("event_time"))), lit(EPOCH))
        string_cols = (text_or_null(col(name)).alias(name) for name in schemas.EVENT)
        return raw_df.select(*string_cols, event_date.alias("day"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows.append_missing(
            batch_df, tuple(schemas.EVENT), DaySet.of(batch_df, "day")
        )

    def read(self) -> DataFrame:
        return self.rows.read().select(*schemas.EVENT)
