"""The keyed event store."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_from_unix_date,
    floor,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from shoptally import schemas
from shoptally.functions.calendar import time_slot, utc_date
from shoptally.functions.days import DaySet
from shoptally.operators.joins import broadcast_if_small
from shoptally.operators.keyed import latest_per_key_range_partitioned
from shoptally.schemas import EVENT_KEY
from shoptally.sources import folders
from shoptally.sources.records import StoreRecords
from shoptally.sources.tables import PARQUET, DailyTable, FileFormat

_KEEPS_INGEST_SEQ = "_KEEPS_INGEST_SEQ"
_DATA_FILE_PATH = r"/year=(-?\d+)/week=(\d+)/epoch_day=(-?\d+)/[^/]+$"


class EventStore(DailyTable):
    """One row per (event_time, user_id), partitioned by year, week and day, in key-sorted files.

    An incoming row replaces the stored row with the same key. With ``keep_ingest_seq`` the store
    also persists ``ingest_seq`` and keeps the row with the higher value, so loads may arrive out of
    order. A marker file written at creation enables this for every later instance of the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        keep_ingest_seq: bool = False,
    ):
        has_ingest_seq = keep_ingest_seq or folders.exists(
            spark, f"{path}/{_KEEPS_INGEST_SEQ}"
        )
        self._kept_version = {"ingest_seq": "bigint"} if has_ingest_seq else {}
        columns = schemas.STORED_EVENT | self._kept_version
        super().__init__(spark, path, columns, EVENT_KEY, file_format)
        self.records = StoreRecords(spark, self.path)

    def require(self) -> None:
        """Raise if the store is missing, so that it isn't mistaken for an empty one."""
        if not self.exists():
            raise FileNotFoundError(
                f"no event store at {self.path}; run a full load first"
            )

    def read_partitions(self, partitions: Iterable[Sequence[object]]) -> DataFrame:
        """Read the given partitions, or the whole table if it is stored unpartitioned."""
        self.require()
        partition_dirs = folders.entries(self.spark, self.path, f"{self._data_prefix}*")
        return super().read_partitions(partitions if partition_dirs else [()])

    def create_if_missing(self) -> None:
        if self._kept_version:
            self.mark(_KEEPS_INGEST_SEQ)
        if not self.exists():
            self.mark("_SUCCESS")

    def reload(self, events: DataFrame, version: Sequence[str]) -> None:
        """Overwrite the store with the highest ``version`` of each key in ``events``."""
        self.overwrite(
            latest_per_key_range_partitioned(events, EVENT_KEY, version), gathered=True
        )

    def upsert(self, events: DataFrame, version: Sequence[str]) -> DaySet:
        """Upsert the highest ``version`` of each key and return the affected days.

        No other day is listed, read or rewritten.
        """
        self.finish_interrupted_swap()
        days = DaySet.of(events, utc_date())
        precedence = [*self._kept_version, "is_loaded", *version]
        self.replace_partitions(self._merged(events, days, precedence), gathered=True)
        return days

    def amend(self, changes: DataFrame, days: DaySet) -> None:
        """Apply ``changes`` regardless of version, deleting the keys flagged ``is_removed``.

        The changes must have unique keys and fall within ``days``.
        """
        amended = self._merged(changes, days, ["is_loaded"]).filter(
            "is_removed IS NOT TRUE"
        )
        self.rewrite_days(amended, days, gathered=True)

    def day_sizes(self) -> DataFrame:
        """Return ``year, week, epoch_day, files, bytes`` per day, using only file listings."""
        self.require()
        # The binaryFile source only opens files when the ``content`` column is used.
        files = self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        path_error = raise_error(concat("path", lit(" lies outside the days' folders")))
        path = when(col("path").rlike(_DATA_FILE_PATH), col("path")).otherwise(
            path_error
        )
        partition_cols = (
            regexp_extract(path, _DATA_FILE_PATH, group).cast("int").alias(name)
            for group, name in enumerate(self.partition_by, 1)
        )
        by_day = files.groupBy(*partition_cols)
        return by_day.agg(count("*").alias("files"), F.sum("length").alias("bytes"))

    def rewrite_files(self, targets: DataFrame) -> None:
        """Rewrite each ``epoch_day`` in ``targets`` into at most ``files`` files, in one write.

        Each file covers a contiguous time range with an even share of the day's rows. The window
        functions only process one row per day, or per second of a day.
        """
        days = DaySet.of(targets, date_from_unix_date("epoch_day"))
        if not days:
            return
        file_offset = F.sum("files").over(Window.orderBy("epoch_day")) - col("files")
        targets = targets.select("epoch_day", "files", file_offset.alias("first_file"))
        events = self._with_partition(self.read_days(days))
        with_second = events.withColumn("second", time_slot("event_time", 1))
        day_window = Window.partitionBy("epoch_day")
        row_offset = F.sum("count").over(day_window.orderBy("second")) - col("count")
        day_row_count = F.sum("count").over(day_window)
        file_id = col("first_file") + floor(row_offset * col("files") / day_row_count)
        file_id_by_second = (
            with_second.groupBy("epoch_day", "second")
            .count()
            .join(targets, "epoch_day")
            .select("second", file_id.cast("int").alias("file"))
        )
        with_file_id = with_second.join(broadcast_if_small(file_id_by_second), "second")
        num_files = targets.select(F.sum("files")).first()[0]
        self._swap_in(
            with_file_id.repartitionById(num_files, "file").select(*events.columns)
        )

    def _merged(
        self, events: DataFrame, days: DaySet, precedence: Sequence[str]
    ) -> DataFrame:
        """Union ``events``, flagged ``is_loaded``, with the stored ``days``; deduplicate by key."""
        stored = (
            self.read_days(days).drop(*schemas.WEEK).withColumn("is_loaded", lit(False))
        )
        combined = stored.unionByName(
            events.withColumn("is_loaded", lit(True)), allowMissingColumns=True
        )
        return latest_per_key_range_partitioned(combined, EVENT_KEY, precedence)
