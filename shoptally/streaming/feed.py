"""File sources for streaming raw events, and the base class for streaming jobs.

Events can arrive weeks late, and clock errors date some years in the future, so a watermark would
either drop rows or never evict state. These jobs therefore store their state in tables partitioned
by event time, and each micro-batch reads only the days it affects.

After a restart, Spark replays the uncommitted batch with the same batch ID and rows. Every job is
idempotent under replay, regardless of where the first attempt stopped.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptally import schemas
from shoptally.sources.deliveries import NUMBERED_CSV, export_delivery
from shoptally.sources.tables import FileFormat

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileFeed:
    """Streaming source for a directory of raw event files."""

    path: str
    file_format: FileFormat = NUMBERED_CSV
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(self.file_format.name).options(
            **self.file_format.options
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.schema(schemas.ddl(schemas.RAW_EVENT)).load(self.path)


@dataclass(frozen=True)
class ExportFeed:
    """Streaming source for plain export files, each complete on arrival and with its own header.

    The stream contains only file paths. Each micro-batch reads its files like a regular batch load,
    so large files are split across tasks.
    """

    path: str
    max_files_per_batch: int | None = None

    def for_each_batch(
        self, spark: SparkSession, callback: Callable[[list[str], int], None]
    ) -> DataStreamWriter:
        """Return a writer that calls ``callback`` with each non-empty batch's file paths and ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if paths := sorted(row.path for row in batch_df.collect()):
                callback(paths, batch_id)

        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        reader = spark.readStream.format("binaryFile").schema(schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        paths_df = reader.load(self.path, recursiveFileLookup=True).select("path")
        return paths_df.writeStream.foreachBatch(process_batch)


def start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval`` (e.g. '1 minute'), or availableNow if None."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain their tables and checkpoint in ``folder``."""

    output_mode = "append"

    # Exports have no ingest_seq or load_id, and their rows don't pass through Spark's state store.
    takes_exports = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, feed: FileFeed | ExportFeed, interval: str | None = None
    ) -> StreamingQuery:
        """Start the job, triggered every ``interval`` (e.g. '1 minute') or availableNow if None."""
        if isinstance(feed, FileFeed):
            writer = self.prepare(feed.read(self.spark)).writeStream.foreachBatch(
                self.apply
            )
        elif self.takes_exports:
            writer = feed.for_each_batch(
                self.spark, partial(self._apply_exports, feed.path)
            )
        else:
            raise ValueError(f"{type(self).__name__} needs numbered files")
        return start_query(writer.outputMode(self.output_mode), self.folder, interval)

    def catch_up(self, feed: FileFeed | ExportFeed) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(feed).awaitTermination()

    def _apply_exports(self, inbox_dir: str, paths: list[str], batch_id: int) -> None:
        with export_delivery(self.spark, inbox_dir, only=paths) as delivery:
            if rejected_count := delivery.refused_files.count():
                log.warning(
                    "%d files of batch %d have a wrong header", rejected_count, batch_id
                )
            self.apply(self.prepare(delivery.rows), batch_id)

    @abstractmethod
    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Transform the raw stream into the input for ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""
