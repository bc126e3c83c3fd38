"""Readers for a directory of Parquet tables, each named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shoptally import schemas


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed events, one per (event_time, user_id)."""
    return _read(spark, data_dir, "event_store", schemas.STORED_EVENT)


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw events, whose fields are still unparsed strings."""
    return _read(spark, data_dir, "raw_events", schemas.RAW_EVENT)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed lines of CSV exports."""
    return _read(spark, data_dir, "csv_lines", schemas.CSV_LINE)


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submitted runs of the load job."""
    return _read(spark, data_dir, "load_runs", schemas.LOAD_RUN)


def count_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submitted runs of the count job."""
    return _read(spark, data_dir, "count_runs", schemas.COUNT_RUN)


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users' requests to have their events erased."""
    return _read(spark, data_dir, "erasure_requests", schemas.ERASURE_REQUEST)


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a typed feed with no key constraints, treating its timezone-naive ``ts`` as UTC."""
    feed = _read(spark, data_dir, "events", {"ts": "timestamp", "user_id": "bigint"})
    return feed.withColumnRenamed("ts", "event_time")


def _read(
    spark: SparkSession, data_dir: str, table: str, columns: schemas.Columns
) -> DataFrame:
    return spark.read.schema(schemas.ddl(columns)).parquet(
        f"{data_dir}/{table}.parquet"
    )
