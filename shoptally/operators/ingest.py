"""Parsing of raw string rows into typed events and rejected rows.

A raw row is valid if ``event_time`` and ``user_id``, the store's primary key, can both be parsed.
Any other unparseable value becomes null. Columns other than the nine event columns, such as
``ingest_seq``, pass through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, isnull, struct, when

from shoptally import schemas
from shoptally.functions.calendar import partition_columns, utc_date
from shoptally.functions.parsing import PARSER_BY_TYPE, parse_id, parse_time
from shoptally.operators.keyed import latest_per_key

HAS_KEY = "event_time IS NOT NULL AND user_id IS NOT NULL"


def with_typed_key(raw: DataFrame) -> DataFrame:
    """Parse only ``event_time`` and ``user_id``, keeping all rows."""
    return _apply_parsed_key(_with_parsed_key(raw))


def with_typed_values(df: DataFrame) -> DataFrame:
    """Parse the non-key event columns, keeping all rows."""
    return df.withColumns(
        {
            name: PARSER_BY_TYPE[data_type](col(name))
            for name, data_type in schemas.EVENT.items()
            if name not in schemas.EVENT_KEY
        }
    )


def typed_events(raw: DataFrame) -> DataFrame:
    """Convert all raw rows to the store's types and add ``year`` and ``week``."""
    return with_typed_values(with_typed_key(raw)).withColumns(
        partition_columns(utc_date())
    )


def valid_events(raw: DataFrame) -> DataFrame:
    """Return the valid rows converted to the store's types, without deduplicating."""
    return with_typed_values(with_typed_key(raw).filter(HAS_KEY))


def validate_events(raw: DataFrame) -> DataFrame:
    """Convert all raw rows to the store's types and set a ``rejection`` struct on invalid ones.

    The struct holds the nine raw strings and a ``reason`` naming the first unparseable key column.
    """
    reason = when(isnull("parsed_time"), "event_time").when(
        isnull("parsed_user"), "user_id"
    )
    rejection = when(reason.isNotNull(), struct(reason.alias("reason"), *schemas.EVENT))
    validated = _with_parsed_key(raw).withColumn("rejection", rejection)
    return with_typed_values(_apply_parsed_key(validated))


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Extract invalid rows from ``validate_events`` output, with raw values and ``reason``."""
    passthrough_cols = validated.drop(*schemas.EVENT, "rejection").columns
    return validated.filter("rejection IS NOT NULL").select(
        *passthrough_cols, "rejection.*"
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Validate raw rows and return the invalid ones with their raw values and ``reason``."""
    return get_rejected_rows(validate_events(raw))


def prepare_for_upsert(
    events: DataFrame, version_cols: Sequence[str], columns: schemas.Columns
) -> DataFrame:
    """Keep the latest event per key by ``version_cols`` and add ``year`` and ``week``."""
    latest = latest_per_key(events, schemas.EVENT_KEY, version_cols)
    return latest.withColumns(partition_columns(utc_date())).select(*columns)


def with_arrival_time(events: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Add the load's start time as ``arrived_at``. Rows with an unknown ``load_id`` are dropped."""
    return events.join(
        load_runs.selectExpr("load_id", "started_at AS arrived_at"), "load_id"
    )


def _with_parsed_key(raw: DataFrame) -> DataFrame:
    parsed_key = struct(
        parse_time(col("event_time")).alias("parsed_time"),
        parse_id(col("user_id")).alias("parsed_user"),
    )
    # Use a generator to block predicate pushdown. Spark pushes a filter through a projection by
    # copying its expressions, which would parse every timestamp twice.
    return raw.select("*", inline(array(parsed_key)))


def _apply_parsed_key(df: DataFrame) -> DataFrame:
    parsed_key = {"event_time": col("parsed_time"), "user_id": col("parsed_user")}
    return df.withColumns(parsed_key).drop("parsed_time", "parsed_user")
