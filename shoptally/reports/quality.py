"""Pre-load data quality checks for deliveries, and audits of load outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from shoptally import schemas
from shoptally.functions.calendar import partition_columns, utc_date
from shoptally.functions.days import DaySet
from shoptally.functions.parsing import PARSER_BY_TYPE, text_or_null
from shoptally.operators.csv_exports import data_lines, parse_export_rows
from shoptally.operators.ingest import (
    HAS_KEY,
    validate_events,
    valid_events,
    with_arrival_time,
    with_typed_key,
)
from shoptally.operators.joins import join_lookup
from shoptally.operators.keyed import latest_per_key
from shoptally.schemas import EVENT_KEY, LINE_KEY
from shoptally.sources.scratch import materialize

ID_COLUMNS = ("product_id", "category_id", "user_id")
VALUE_COLUMNS = tuple(name for name in schemas.EVENT if name not in EVENT_KEY)


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each event column: row, missing, unparsable and distinct counts, and max length.

    Values are aggregated first, so each distinct string is parsed only once.
    """
    column = col("column_name")
    value = col("value")
    row_count = col("count")
    parse_failed = lit(False)
    for dtype in ("timestamp", "bigint", "double"):
        names = [name for name in schemas.EVENT if schemas.EVENT[name] == dtype]
        parse_failed = when(
            column.isin(names), PARSER_BY_TYPE[dtype](value).isNull()
        ).otherwise(parse_failed)
    value_counts = (
        raw.unpivot([], list(schemas.EVENT), "column_name", "value")
        .groupBy("column_name", text_or_null(value).alias("value"))
        .count()
    )
    # Keep every column in the report even when the input is empty.
    names = raw.sparkSession.tvf.explode(lit(list(schemas.EVENT))).toDF("column_name")
    return (
        value_counts.unionByName(
            names.withColumn("count", lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("missing"),
            F.sum(when(value.isNotNull() & parse_failed, row_count).otherwise(0)).alias(
                "unreadable"
            ),
            count(value).alias("distinct_values"),
            zeroifnull(F.max(length(value))).alias("max_length"),
        )
    )


def touched_weeks(raw: DataFrame) -> DataFrame:
    """Return the store partitions affected by valid rows, with their row counts and date ranges."""
    return (
        valid_events(raw)
        .withColumns(partition_columns(utc_date()))
        .groupBy(*schemas.WEEK)
        .agg(
            count("*").alias("row_count"),
            F.min(utc_date()).alias("first_day"),
            F.max(utc_date()).alias("last_day"),
        )
    )


def change_feed(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Report per key whether loading ``raw`` would insert, update or leave a row unchanged.

    Only the days affected by the load are read from ``stored``.
    """
    events = valid_events(raw)
    incoming = latest_per_key(events, EVENT_KEY, ["ingest_seq"])
    changes = _classify_changes(incoming, stored, DaySet.of(events, utc_date()))
    return changes.select(*EVENT_KEY, "ingest_seq", "change", "changed_columns")


def line_outcomes(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Dry-run a load of exports and return ``file_name, line_no, outcome`` for each data line.

    A line is 'refused' if its whole file is, 'rejected' if its key is invalid, or 'overwritten' if
    a later line has the same key. The latest line per key is an 'insert', an 'update' or
    'unchanged'. Only the days affected by the lines are read from ``stored``.
    """
    line_key = list(LINE_KEY)
    parsed = materialize(
        validate_events(parse_export_rows(lines.select(*line_key, "line_text"))).drop(
            "rejection"
        )
    )
    events = parsed.filter(HAS_KEY)
    changes = _classify_changes(
        latest_per_key(events, EVENT_KEY, line_key),
        stored,
        DaySet.of(events, utc_date()),
    )
    return (
        data_lines(lines)
        .join(parsed.selectExpr(*line_key, f"{HAS_KEY} AS is_valid"), line_key, "left")
        .join(changes.select(*line_key, "change"), line_key, "left")
        .selectExpr(
            *line_key,
            "CASE WHEN is_valid IS NULL THEN 'refused' WHEN NOT is_valid THEN 'rejected'"
            " ELSE coalesce(change, 'overwritten') END AS outcome",
        )
    )


def _classify_changes(
    incoming: DataFrame, stored: DataFrame, days: DaySet
) -> DataFrame:
    """Add ``change`` and ``changed_columns`` to ``incoming``, which must have one row per key."""
    affected = stored.filter(days.contain_event())
    existing = affected.select(*EVENT_KEY, struct(*VALUE_COLUMNS).alias("old"))
    diff_sql = ", ".join(
        f"IF({name} <=> old.{name}, NULL, '{name}')" for name in VALUE_COLUMNS
    )
    return (
        incoming.join(existing, list(EVENT_KEY), "left")
        .withColumn(
            "differing", expr(f"IF(old IS NULL, NULL, concat_ws(',', {diff_sql}))")
        )
        .selectExpr(
            *incoming.columns,
            "CASE WHEN differing IS NULL THEN 'insert' WHEN differing = '' THEN 'unchanged'"
            " ELSE 'update' END AS change",
            "nullif(differing, '') AS changed_columns",
        )
    )


def overwritten_events(raw: DataFrame) -> DataFrame:
    """Return rows superseded by a later row with the same key, and whether their actions match.

    The latest rows are found by aggregation and materialized only for duplicate keys, which avoids
    a window over a heavily skewed key.
    """
    events = (
        with_typed_key(raw)
        .filter(HAS_KEY)
        .select(
            *EVENT_KEY,
            "ingest_seq",
            expr("array(coalesce(event_type, ''), coalesce(product_id, '')) AS action"),
        )
    )
    latest_versions = materialize(
        events.groupBy(*EVENT_KEY)
        .agg(
            F.min("ingest_seq").alias("lowest_seq"),
            F.max("ingest_seq").alias("winning_seq"),
            max_by("action", "ingest_seq").alias("winning_action"),
        )
        .filter("lowest_seq < winning_seq")
    )
    return (
        join_lookup(events, latest_versions, EVENT_KEY)
        .filter("ingest_seq < winning_seq")
        .withColumn("same_action", col("action") == col("winning_action"))
        .select("ingest_seq", *EVENT_KEY, "winning_seq", "same_action")
        .distinct()
    )


def overwritten_lines(exported: DataFrame) -> DataFrame:
    """Apply ``overwritten_events`` to export rows, ordered by file name and line number."""
    superseded = overwritten_events(
        exported.withColumn("ingest_seq", struct(*LINE_KEY))
    )
    latest_line_exprs = (f"winning_seq.{name} AS winning_{name}" for name in LINE_KEY)
    return superseded.selectExpr(
        "ingest_seq.*", *EVENT_KEY, *latest_line_exprs, "same_action"
    )


def late_arrivals(raw: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per event day, count rows that arrived on a later day and users a same-day count misses."""
    delay_seconds = unix_seconds("arrived_at") - unix_seconds("event_time")
    return (
        with_arrival_time(valid_events(raw), load_runs)
        .groupBy(utc_date().alias("date1"), "user_id")
        .agg(
            count("*").alias("rows"),
            count_if(utc_date("arrived_at") > utc_date()).alias("late"),
            F.max(delay_seconds).alias("delay"),
        )
        .groupBy("date1")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("late").alias("late_rows"),
            count("*").alias("user_count"),
            count_if(col("late") == col("rows")).alias("missed_users"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def double_id_collisions(events: DataFrame) -> DataFrame:
    """Find ids that would collide in a system that stores ids as 64-bit floating point."""
    # At most 1025 integers round to the same double, which bounds each window partition.
    collision_window = Window.partitionBy("column_name", col("id").cast("double"))
    return (
        events.unpivot([], list(ID_COLUMNS), "column_name", "id")
        .filter((col("id") >= 2**53) | (col("id") <= -(2**53)))
        .groupBy("column_name", "id")
        .agg(count("*").alias("event_count"))
        .withColumns(
            {
                "lowest_id": F.min("id").over(collision_window),
                "ids": count("*").over(collision_window),
            }
        )
        .filter("ids > 1")
        .select("column_name", "id", "lowest_id", "event_count")
    )
