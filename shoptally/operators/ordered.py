"""Skew-tolerant window functions over each key's events.

A plain ``Window.partitionBy(key)`` sends all rows of a hot product or a shared session to a single
task. These functions split each key's rows into short ``event_time`` slices instead. One window
runs within each slice, and a second propagates state across slices using only one or two rows
per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from shoptally.functions.calendar import HOUR_SECONDS, time_slot

# A user has at most one row per second. Keys shared across users need shorter slices.
USER_SLICE_SECONDS = HOUR_SECONDS
SHARED_SLICE_SECONDS = 60


def with_time_slice(df: DataFrame, seconds: int = USER_SLICE_SECONDS) -> DataFrame:
    """Add a ``slice`` column that buckets ``event_time`` into intervals of ``seconds``."""
    return df.withColumn("slice", time_slot("event_time", seconds))


def with_previous(
    df: DataFrame, key: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add the per-key lag of ``value`` as ``output_col``. ``event_time`` must be unique per key."""
    slice_window = Window.partitionBy(*key, "slice").orderBy("event_time")
    neighbour_count = count("*").over(slice_window.rowsBetween(-1, 1)) - 1
    sliced = with_time_slice(df).withColumns(
        {
            output_col: lag(value).over(slice_window),
            "is_first": row_number().over(slice_window) == 1,
            "is_inner": neighbour_count == 2,
        }
    )
    # Only boundary rows are needed: a slice's first row follows the previous slice's last row.
    cross_slice_lag = lag(value).over(Window.partitionBy(*key).orderBy("event_time"))
    boundary_rows = sliced.filter("NOT is_inner").withColumn(
        output_col, when(col("is_first"), cross_slice_lag).otherwise(col(output_col))
    )
    return (
        sliced.filter("is_inner")
        .unionByName(boundary_rows)
        .select(*df.columns, output_col)
    )


def with_running_max(
    df: DataFrame, key: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the key's maximum ``value`` at or before each row's ``event_time``."""
    sliced = with_time_slice(df).withColumns(
        {output_col: value, "is_carry": lit(False)}
    )
    preceding = (
        Window.partitionBy(*key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A carry row seeds a slice with the maximum of earlier slices. Its null event_time sorts first.
    carry_rows = (
        sliced.groupBy(*key, "slice")
        .agg(F.max(output_col).alias(output_col))
        .withColumns(
            {output_col: F.max(output_col).over(preceding), "is_carry": lit(True)}
        )
        .filter(isnotnull(output_col))
    )
    slice_window = Window.partitionBy(*key, "slice").orderBy(
        asc_nulls_first("event_time")
    )
    return (
        sliced.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output_col, F.max(output_col).over(slice_window))
        .filter("NOT is_carry")
        .select(*df.columns, output_col)
    )


def value_runs(df: DataFrame, key: str, value: str, tiebreak: str) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value`` into runs (SCD Type 2 history).

    Returns ``key, version, value, valid_from, valid_to, event_count`` with one row per run. Input
    rows are sequenced by ``event_time`` and ``tiebreak``. Keys and values must be non-null.
    """
    run_starts = _run_starts_in_slices(df, key, value, tiebreak)
    is_continuation = (col("run_no") == 1) & (col("continues") == 1)
    end_position = coalesce(col("rows_before") + col("next_place"), "later_place")
    return (
        run_starts.join(_slice_offsets(run_starts, key, value), [key, "slice"])
        .filter(~is_continuation)
        .select(
            key,
            (col("runs_before") + col("run_no") - col("continues")).alias("version"),
            value,
            col("event_time").alias("valid_from"),
            coalesce("next_time", "later_time").alias("valid_to"),
            (end_position - col("rows_before") - col("place")).alias("event_count"),
        )
    )


def _run_starts_in_slices(
    df: DataFrame, key: str, value: str, tiebreak: str
) -> DataFrame:
    """Find the run starts in each slice independently, with their row positions in the slice."""
    slice_window = Window.partitionBy(key, "slice")
    ordered_window = slice_window.orderBy("event_time", tiebreak)
    return (
        with_time_slice(
            df.select(key, "event_time", tiebreak, value), SHARED_SLICE_SECONDS
        )
        .withColumns(
            {
                "place": row_number().over(ordered_window),
                "unchanged": col(value).eqNullSafe(lag(value).over(ordered_window)),
                "slice_rows": count("*").over(slice_window),
            }
        )
        .filter("NOT unchanged")
        .withColumns(
            {
                "run_no": row_number().over(ordered_window),
                "next_place": lead("place").over(ordered_window),
                "next_time": lead("event_time").over(ordered_window),
            }
        )
    )


def _slice_offsets(run_starts: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the per-slice offsets needed to merge runs across slice boundaries.

    ``continues`` is 1 if the slice's first run continues from the previous slice. ``rows_before``
    and ``runs_before`` are totals over all earlier slices. ``later_time`` and ``later_place``
    locate the first run starting after the slice; if there is none, ``later_place`` is one past
    the key's last row.
    """
    key_window = Window.partitionBy(key).orderBy("slice")
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    # Expanding frames are evaluated in a single pass, so scan the following slices in reverse.
    following = Window.partitionBy(key).orderBy(desc("slice"))
    following = following.rowsBetween(Window.unboundedPreceding, -1)

    continues = (
        col("first_value").eqNullSafe(lag("last_value").over(key_window)).cast("int")
    )
    end_position = F.sum("slice_rows").over(Window.partitionBy(key)) + 1
    new_run_time = expr("IF(continues = 1, second_time, first_time)")
    new_run_position = expr("rows_before + IF(continues = 1, second_place, 1)")
    return (
        run_starts.groupBy(key, "slice")
        .agg(
            count("*").alias("runs"),
            F.max("slice_rows").alias("slice_rows"),
            min_by(value, "place").alias("first_value"),
            max_by(value, "place").alias("last_value"),
            F.min("event_time").alias("first_time"),
            F.min("next_time").alias("second_time"),
            F.min("next_place").alias("second_place"),
        )
        .withColumn("continues", continues)
        .withColumns(
            {
                "rows_before": zeroifnull(F.sum("slice_rows").over(preceding)),
                "runs_before": zeroifnull(
                    expr("sum(runs - continues)").over(preceding)
                ),
            }
        )
        .select(
            key,
            "slice",
            "continues",
            "rows_before",
            "runs_before",
            F.min(new_run_time).over(following).alias("later_time"),
            coalesce(F.min(new_run_position).over(following), end_position).alias(
                "later_place"
            ),
        )
    )
