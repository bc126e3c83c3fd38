"""Distributed row ranking that avoids sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from shoptally.session import shuffle_partitions
from shoptally.sources.scratch import materialize

RANKS_PER_BLOCK = 10_000


def with_rank(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    scratch_dir: str | None = None,
) -> DataFrame:
    """Add ``rank``, a 1-based row number within each non-null key.

    Range partitioning spreads a large group across partitions. Rows are numbered per partition,
    then adjusted using an offset table with one row per key and partition. The numbered rows are
    materialized first, since range boundaries are sampled and differ between evaluations.
    """
    offset_key = [*key, "task"]
    numbered = materialize(
        df.repartitionByRange(*key, *order_by)
        .sortWithinPartitions(*key, *order_by)
        .withColumns(
            {"task": spark_partition_id(), "row_id": monotonically_increasing_id()}
        ),
        scratch_dir,
    )
    rows_before = F.sum("rows").over(Window.partitionBy(*key).orderBy("task")) - col(
        "rows"
    )
    offsets = materialize(
        numbered.groupBy(*offset_key)
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("rows"))
        .select(*offset_key, (rows_before + 1 - col("first_row_id")).alias("shift")),
        scratch_dir,
    )
    return numbered.join(offsets, offset_key).selectExpr(
        *df.columns, "row_id + shift AS rank"
    )


def explode_ranks(
    df: DataFrame, max_rank: Column, block: int = RANKS_PER_BLOCK
) -> DataFrame:
    """Repeat each row per ``rank`` from 1 to ``max_rank``, spreading long ranges across tasks."""
    return (
        df.withColumn("last", max_rank)
        .withColumn("first", expr(f"explode(sequence(1L, last, {block}))"))
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "first")
        .withColumn(
            "rank", expr(f"explode(sequence(first, least(first + {block - 1}, last)))")
        )
        .select(*df.columns, "rank")
    )
