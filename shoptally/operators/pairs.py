"""Co-occurrence counts for pairs of items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    count,
    explode,
    expr,
    greatest,
    least,
    pmod,
    xxhash64,
)

from shoptally.session import shuffle_partitions
from shoptally.sources.scratch import materialize

ITEMS_PER_BLOCK = 256


def co_occurrences(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    block_items: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Count the ``groups`` containing each pair ``item_a < item_b``. Input rows must be distinct.

    The result includes every pair, so none can be pruned. To avoid exploding a large group in one
    task, its items are hashed into blocks of about ``block_items`` and each block pair is shuffled
    independently. Pair counts are aggregated map-side before the final shuffle.
    """
    large_groups = materialize(
        df.groupBy(*group_cols)
        .agg(ceil(count("*") / block_items).alias("blocks"))
        .filter("blocks > 1")
    )
    block_pairs = (
        df.join(large_groups, list(group_cols), "left")
        .fillna(1, "blocks")
        .withColumn("block", pmod(xxhash64(item_col), "blocks"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        # Fix the partition count to prevent coalescing: small inputs explode into many pairs.
        .repartition(shuffle_partitions(df.sparkSession), *group_cols, "low", "high")
        .groupBy(*group_cols, "low", "high")
        .agg(
            expr(f"collect_list(IF(block = low, {item_col}, NULL)) AS low_items"),
            expr(f"collect_list(IF(block = high, {item_col}, NULL)) AS high_items"),
        )
    )
    return (
        block_pairs.withColumn("one", explode("low_items"))
        .withColumn("another", explode("high_items"))
        .filter("low < high OR one < another")
        .selectExpr("least(one, another) AS item_a", "greatest(one, another) AS item_b")
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("groups"))
    )
