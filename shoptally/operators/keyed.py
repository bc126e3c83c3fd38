"""Primary-key semantics on plain DataFrames."""

from collections.abc import Sequence
from math import ceil
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

# The row count a task can comfortably sort in memory, and the minimum that justifies its overhead.
ROWS_PER_TASK = 500_000
MIN_ROWS_PER_TASK = 5_000

_BUCKETS = 1024


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols`` (last write wins)."""
    return top_per_key(df, key, [desc(name) for name in version_cols], 1).drop(
        "position"
    )


def latest_per_key_range_partitioned(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, with output range-partitioned by key and ready to write.

    The input is shuffled once, by range, but scanned three times, so it should be cheap to read.
    Row counts per hash bucket determine the partition count and identify buckets with hot keys.
    Only those buckets need an extra shuffle, which deduplicates map-side first.
    """
    bucket = pmod(xxhash64(*key), lit(_BUCKETS))
    sizes = dict(df.groupBy(bucket).count().collect())
    total = sum(sizes.values())
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, ceil(total / ROWS_PER_TASK), min(cores, total // MIN_ROWS_PER_TASK)
    )
    median_size = median(sizes.get(bucket_id, 0) for bucket_id in range(_BUCKETS))
    skew_threshold = median_size + max(total / num_partitions / 2, MIN_ROWS_PER_TASK)
    if skewed_buckets := [
        bucket_id for bucket_id, size in sizes.items() if size > skew_threshold
    ]:
        deduplicated = latest_per_key(
            df.filter(bucket.isin(skewed_buckets)), key, version_cols
        )
        df = df.filter(~bucket.isin(skewed_buckets)).unionByName(deduplicated)
    return latest_per_key(
        df.repartitionByRange(num_partitions, *key), key, version_cols
    )


def top_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based ``position`` column.

    Spark applies the ``row_number`` limit before the shuffle, so each task shuffles at most ``n``
    rows per key, even for a key with millions of rows.
    """
    position = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def rows_missing_from(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row of ``df`` per key that is absent from ``existing`` (a null-safe anti join).

    The output is partitioned as in ``latest_per_key_range_partitioned``.
    """
    combined = df.withColumn("is_known", lit(False)).unionByName(
        existing.select(*key, lit(True).alias("is_known")), allowMissingColumns=True
    )
    return (
        latest_per_key_range_partitioned(combined, key, ["is_known"])
        .filter("NOT is_known")
        .drop("is_known")
    )
