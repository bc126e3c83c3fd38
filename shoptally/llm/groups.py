"""Joins and filters that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shoptally.operators.keyed import top_per_key
from shoptally.session import shuffle_partitions

ROWS_PER_SALT = 256

# Only the N largest groups need salting: any other group holds less than 1/N of the rows.
SALTED_GROUPS = 50_000


def compute_salt_counts(groups: DataFrame, key: str, size: str) -> DataFrame:
    """Return a broadcastable ``key, salts`` table with the number of salts for each large group."""
    num_partitions = lit(shuffle_partitions(groups.sparkSession))
    num_salts = least(ceil(col(size) / ROWS_PER_SALT), num_partitions).cast("int")
    large_groups = groups.filter(col(size) > ROWS_PER_SALT).orderBy(desc(size), key)
    return broadcast(
        large_groups.limit(SALTED_GROUPS).select(key, num_salts.alias("salts"))
    )


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, size: str, hash_col: str
) -> DataFrame:
    """Inner-join ``df`` with ``groups`` on ``key``, salting large groups to reduce skew.

    ``groups`` has one row per key, and its ``size`` column holds that key's row count in ``df``.
    Rows of a large group are salted by ``hash_col``, and its row in ``groups`` is replicated for
    each salt. ``groups`` is read more than once, so it should be materialized.
    """
    salt_counts = compute_salt_counts(groups, key, size)
    num_salts = coalesce("salts", lit(1))
    salted = df.join(salt_counts, key, "left").withColumn(
        "salt", hash_salt(hash_col, num_salts)
    )
    replicated = groups.join(salt_counts, key, "left").withColumn(
        "salt", explode_salts(num_salts)
    )
    return (
        salted.drop("salts").join(replicated.drop("salts"), [key, "salt"]).drop("salt")
    )


def hash_salt(hash_col: str, num_salts: Column | int) -> Column:
    """Return a salt in ``[0, num_salts)`` derived from the hash of ``hash_col``."""
    return pmod(xxhash64(hash_col), lit(num_salts)).cast("int")


def explode_salts(num_salts: Column | int) -> Column:
    """Replicate each row once per salt value."""
    return explode(sequence(lit(0), lit(num_salts).cast("int") - 1))


def select_one_row_per_key(
    df: DataFrame, key: Sequence[Column], keys_to_keep: DataFrame
) -> DataFrame:
    """Return one full row of ``df`` for each ``key`` that appears in ``keys_to_keep``.

    The choice among rows with the same key is deterministic and depends only on their values.
    """
    key_cols = [
        column.alias(name)
        for column, name in zip(key, keys_to_keep.columns, strict=True)
    ]
    keyed = df.select(*key_cols, struct("*").alias("row"))
    deduplicated = top_per_key(
        keyed, keys_to_keep.columns, [xxhash64(col("row").cast("string"))], 1
    )
    return deduplicated.join(keys_to_keep, keys_to_keep.columns, "left_semi").select(
        "row.*"
    )
