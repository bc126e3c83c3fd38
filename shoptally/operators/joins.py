"""Joins against lookup tables whose size isn't known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    zeroifnull,
)

from shoptally.session import shuffle_partitions
from shoptally.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 100_000

# Only the N most frequent keys are salted. Any other key has under 1/N of the rows.
SALTED_KEYS = 100_000


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the table's JSON-serialized size is at most ``max_bytes``.

    Spark doesn't know the size of a filtered or aggregated table until it has shuffled the other
    side. Larger tables are returned without a hint, falling back to a shuffle join in which
    adaptive query execution handles skew.
    """
    return broadcast(lookup) if _json_bytes(lookup) <= max_bytes else lookup


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates skewed join keys in ``df``.

    The lookup is broadcast if its measured size is small enough. Otherwise hot keys are salted,
    and the matching lookup rows are replicated once per salt.
    """
    key = list(key)
    if _json_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), key, how)
    num_partitions = shuffle_partitions(df.sparkSession)
    salts_expr = f"least(ceil(count / {ROWS_PER_SALT}), {num_partitions}) AS salts"
    hot_keys = df.groupBy(*key).count().filter(col("count") > ROWS_PER_SALT)
    hot_keys = (
        hot_keys.orderBy(desc("count")).limit(SALTED_KEYS).selectExpr(*key, salts_expr)
    )
    hot_keys = broadcast(materialize(hot_keys))
    num_salts = coalesce("salts", lit(1))
    salted = df.join(hot_keys, key, "left")
    salted = salted.withColumn("salt", pmod(F.hash(*df.columns), num_salts))
    replicated = lookup.join(hot_keys, key, "left")
    replicated = replicated.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*key, "salt"], how)
        .drop("salt")
    )


def _json_bytes(table: DataFrame) -> int:
    return table.select(zeroifnull(F.sum(octet_length(to_json(struct("*")))))).first()[
        0
    ]
