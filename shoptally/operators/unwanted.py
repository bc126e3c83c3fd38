"""Flagging rows for user erasure and retention expiry, using the ``unwanted`` column.

Rejected rows are matched on their repaired ``user_id`` and ``event_time``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from shoptally.operators.joins import join_lookup
from shoptally.operators.repair import with_repaired_key
from shoptally.schemas import EVENT_KEY


def drop_unwanted_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter("unwanted IS NOT TRUE").drop("unwanted")


def mark_users(users: DataFrame, events: DataFrame) -> DataFrame:
    """Flag the events of the given ``users``, which must be unique by ``user_id``."""
    flagged_users = users.select("user_id", lit(True).alias("unwanted"))
    return join_lookup(events, flagged_users, ["user_id"], "left")


def mark_older(cutoff: Column, events: DataFrame) -> DataFrame:
    return events.withColumn("unwanted", col("event_time") < cutoff)


def mark_rejected_users(users: DataFrame, rejected: DataFrame) -> DataFrame:
    return mark_users(users, _key_rejected_rows(rejected)).select("row.*", "unwanted")


def mark_rejected_older(cutoff: Column, rejected: DataFrame) -> DataFrame:
    return mark_older(cutoff, _key_rejected_rows(rejected)).select("row.*", "unwanted")


def _key_rejected_rows(rejected: DataFrame) -> DataFrame:
    return with_repaired_key(rejected.select(*EVENT_KEY, struct("*").alias("row")))
