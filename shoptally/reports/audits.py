"""Post-write audits: event store key integrity and reconciliation of published counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, zeroifnull

from shoptally.functions.calendar import partition_columns, utc_date
from shoptally.operators.counts import user_counts
from shoptally.operators.ingest import HAS_KEY
from shoptally.schemas import EVENT_KEY, WEEK

_PERIOD = ("grain", "date1", "hour")


def audit_store(stored: DataFrame) -> DataFrame:
    """Count key violations per partition, since files don't enforce the key for other writers.

    ``keyless_rows`` have a null event time or user ID, ``misfiled_rows`` are in the wrong partition
    (so a count for their date would skip them), and ``surplus_rows`` duplicate a key within their
    partition.
    """
    expected = partition_columns(utc_date())
    has_key = expr(HAS_KEY)
    row_count = col("count")
    partition_matches = expected["year"].eqNullSafe(col("year")) & expected[
        "week"
    ].eqNullSafe(col("week"))
    return (
        stored.groupBy(*WEEK, *EVENT_KEY)
        .count()
        .groupBy(*WEEK)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(~has_key, row_count).otherwise(0)).alias("keyless_rows"),
            F.sum(when(has_key & ~partition_matches, row_count).otherwise(0)).alias(
                "misfiled_rows"
            ),
            F.sum(when(has_key, row_count - 1).otherwise(0)).alias("surplus_rows"),
        )
        .withColumn("is_sound", expr("keyless_rows + misfiled_rows + surplus_rows = 0"))
    )


def audit_counts(published_counts: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile published hourly and daily user counts against counts recomputed from events.

    Each period reports its number of ``documents`` and highest ``published_count``. The ``verdict``
    is the first that applies: 'missing' (no run has covered the period), 'stale' (events arrived
    after the run), 'overstated' (events were deleted after the run), 'repeated' (correct, but
    appended more than once) or 'current'.
    """
    verdict = (
        when(col("documents") == 0, "missing")
        .when(col("published_count") < col("user_count"), "stale")
        .when(col("published_count") > col("user_count"), "overstated")
        .when(col("documents") > 1, "repeated")
        .otherwise("current")
    )
    return (
        published_counts.select(*_PERIOD, col("user_count").alias("published"))
        .unionByName(user_counts(events), allowMissingColumns=True)
        .groupBy(*_PERIOD)
        .agg(
            count("published").alias("documents"),
            F.max("published").alias("published_count"),
            zeroifnull(F.max("user_count")).alias("user_count"),
        )
        .withColumn("verdict", verdict)
    )
