"""Bounded, deterministic sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    xxhash64,
)

MAX_LABELS = 500_000


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest ``key`` hashes.

    Rows are prefiltered to about twice the limit, so the final sort stays small for any input size.
    """
    unit_hash = shiftrightunsigned(xxhash64(lit("sample"), key), 11) / 2.0**53
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.filter(unit_hash < fraction).orderBy(unit_hash, *df.columns).limit(limit)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Sample up to ``max_labels`` labels and return ``doc_id, text, label`` for their documents.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Other values and nulls are ignored, and a
    document with several labels gets the highest. The limit keeps the labels small enough to
    broadcast, which avoids shuffling the texts.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sample = bounded_sample(deduped_labels, "doc_id", max_labels)
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")


def in_fold(doc_id: Column, fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the id's decimal string, modulo ``n_folds``, equals ``fold``."""
    return crc32(doc_id.cast("string").cast("binary")) % n_folds == fold
