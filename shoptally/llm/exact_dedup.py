"""Exact deduplication of documents by text, ignoring ASCII case."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2

from shoptally.llm.groups import select_one_row_per_key
from shoptally.llm.hash_index import HashIndex
from shoptally.llm.text import ascii_lower, null_to_empty
from shoptally.sources.scratch import materialize, temporary_folder


def find_exact_duplicates(docs: DataFrame, index: HashIndex | None = None) -> DataFrame:
    """Group exact duplicates and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for each row. If ``index`` is given,
    the documents are inserted into it and the result covers the entire index. Null text is treated
    as empty, and texts are compared in full regardless of length. Repeated rows are each returned
    and counted; rows with a null ``doc_id`` are excluded.
    """
    if index is None:
        with temporary_folder(docs.sparkSession, "hash-index") as folder:
            return materialize(
                find_exact_duplicates(docs, HashIndex(docs.sparkSession, folder))
            )
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    index.insert(
        docs_with_id.select(col("doc_id").cast("long"), _normalise_text().alias("text"))
    )
    return index.groups().selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the full row with the largest ``doc_id`` in each ``find_exact_duplicates`` group."""
    keys_to_keep = (
        find_exact_duplicates(docs).filter("kept").select("doc_id", "text_sha256")
    )
    return select_one_row_per_key(
        docs, [col("doc_id"), sha2(_normalise_text(), 256)], keys_to_keep
    )


def _normalise_text() -> Column:
    return ascii_lower(null_to_empty(col("text")))
