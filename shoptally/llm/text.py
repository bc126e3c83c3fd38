"""Column expressions for document text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), null_to_empty(col("text")).alias("text")
    )


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using ``lower`` as a fast path for pure ASCII text."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD)).cast("long")
