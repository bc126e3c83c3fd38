"""Paragraph splitting and word n-gram extraction for classification and template matching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
)

from shoptally.llm.text import select_id_and_text

MAX_NGRAM_LENGTH = 3

# A blank line, or a line break after the end of a sentence. Hard-wrapped lines stay together.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
_WORD = r"[\p{L}\p{N}]+"


def split_paragraphs(docs: DataFrame) -> DataFrame:
    """Split documents into ``doc_id, paragraph_no, paragraph`` rows, numbered from 0."""
    paragraphs = posexplode(split("text", _PARAGRAPH_BREAK)).alias(
        "paragraph_no", "paragraph"
    )
    return select_id_and_text(docs).select("doc_id", paragraphs)


def ngrams(rows: DataFrame) -> DataFrame:
    """Replace ``paragraph`` with one row per word n-gram, with length ``n`` and hash ``ngram``."""
    passthrough_cols = [name for name in rows.columns if name != "paragraph"]
    words = regexp_extract_all(lower("paragraph"), lit(_WORD), 0).alias("words")
    # An n-gram that would extend past the end of the paragraph gets a null hash and never matches.
    stack_args = ", ".join(
        f"{n}, if(place + {n} <= size(words), "
        f"xxhash64({', '.join(f'get(words, place + {offset})' for offset in range(n))}), NULL)"
        for n in range(1, MAX_NGRAM_LENGTH + 1)
    )
    return (
        rows.select(*passthrough_cols, words)
        .select("*", explode(sequence(lit(0), size("words"))).alias("place"))
        .selectExpr(
            *passthrough_cols, f"stack({MAX_NGRAM_LENGTH}, {stack_args}) AS (n, ngram)"
        )
    )
