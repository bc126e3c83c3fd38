"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

1. Split texts into pre-tokens ("words") and flatten them, one block of documents at a time. Each
   block is dictionary-encoded, recording which distinct word occurs at each position.
2. Hash-partition the distinct words. Each partition (the word's "owner") encodes its words once for
   the whole corpus. A word is shuffled only once per block, so frequent words don't cause skew.
3. Join the token ids back to their blocks and reassemble them by position.

All words from one block to one partition are shuffled as a single compressed row (a "packet"). One
row per occurrence would shuffle several times the corpus size; packets shuffle a fraction of it.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, concat, lit, nvl2, regexp_extract_all
from pyspark.sql.pandas.types import from_arrow_schema

from shoptally.llm.batches import (
    to_list_array,
    concat_list_groups,
    chunk_by_size,
    list_lengths,
    pack_integers,
    small_batches,
    unpack_integers,
)
from shoptally.llm.bpe_ranks import Ranks, merge_word
from shoptally.llm.text import select_id_and_text
from shoptally.llm.unicode_classes import widen_unicode_classes
from shoptally.session import shuffle_partitions
from shoptally.sources.scratch import materialize

# The split pattern of GPT-2. (?U) makes Java's \s match all Unicode whitespace.
SPLIT_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

BLOCK_WORDS = 4_000_000
MAX_VOCABULARY = 1_000_000

# This byte never occurs in UTF-8.
_SEPARATOR = b"\xff"

_DOCUMENTS_PER_BATCH = 500

# Serializing a row to Python costs far more than looking up its token ids.
_IDS_PER_ROW = 8

# Each block has one layout row, plus one row of words per owner partition.
_BLOCK_ROWS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.binary(),
        "word_at": pa.binary(),
        "owner_of": pa.binary(),
        "owner": pa.int32(),
        "words": pa.binary(),
    }
)
_WORD_IDS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "owner": pa.int32(),
        "lengths": pa.binary(),
        "ids": pa.binary(),
    }
)
_ENCODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
_DECODED_SCHEMA = _ENCODED_SCHEMA.append(pa.field("decoded", pa.binary()))


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``doc_id, ids`` by encoding each ``pattern`` match in the full text with ``ranks``.

    Special tokens are not used. Null or empty text yields no token ids, and invalid UTF-8 is
    treated as U+FFFD. Every row is encoded, including duplicates and rows with a null ``doc_id``.
    """
    spark = docs.sparkSession
    num_partitions = shuffle_partitions(spark)
    broadcast_ranks = spark.sparkContext.broadcast(dict(_validate_ranks(ranks)))
    words = regexp_extract_all("text", lit(widen_unicode_classes(pattern)), 0).alias(
        "words"
    )
    # Block contents depend on the order in which a task reads its rows. Materialize them so that
    # both sides of the join stay consistent if a task is retried.
    with small_batches(spark):
        blocks = materialize(
            select_id_and_text(docs)
            .select("doc_id", words)
            .mapInArrow(
                partial(_split_into_blocks, num_partitions, block_words),
                from_arrow_schema(_BLOCK_ROWS_SCHEMA),
            )
        )
    layouts = blocks.where("owner IS NULL").drop("owner", "words")
    encoded_words = (
        blocks.where("owner IS NOT NULL")
        .select("block", "owner", "words")
        .repartitionById(num_partitions, "owner")
        .mapInArrow(
            partial(_encode_words, broadcast_ranks), from_arrow_schema(_WORD_IDS_SCHEMA)
        )
    )
    cogrouped = layouts.groupBy("block").cogroup(encoded_words.groupBy("block"))
    return cogrouped.applyInArrow(
        _reassemble_documents, from_arrow_schema(_ENCODED_SCHEMA)
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's token ids to bytes, returning ``doc_id, ids, decoded``.

    The ids are exploded into short runs, one per row, and joined with the broadcast token table.
    This keeps a document's rows contiguous and ordered, so reassembling them needs no shuffle.
    Null or empty ``ids`` decode to empty bytes; an out-of-vocabulary id makes ``decoded`` null.
    """
    token_table = broadcast(build_token_table(encoded.sparkSession, ranks))
    offsets = range(_IDS_PER_ROW)
    runs = encoded.selectExpr(
        "doc_id",
        "ids",
        f"explode(sequence(0, greatest(size(ids) - 1, 0), {_IDS_PER_ROW})) AS position",
    ).selectExpr(
        "bigint(doc_id)",
        "position",
        "IF(position = 0, CAST(ids AS array<int>), NULL) AS ids",
        *(f"get(ids, position + {offset}) AS id{offset}" for offset in offsets),
    )
    for offset in offsets:
        runs = runs.join(
            token_table.toDF(f"id{offset}", f"bytes{offset}"), f"id{offset}", "left"
        )
    run_bytes = concat(
        *(nvl2(f"id{offset}", f"bytes{offset}", lit(b"")) for offset in offsets)
    )
    runs = runs.select("doc_id", "position", "ids", run_bytes.alias("bytes"))
    return runs.mapInArrow(_gather_documents, from_arrow_schema(_DECODED_SCHEMA))


def build_token_table(spark: SparkSession, ranks: Ranks) -> DataFrame:
    """Build an ``id, bytes`` lookup table with one row per token."""
    ids = pa.array(_validate_ranks(ranks).values(), pa.int32())
    tokens = pa.array(list(ranks), pa.binary())
    return spark.createDataFrame(pa.table({"id": ids, "bytes": tokens}))


def _validate_ranks(ranks: Ranks) -> Ranks:
    if len(ranks) > MAX_VOCABULARY:
        raise ValueError(
            f"a vocabulary of {len(ranks)} tokens is too large to broadcast"
        )
    return ranks


def _split_into_blocks(
    owners: int, block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = chunk_by_size(
        batches, lambda batch: pc.list_value_length(batch["words"]), block_words
    )
    block_ids = itertools.count(TaskContext.get().partitionId() << 32)
    # Unlike a loop variable, ``map`` drops its reference to a block before the next one is built.
    yield from map(partial(_build_block_rows, owners), block_ids, blocks)


def _build_block_rows(
    owners: int, block: int, parts: list[pa.RecordBatch]
) -> pa.RecordBatch:
    doc_ids, doc_lengths, occurrences = _dictionary_encode_words(parts)
    # Assign small indices to frequent words for better compression.
    counts = np.zeros(len(occurrences.dictionary), np.int64)
    np.add.at(counts, occurrences.indices.to_numpy(), 1)
    frequency_order = np.argsort(-counts, kind="stable")
    words = occurrences.dictionary.take(frequency_order).to_pylist()
    partition_ids = [xxhash.xxh3_64_intdigest(word) % owners for word in words]
    words_by_partition = {}
    for partition_id, word in zip(partition_ids, words):
        words_by_partition.setdefault(partition_id, []).append(word)
    layout = {
        "block": block,
        "doc_ids": doc_ids,
        "doc_lengths": pack_integers(doc_lengths),
        "word_at": pack_integers(
            np.argsort(frequency_order).astype(np.int32)[occurrences.indices]
        ),
        "owner_of": pack_integers(partition_ids),
    }
    packets = [
        {
            "block": block,
            "owner": partition_id,
            "words": zstandard.compress(_SEPARATOR.join(partition_words)),
        }
        for partition_id, partition_words in words_by_partition.items()
    ]
    return pa.RecordBatch.from_pylist([layout, *packets], _BLOCK_ROWS_SCHEMA)


def _dictionary_encode_words(
    parts: list[pa.RecordBatch],
) -> tuple[list, np.ndarray, pa.DictionaryArray]:
    """Return a block's document ids, word counts and dictionary-encoded words. Clears ``parts``."""
    doc_ids = [doc_id for part in parts for doc_id in part["doc_id"].to_pylist()]
    doc_lengths = np.concatenate([list_lengths(part["words"]) for part in parts])
    words = pa.chunked_array(
        [part["words"].flatten().cast(pa.binary()) for part in parts]
    )
    words = words.dictionary_encode()
    parts.clear()
    # Arrow's memory pool would otherwise retain the freed memory, even while the worker is idle.
    pa.default_memory_pool().release_unused()
    return doc_ids, doc_lengths, words.combine_chunks()


def _encode_words(
    ranks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode words as token ids. Each task caches only its own partition's distinct words."""
    cache: dict[bytes, list[int]] = {}
    for batch in batches:
        lengths, ids = [], []
        for packet in batch["words"]:
            words = zstandard.decompress(packet.as_py()).split(_SEPARATOR)
            for word in set(words).difference(cache):
                cache[word] = merge_word(word, ranks.value)
            encoded = [cache[word] for word in words]
            lengths.append(pack_integers([len(tokens) for tokens in encoded]))
            ids.append(pack_integers([token for tokens in encoded for token in tokens]))
        yield pa.record_batch(
            [batch["block"], batch["owner"], lengths, ids], _WORD_IDS_SCHEMA
        )


def _reassemble_documents(layouts: pa.Table, packets: pa.Table) -> pa.Table:
    (layout,) = layouts.to_pylist()
    packets = packets.sort_by("owner")
    ids_by_partition = to_list_array(
        _unpack_integer_arrays(packets["ids"]),
        _unpack_integer_arrays(packets["lengths"]),
    )
    partition_order = np.argsort(unpack_integers(layout["owner_of"]), kind="stable")
    ids_by_word = ids_by_partition.take(np.argsort(partition_order))
    word_indices = to_list_array(
        unpack_integers(layout["word_at"]), unpack_integers(layout["doc_lengths"])
    )
    batches = []
    for start in range(0, len(word_indices), _DOCUMENTS_PER_BATCH):
        doc_slice = slice(start, start + _DOCUMENTS_PER_BATCH)
        ids = concat_list_groups(
            ids_by_word.take(word_indices[doc_slice].flatten()),
            list_lengths(word_indices[doc_slice]),
        )
        batches.append(
            pa.record_batch([layout["doc_ids"][doc_slice], ids], _ENCODED_SCHEMA)
        )
    return pa.Table.from_batches(batches)


def _unpack_integer_arrays(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.int32), *map(unpack_integers, packed.to_pylist())]
    )


def _gather_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from a stream of token runs. A document may span multiple batches."""
    pending = []
    for runs in batches:
        doc_starts = np.flatnonzero(runs["position"].to_numpy() == 0)
        if len(doc_starts):
            yield _merge_document_runs(
                pa.concat_batches([*pending, runs[: doc_starts[-1]]])
            )
            pending, runs = [], runs[doc_starts[-1] :]
        pending.append(runs)
    if pending:
        yield _merge_document_runs(pa.concat_batches(pending))


def _merge_document_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    positions = runs["position"].to_numpy()
    if np.any((positions != 0) & (np.diff(positions, prepend=-1) != _IDS_PER_ROW)):
        raise RuntimeError(
            "the join with the token table didn't keep the tokens in order"
        )
    doc_starts = np.flatnonzero(positions == 0)
    decoded = pc.binary_join(
        to_list_array(runs["bytes"], np.diff(doc_starts, append=len(runs))), b""
    )
    return (
        runs.select(["doc_id", "ids"])
        .take(doc_starts)
        .append_column("decoded", decoded)
    )
