"""Write and read a corpus as compressed token ids.

A token directory contains ``shards``, files that each cover an ascending range of document ids, and
``index``, which stores each shard's starting token offset and is written last. A shard is a
sequence of blocks in the ``token_blocks`` format. Blocks are stored as Parquet values so that Spark
can commit the files safely on any file system and split them across readers.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from shoptally.llm.batches import (
    to_list_array,
    list_lengths,
    rebatch_by_size,
    small_batches,
)
from shoptally.llm.text import select_id_and_text
from shoptally.llm.token_blocks import pack_block, unpack_block
from shoptally.llm.tokenizing import TextTokenizer, WordTokenizer
from shoptally.operators.joins import broadcast_if_small

SHARD_TEXT_BYTES = 256 * 2**20
BLOCK_TEXT_BYTES = 8 * 2**20

_DOCUMENTS_PER_BATCH = 500

# Blocks are already compressed. Keep row groups small: a reader holds several copies in memory.
_SHARD_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 12 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "ids_before": pa.int64(),
        "n_ids": pa.int64(),
        "block": pa.binary(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "ids": pa.list_(pa.int32()),
        "crc32": pa.int64(),
    }
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    by_word: bool = False,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenize each document, append ``end_id``, and write a new token directory at ``path``.

    ``tokenizer_file`` is a ``tokenizers`` definition. Set ``by_word`` if it is compatible with
    ``WordTokenizer``; each task then tokenizes most of its distinct words only once.

    Null or empty text produces only ``end_id``. Long documents are never split or truncated; the
    block grows to fit. Duplicate rows are preserved, rows with the same id are sorted by text, and
    null ids sort first.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tokenizer_cls = WordTokenizer if by_word else TextTokenizer
    text_bytes = texts.select(zeroifnull(F.sum(octet_length("text")))).first()[0]
    parallelism = min(
        spark.sparkContext.defaultParallelism, text_bytes // block_text_bytes + 1
    )
    num_shards = max(math.ceil(text_bytes / shard_text_bytes), parallelism)
    pack_partition = partial(
        _tokenize_and_pack, tokenizer_cls, definition, end_id, block_text_bytes
    )
    sorted_texts = texts.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    blocks = sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_SHARD_SCHEMA))
    with small_batches(spark):
        blocks.write.options(**_SHARD_WRITE_OPTIONS).parquet(f"{path}/shards")
    # The unpartitioned window is safe because its input has only one row per shard file.
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_totals = (
        _read_shards(spark, path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_totals.withColumn("shard_start", shard_offset).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory, returning ``doc_id, start, ids, crc32`` for each document.

    ``start`` is the document's token offset in the corpus, and ``crc32`` is the checksum of its
    decoded ids as little-endian 32-bit integers. A block that fails checksum validation raises
    ``CorruptBlockError``.
    """
    index = spark.read.parquet(f"{path}/index").select("shard", "shard_start")
    return (
        _read_shards(spark, path)
        .join(broadcast_if_small(index), "shard")
        .selectExpr("shard_start + ids_before AS start", "block")
        .mapInArrow(_unpack_blocks, from_arrow_schema(_DOCUMENTS_SCHEMA))
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _tokenize_and_pack(
    kind: type[TextTokenizer],
    definition: Broadcast,
    end_id: int,
    block_text_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = kind(definition.value)
    alphabet_size = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
    shard_id = TaskContext.get().partitionId()
    token_offset = 0
    for docs in rebatch_by_size(
        batches, lambda batch: pc.binary_length(batch["text"]), block_text_bytes
    ):
        ids = _append_end_token(encoder.encode(docs["text"]), end_id)
        block = pack_block(docs["doc_id"], ids, alphabet_size)
        yield pa.record_batch(
            [[shard_id], [token_offset], [len(ids.values)], [block]], _SHARD_SCHEMA
        )
        token_offset += len(ids.values)
    # The worker process outlives the task and would otherwise retain this memory.
    pa.default_memory_pool().release_unused()


def _append_end_token(tokens: pa.ListArray, end_id: int) -> pa.ListArray:
    lengths = list_lengths(tokens)
    return to_list_array(
        np.insert(tokens.flatten().to_numpy(), np.cumsum(lengths), end_id), lengths + 1
    )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_start, block in zip(batch["start"], batch["block"]):
            doc_ids, ids = unpack_block(block.as_py())
            doc_starts = pc.add(ids.offsets[:-1], block_start)
            values, offsets = (
                ids.values.to_numpy().astype("<i4", copy=False),
                ids.offsets.to_numpy(),
            )
            checksums = [
                zlib.crc32(values[start:end]) for start, end in pairwise(offsets)
            ]
            documents = pa.table(
                [doc_ids, doc_starts, ids, checksums], schema=_DOCUMENTS_SCHEMA
            )
            yield from documents.to_batches(_DOCUMENTS_PER_BATCH)
