"""Arrow helpers for Python workers."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches Spark sends to Python to a few megabytes.

    The JVM and Python both hold several off-heap copies of a batch, which wastes memory in tasks
    that process one text at a time or use ``rebatch_by_size``. The setting does not affect results
    and is restored on exit.
    """
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_CONF)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_limit)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], pa.Array],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Concatenate each chunk from ``chunk_by_size`` into a single batch."""
    return map(_drain_to_batch, chunk_by_size(batches, size_fn, limit))


def chunk_by_size(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], pa.Array],
    limit: int,
) -> Iterator[list[pa.RecordBatch]]:
    """Split rows into ordered, zero-copy chunks, ending each once its size reaches ``limit``.

    Each row counts as its size plus one, so empty rows also count toward the limit.
    """
    pending, remaining = [], limit
    for batch in batches:
        cumulative_sizes = np.cumsum(size_fn(batch).to_numpy() + 1, dtype=np.int64)
        start, used = 0, 0
        while (
            stop := int(np.searchsorted(cumulative_sizes, used + remaining)) + 1
        ) <= len(batch):
            pending.append(batch[start:stop])
            yield pending
            pending = []
            start = stop
            used = cumulative_sizes[stop - 1]
            remaining = limit
        if start < len(batch):
            pending.append(batch[start:])
            remaining -= cumulative_sizes[-1] - used
    if pending:
        yield pending


def _drain_to_batch(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    batch = pa.concat_batches(parts) if len(parts) > 1 else parts[0]
    parts.clear()
    return batch


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(_offsets(lengths), pa.int32()), values)


def concat_list_groups(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate each consecutive group of ``group_sizes[i]`` lists into one list."""
    offsets = lists.offsets.take(_offsets(group_sizes))
    return pa.ListArray.from_arrays(offsets, lists.values)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack_integers(values: Iterable[int]) -> bytes:
    """Compress integers in [0, 2 ** 31) with a variable-length encoding suited to small values.

    Every value has a prefix byte. Values of 128 or more add a low byte, and large values add their
    remaining bits. Each byte stream has its own distribution, so each is compressed separately.
    """
    values = np.asarray(values, np.int32)
    high_bytes = (np.minimum(values, 127 << 8) >> 8).astype(np.uint8)
    prefixes = np.where(values < 128, values.astype(np.uint8), 128 + high_bytes)
    multibyte_values = values[prefixes >= 128]
    large_values = values[prefixes == 255]
    parts = (
        prefixes,
        multibyte_values,
        large_values >> 8,
        large_values >> 16,
        large_values >> 24,
    )
    frames = (zstandard.compress(part.astype(np.uint8).tobytes(), 1) for part in parts)
    return len(values).to_bytes(8, "little") + b"".join(frames)


def unpack_integers(packed: bytes) -> np.ndarray:
    reader = zstandard.ZstdDecompressor().stream_reader(
        packed[8:], read_across_frames=True
    )
    decompressed = np.frombuffer(reader.readall(), np.uint8).astype(np.int32)
    values, tail = np.split(decompressed, [int.from_bytes(packed[:8], "little")])
    multibyte_idx = np.flatnonzero(values >= 128)
    large_idx = np.flatnonzero(values == 255)
    low_bytes, (byte1, byte2, byte3) = tail[: len(multibyte_idx)], tail[
        len(multibyte_idx) :
    ].reshape(3, -1)
    values[large_idx] = 128 + (byte1 | byte2 << 8 | byte3 << 16)
    values[multibyte_idx] = (values[multibyte_idx] - 128) << 8 | low_bytes
    return values
