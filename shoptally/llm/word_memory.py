"""Per-task cache mapping words to token ids, with vectorised lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptally.llm.batches import list_lengths

# Longer words rarely repeat, and excluding them bounds memory usage.
_MAX_WORD_BYTES = 64
_KEY_BYTES = 15
_SLOTS_PER_WORD = 4
_CHUNK_WORDS = 2**14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A word's cache key, followed by the offset and count of its token ids.
_ENTRY_DTYPE = np.dtype(
    [("head", "u8"), ("tail", "u8"), ("start", "i8"), ("count", "i8")]
)


class WordCache:
    """A direct-mapped cache of token ids for up to ``capacity`` words.

    Entries are never evicted, since frequent words tend to appear early. Each word hashes to one
    slot and is compared exactly, so a collision only causes a cache miss. The empty string has no
    token ids and is the sentinel for free slots.
    """

    def __init__(self, capacity: int) -> None:
        self.slot_bits = (_SLOTS_PER_WORD * capacity).bit_length()
        self.places = np.zeros(2**self.slot_bits, np.int32)
        self.entries = np.zeros(capacity + 1, _ENTRY_DTYPE)
        self.words = pa.array([""])
        self.ids = np.empty(0, np.int32)

    def ids_of(
        self, words: pa.StringArray, encode: Callable[[pa.StringArray], pa.ListArray]
    ) -> pa.ListArray:
        """Return each word's token ids, calling ``encode`` on the deduplicated cache misses."""
        starts, counts = np.empty((2, len(words)), np.int32)
        is_miss = np.empty(len(words), bool)
        ids = self.ids
        for chunk in _chunk_slices(len(words)):
            starts[chunk], counts[chunk], is_miss[chunk] = self._find(words[chunk])
        if len(miss_indices := np.flatnonzero(is_miss)):
            misses = words.take(miss_indices).dictionary_encode()
            new_ids = encode(misses.dictionary)
            dict_indices = misses.indices.to_numpy()
            lengths = list_lengths(new_ids)
            starts[miss_indices] = (len(ids) + np.cumsum(lengths) - lengths)[
                dict_indices
            ]
            counts[miss_indices] = lengths[dict_indices]
            ids = np.concatenate([ids, new_ids.flatten().to_numpy()])
            self._remember(misses.dictionary, new_ids)
        return _stretches(ids, starts, counts)

    def _find(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token id offset and count for each word's slot, plus a cache miss mask."""
        head, tail, lengths = _build_cache_keys(words)
        entry_indices = self.places.take(self._slots(head, tail))
        entries = self.entries.take(entry_indices)
        is_miss = (entries["head"] != head) | (entries["tail"] != tail)
        if len(ambiguous := np.flatnonzero((lengths > _KEY_BYTES) & ~is_miss)):
            mismatch = pc.not_equal(
                words.take(ambiguous), self.words.take(entry_indices[ambiguous])
            )
            is_miss[ambiguous] = mismatch.to_numpy(zero_copy_only=False)
        return entries["start"], entries["count"], is_miss

    def _remember(self, words: pa.StringArray, ids: pa.ListArray) -> None:
        if not (num_free := len(self.entries) - len(self.words)):
            return
        head, tail, lengths = _build_cache_keys(words)
        slots = self._slots(head, tail)
        admitted = np.flatnonzero(
            (lengths <= _MAX_WORD_BYTES) & (self.places.take(slots) == 0)
        )[:num_free]
        entry_indices = len(self.words) + np.arange(len(admitted))
        counts = list_lengths(ids)[admitted]
        starts = len(self.ids) + np.cumsum(counts) - counts
        # Assign in reverse order so the first word wins when several hash to the same slot.
        self.places[slots[admitted[::-1]]] = entry_indices[::-1]
        self.entries[entry_indices] = np.rec.fromarrays(
            [head[admitted], tail[admitted], starts, counts], _ENTRY_DTYPE
        )
        self.words = pa.concat_arrays([self.words, words.take(admitted)])
        self.ids = np.concatenate([self.ids, ids.take(admitted).flatten().to_numpy()])

    def _slots(self, head: np.ndarray, tail: np.ndarray) -> np.ndarray:
        hashes = head * _HASH_MULTIPLIER + tail
        return ((hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 64 - self.slot_bits).view(
            np.int64
        )


def _build_cache_keys(
    words: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's head (first 8 bytes), tail (last 7 bytes plus length) and byte length.

    The head and tail together uniquely identify any word of up to ``_KEY_BYTES`` bytes.
    """
    _, offset_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(words) + 1, 4 * words.offset
    ).astype(np.int64)
    padded = bytes(8) + data_buffer[offsets[0] : offsets[-1]].to_pybytes() + bytes(8)
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1).copy()
    offsets -= offsets[0]
    lengths = np.diff(offsets).view(np.uint64)
    # For short words, shift out the neighbouring bytes included in the 8-byte window.
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    head = byte_windows[8:].take(offsets[:-1]) << excess_bits
    tail = byte_windows.take(offsets[1:]) >> excess_bits + 8 << 8 | np.minimum(
        lengths, 255
    )
    return head, tail, lengths


def _stretches(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    """Gather ``values[start : start + count]`` for each start and count into a list array."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    result = np.empty(offsets[-1], values.dtype)
    for chunk in _chunk_slices(len(counts)):
        start = offsets[chunk.start]
        end = offsets[chunk.stop]
        indices = np.repeat(starts[chunk] - offsets[chunk], counts[chunk]) + np.arange(
            start, end
        )
        values.take(indices, out=result[start:end], mode="wrap")
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), result)


def _chunk_slices(count: int) -> list[slice]:
    """Return slices small enough for their intermediate arrays to fit in the CPU cache."""
    return [
        slice(start, min(start + _CHUNK_WORDS, count))
        for start in range(0, count, _CHUNK_WORDS)
    ]
