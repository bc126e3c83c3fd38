"""Load byte-level BPE merge ranks and apply them to a single word."""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line holds a base64 token and its rank (token id)."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def merge_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a pre-token as token ids, merging adjacent pairs by lowest rank, then leftmost.

    Segments form a linked list indexed by byte offset, and candidate merges are kept in a heap, so
    even very long words take O(n log n) time.
    """
    get_rank = ranks.get
    if (word_rank := get_rank(word)) is not None:
        return [word_rank]
    size = len(word)
    segment_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if segment_ends[start] != middle or segment_ends[middle] != end:
            continue
        segment_ends[start], segment_ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
        if (
            end < size
            and (rank := get_rank(word[start : segment_ends[end]])) is not None
        ):
            heapq.heappush(merge_heap, (rank, start, end, segment_ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(segment_ends) if end]
