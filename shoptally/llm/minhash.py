"""MinHash and bitmap sketches of a text's word shingles.

The MinHash signature uses one permutation hashing (Li, Owen and Zhang, 2012): the range of a single
hash function is split into bins, and each bin keeps its minimum value. Empty bins are filled by
optimal densification (Shrivastava, 2017): each probes the other bins in its own random order and
copies the first non-empty one.
"""

import numpy as np
import xxhash

BITMAP_WORDS = 32


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def build_shingles(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    """Return all ``width``-word shingles. Shorter input yields one shingle, or none if empty."""
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle from ``build_shingles``, in ascending order."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    num_shingles = max(len(words) - width + 1, 1)
    hashes = word_hashes[:num_shingles]
    for start in range(1, min(width, len(words))):
        hashes = (
            _splitmix64_finalize(hashes) + word_hashes[start : start + num_shingles]
        )
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
    difference of their shingle sets (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    num_bits = 64 * BITMAP_WORDS
    return np.packbits(
        np.bincount((hashes % num_bits).astype(int), minlength=num_bits) % 2
    ).view(np.int64)


class Banding:
    """LSH banding: sets with Jaccard similarity s collide in a band with probability s ** rows."""

    def __init__(self, bands: int, rows: int) -> None:
        self.bands, self.bins = bands, bands * rows
        bin_ids = np.arange(self.bins)
        random_values = _splitmix64_finalize(
            np.arange(1, self.bins**2 + 1, dtype=np.uint64)
        ).reshape(self.bins, -1)
        # probes[j, i] is the sort key of bin j in bin i's probe order; modulo self.bins it gives j.
        probe_ranks = (random_values % (2**31 // self.bins - 1) + 1).astype(np.int32)
        probe_ranks[bin_ids, bin_ids] = 0
        self.probes = (probe_ranks * self.bins + bin_ids[:, None]).astype(np.int32)
        self.salts = random_values[0]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return one MinHash value per bin. ``hashes`` must be non-empty and sorted ascending."""
        bin_ids = ((hashes >> 32) * self.bins >> 32).astype(int)
        source_bins = (
            self.probes[np.flatnonzero(np.bincount(bin_ids))].min(axis=0) % self.bins
        )
        return hashes[np.searchsorted(bin_ids, np.arange(self.bins))[source_bins]]

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket id per band, or an empty array if ``hashes`` is empty."""
        if not len(hashes):
            return np.empty(0, np.int64)
        salted = _splitmix64_finalize(self.signature(hashes) ^ self.salts)
        return salted.reshape(self.bands, -1).sum(axis=1).view(np.int64)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
