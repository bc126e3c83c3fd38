"""Per-document text quality features for any language with space-delimited words."""

import math
import operator
import string
from collections import Counter

import numpy as np

# Maps each statistic to its smallest meaningful difference.
STATISTICS = {
    "log_words": 0.5,
    "log_word_length": 0.1,
    "log_line_words": 0.5,
    "short_word_share": 0.05,
    "vocabulary_richness": 0.05,
    "commonest_word_share": 0.05,
    "stutter_share": 0.05,
    "repeated_line_share": 0.05,
    "upper_case_share": 0.02,
    "digit_share": 0.02,
    "sentence_mark_share": 0.02,
    "symbol_share": 0.02,
}

# Higher word counts add no signal and would make long documents outliers to the labelled data.
_WORD_COUNT_CAP = 300

_SHORT_WORD_BYTES = 3
_SENTENCE_MARKS = ".,;:?"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS)

# Indicator matrix: one row for each of the last four statistics, marking the bytes it counts.
_BYTE_KINDS = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            string.ascii_uppercase,
            string.digits,
            _SENTENCE_MARKS,
            _SYMBOLS,
        )
    ],
    dtype=float,
)


def compute_text_statistics(text: bytes) -> list[float]:
    """Compute ``STATISTICS`` over the full UTF-8 text, returning all zeros if it has no words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    char_class_counts = _BYTE_KINDS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        math.log1p(min(len(words), _WORD_COUNT_CAP)),
        math.log(word_lengths.sum() / len(words)),
        math.log(len(words) / len(lines)),
        np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES) / len(words),
        math.log1p(len(word_counts)) / math.log1p(len(words)),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        *(char_class_counts / len(text)),
    ]
