"""Align the Unicode letter and number classes in JVM regular expressions with tiktoken's.

A JVM supports only the Unicode version it was released with and treats newer characters as
unassigned, so a split pattern would treat words in newer scripts as symbols.
"""

import sys
from functools import cache
from itertools import chain, groupby

import tiktoken

_CLASSES = (r"\p{L}", r"\p{N}")
_SURROGATES = range(0xD800, 0xE000)


def widen_unicode_classes(pattern: str) -> str:
    """Extend the letter and number classes in ``pattern`` to cover everything tiktoken matches.

    The long range lists are only checked for characters that the JVM treats as unassigned.
    """
    for name in _CLASSES:
        pattern = pattern.replace(
            name, rf"[{name}[\p{{Cn}}&&[{_build_class_ranges(name)}]]]"
        )
    return pattern


@cache
def _build_class_ranges(name: str) -> str:
    """Return the members of a character class as regex ranges, such as ``A-Za-z``.

    Relies on tiktoken dropping characters that don't match the pattern during encoding.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        name, pat_str=name, mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = chain(
        range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
    )
    members = encoding.decode(encoding.encode_ordinary("".join(map(chr, code_points))))
    consecutive_groups = groupby(
        enumerate(members), lambda item: ord(item[1]) - item[0]
    )
    runs = ([character for _, character in run] for _, run in consecutive_groups)
    return "".join(f"{run[0]}-{run[-1]}" for run in runs)
