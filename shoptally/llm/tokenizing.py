"""Turning the texts of one task into token ids with a ``tokenizers`` vocabulary."""

from array import array
from collections.abc import Iterable
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoptally.llm.batches import to_list_array, concat_list_groups, list_lengths
from shoptally.llm.word_memory import WordCache

WORD_CACHE_SIZE = 650_000

# Normalising never joins two of these, so a run of them can be prepared letter by letter.
_LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)


class TextTokenizer:
    """Gives each whole text to the library. Names of special tokens are ordinary text."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        return self._from_library(texts)

    def _from_library(self, texts: pa.StringArray) -> pa.ListArray:
        encode = self.tokenizer.encode
        return _to_id_list_array(
            encode(text.as_py(), add_special_tokens=False).ids for text in texts
        )


class WordTokenizer(TextTokenizer):
    """Asks the library about new words only, which gives the same ids many times faster.

    It is for vocabularies that lower-case a text, drop its white space and take runs of letters
    apart from punctuation. "Word," then needs no more work than "word" and ",". Words are cut and
    looked up as arrays, so only those that go to the library become Python objects.
    """

    def __init__(
        self, definition: str, remembered_words: int = WORD_CACHE_SIZE
    ) -> None:
        super().__init__(definition)
        self.words = WordCache(remembered_words)
        self.stems = WordCache(remembered_words)
        self.for_model = {
            ord(letter): self._prepared(letter) for letter in _LATIN_LETTERS
        }
        sample = pa.array([f"Two  WÖRDS,\nand 1 more. {_LATIN_LETTERS}"])
        if self.encode(sample) != self._from_library(sample):
            raise ValueError("this vocabulary can't be applied word by word")

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids = self.words.ids_of(split.flatten(), self._of_new_words)
        return concat_list_groups(ids, list_lengths(split))

    def _prepared(self, letter: str) -> str:
        """A letter as the vocabulary's normalizer and pre-tokenizer hand it to its model."""
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in splitter.pre_tokenize_str(text))
            if splitter
            else text
        )

    def _of_new_words(self, words: pa.StringArray) -> pa.ListArray:
        """Latin letters with only punctuation after them are a stem. Any other word is all rest."""
        stems = pc.ascii_rtrim(words, punctuation)
        tails = pc.utf8_ltrim(words, _LATIN_LETTERS)
        has_stem = pc.equal(pc.ascii_ltrim(tails, punctuation), "")
        stems = pc.ascii_lower(pc.if_else(has_stem, stems, ""))
        rests = pc.if_else(has_stem, tails, words).dictionary_encode()
        of_stems = self.stems.ids_of(stems, self._of_new_stems)
        parts = pa.concat_arrays([of_stems, self._from_library(rests.dictionary)])
        pairs = np.column_stack(
            [np.arange(len(words)), len(words) + rests.indices.to_numpy()]
        )
        return concat_list_groups(parts.take(pairs.ravel()), np.full(len(words), 2))

    def _of_new_stems(self, stems: pa.StringArray) -> pa.ListArray:
        tokenize = self.tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for stem in stems.to_numpy(zero_copy_only=False):
            for token in tokenize(
                stem if stem.isascii() else stem.translate(self.for_model)
            ):
                ids.append(token.id)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
        )


def _to_id_list_array(lists: Iterable[list[int]]) -> pa.ListArray:
    ids, offsets = array("i"), [0]
    for own in lists:
        ids.fromlist(own)
        offsets.append(len(ids))
    return to_list_array(np.frombuffer(ids, np.int32), np.diff(offsets))
