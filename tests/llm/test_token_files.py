"""Tests for the range coder, token blocks and token files, with ``tokenizers`` as the reference."""

import cProfile
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptally.llm.queries import WORD_BPE_FILE, tokenizer_file
from shoptally.llm.range_coder import MAX_ALPHABET, decode_ids, encode_ids
from shoptally.llm.token_blocks import CorruptBlockError, pack_block, unpack_block
from shoptally.llm.token_files import read_token_files, write_token_files
from shoptally.llm.tokenizing import TextTokenizer, WordTokenizer
from tests.llm.corpus import documents, edge_case_rows, generate_prose

TRICKY_CHARACTERS = "aJÉßİΣ's.1 \n\u00a0\u0301\u030c\u0344\u1100\u1161🙂"


def bits_per_id(ids, alphabet_size):
    payload = encode_ids(ids, alphabet_size)
    assert np.array_equal(decode_ids(payload, len(ids), alphabet_size), ids)
    return 8 * len(payload) / max(len(ids), 1)


@pytest.mark.parametrize("count", [0, 1, 513, 200_000])
@pytest.mark.parametrize("alphabet", [1, 2, 50_000, MAX_ALPHABET])
def test_range_coder_round_trip(count, alphabet):
    bits_per_id(np.random.default_rng(count).integers(0, alphabet, count), alphabet)


def test_range_coder_uses_every_context_order():
    rng = np.random.default_rng(0)
    assert bits_per_id(rng.integers(0, 16, 100_000), 50_000) < 4.6
    first_order_ids = np.tile(rng.permutation(1000), 100)
    assert bits_per_id(first_order_ids, 50_000) < 1
    # One id of context is ambiguous here, but two almost always determine the next id.
    second_order_ids = np.tile(rng.integers(0, 100, 1000), 100)
    assert bits_per_id(second_order_ids, 50_000) < 2


def test_encoding_is_backward_compatible():
    ids = np.arange(100_000) ** 2 // 7 % 1009 % 300
    assert zlib.crc32(encode_ids(ids, 50_000)) == 3934449884


def test_rejects_ids_outside_alphabet():
    with pytest.raises(ValueError):
        encode_ids(np.array([5]), 5)


def test_detects_block_corruption_at_any_offset():
    doc_ids = pa.array([7, None])
    ids = pa.array([[3, 1], [1]], pa.list_(pa.int32()))
    block = pack_block(doc_ids, ids, 10)
    assert unpack_block(block) == (doc_ids, ids)
    for offset in range(len(block)):
        # Deliberately corrupt the block by truncating it or flipping a bit.
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                unpack_block(corrupted)


@pytest.fixture(scope="module")
def tokenizers():
    tokenizer_json = tokenizer_file(WORD_BPE_FILE).read_text()
    return WordTokenizer(tokenizer_json, remembered_words=20), TextTokenizer(
        tokenizer_json
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(TRICKY_CHARACTERS), max_size=4))
def test_word_tokenizer_matches_text_tokenizer(tokenizers, texts):
    actual, expected = (
        tokenizer.encode(pa.array(texts, pa.string())) for tokenizer in tokenizers
    )
    assert actual.to_pylist() == expected.to_pylist()


def test_tokenizers_normalize_latin_characters_identically(tokenizers):
    texts = pa.array([f"{c} A{c}{c}b {c}. x{c}'" for c in map(chr, range(0x250))])
    actual, expected = (tokenizer.encode(texts) for tokenizer in tokenizers)
    assert actual.to_pylist() == expected.to_pylist()


def test_cache_hits_avoid_per_word_python_calls():
    word_tokenizer = WordTokenizer(tokenizer_file(WORD_BPE_FILE).read_text())
    words = ["".join(letters) for letters in product("abcdefghijkl", repeat=4)]
    word_tokenizer.encode(pa.array([" ".join(words)]))
    with cProfile.Profile() as profile:
        word_tokenizer.encode(pa.array([" ".join(words), ", ".join(words).title()]))
    assert sum(entry.callcount for entry in profile.getstats()) < len(words) / 5


@pytest.mark.parametrize("remembered_words", [0, 3, 10_000])
def test_similar_words_do_not_collide_in_cache(tokenizers, remembered_words):
    word_tokenizer = WordTokenizer(
        tokenizer_file(WORD_BPE_FILE).read_text(), remembered_words
    )
    pad_lengths = [*range(10), 40, 300]
    for middle in ("", "x", "\0", "é", "x"):
        texts = pa.array(
            [
                "a" * left + middle + "a" * right
                for left in pad_lengths
                for right in pad_lengths
            ]
        )
        assert (
            word_tokenizer.encode(texts).to_pylist()
            == tokenizers[1].encode(texts).to_pylist()
        )


def test_word_tokenizer_rejects_whitespace_preserving_vocabulary():
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(tokenizer_file("byte_bpe_50k.json").read_text())


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_BPE_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_files_round_trip_preserves_order(spark, tmp_path, name, by_word):
    rows = [*((n, generate_prose(n)) for n in range(60, 20, -1)), *edge_case_rows(-3)]
    size_options = {"shard_text_bytes": 100_000, "block_text_bytes": 3000}
    docs_df = documents(spark, rows)
    write_token_files(
        docs_df, str(tmp_path), tokenizer_file(name), 1, by_word, **size_options
    )

    reference = TextTokenizer(tokenizer_file(name).read_text()).tokenizer
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    checksums = (zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids)
    expected = zip((doc_id for doc_id, _ in rows), offsets, ids, checksums)
    assert read_token_files(spark, str(tmp_path)).sort("start").collect() == list(
        expected
    )
    assert len(list(tmp_path.glob("shards/part-*"))) > 1


def test_token_files_round_trip_with_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_file(WORD_BPE_FILE), 1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
