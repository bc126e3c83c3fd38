"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptally.llm import bpe
from shoptally.llm.batches import pack_integers, unpack_integers
from shoptally.llm.bpe_ranks import merge_word, read_ranks
from shoptally.llm.queries import BYTE_BPE_FILE, tokenizer_file
from tests.llm.corpus import (
    sorted_tuples,
    documents,
    executed_plan,
    make_df,
    edge_case_rows,
    generate_prose,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    pattern = bpe.SPLIT_PATTERN.removeprefix("(?U)")
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None)
@given(st.text("abein é漢=", min_size=1, max_size=60))
def test_merge_word_matches_tiktoken(ranks, library, word):
    assert merge_word(word.encode(), ranks) == library._encode_single_piece(word)


@pytest.mark.parametrize("block_words", [1, 300, bpe.BLOCK_WORDS])
def test_encode_matches_tiktoken_and_round_trips(spark, ranks, library, block_words):
    rows = [
        *edge_case_rows(),
        (50, "ab" * 5000),
        *((n, generate_prose(n)) for n in range(100, 120)),
    ]
    encoded_df = bpe.encode(documents(spark, rows), ranks, block_words=block_words)
    expected = [
        (n, library.encode_ordinary(text or ""), (text or "").encode())
        for n, text in rows
    ]
    assert sorted_tuples(bpe.decode(encoded_df, ranks).collect()) == sorted_tuples(
        expected
    )


def test_encode_matches_tiktoken_for_unicode_newer_than_jvm(spark, ranks, library):
    # Vithkuqi letter, Han character, Kawi digit (Unicode 14 and 15) and an unassigned code point.
    characters = "\U00010570\U00031350\U00011f50\U000e0fff"
    rows = [
        (n, f"a{ch}'s 1{ch}'ll !{ch}'t {ch * 3000}") for n, ch in enumerate(characters)
    ]
    expected = [(n, library.encode_ordinary(text)) for n, text in rows]
    assert sorted_tuples(
        bpe.encode(documents(spark, rows), ranks).collect()
    ) == sorted_tuples(expected)


def test_decode_handles_edge_case_ids_without_shuffle(spark, ranks):
    rows = [(1, None), (2, []), (3, [ranks[b"a"], 10**7]), (4, [ranks[b"\xc3"]])]
    decoded_df = bpe.decode(
        make_df(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32())), ranks
    )
    actual = {row.doc_id: row.decoded for row in decoded_df.collect()}
    assert actual == {1: b"", 2: b"", 3: None, 4: b"\xc3"}
    assert "hashpartitioning" not in executed_plan(decoded_df)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 300) | st.integers(32_000, 33_000) | st.integers(0, 2**31 - 1)
    )
)
def test_pack_integers_round_trips(values):
    assert unpack_integers(pack_integers(values)).tolist() == values


def test_empty_input_returns_no_rows(spark, ranks):
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []


def test_ranks_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        read_ranks(tmp_path / "ranks")
