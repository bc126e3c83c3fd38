"""Tests for MinHash near-deduplication against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptally.llm import groups, near_dedup
from shoptally.llm.minhash import Banding, parity_bitmap, shingle_hashes, build_shingles
from shoptally.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import sorted_tuples, documents, edge_case_rows, words

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c", b"ab"]), max_size=30)


def apply_random_edits(original, seed, num_edits):
    rng, edited = random.Random(seed), list(original)
    for replacement in words(10_000 + seed, num_edits):
        edited[rng.randrange(len(edited))] = replacement
    return edited


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_signature_match_rate_estimates_jaccard_similarity(size):
    banding, match_rates = Banding(64, 8), []
    for trial in range(10):
        items = [f"{trial} {item}".encode() for item in range(size)]
        offset = size // 10
        left = shingle_hashes(items[offset:], 1)
        right = shingle_hashes(items[:-offset], 1)
        match_rates.append(np.mean(banding.signature(left) == banding.signature(right)))
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.025)


@settings(deadline=None, database=None)
@given(WORD_LISTS, WORD_LISTS, st.integers(1, 5))
def test_one_hash_per_shingle_and_bitmap_distance_is_lower_bound(left, right, width):
    hashes = [shingle_hashes(tokens, width) for tokens in (left, right)]
    assert len(hashes[0]) == len(
        brute_force.shingle_set(b" ".join(left).decode(), width)
    )
    bitmap_xor = (parity_bitmap(hashes[0]) ^ parity_bitmap(hashes[1])).view(np.uint8)
    symmetric_difference = build_shingles(left, width) ^ build_shingles(right, width)
    assert np.unpackbits(bitmap_xor).sum() <= len(symmetric_difference)


def test_matches_brute_force_near_similarity_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 8)
    monkeypatch.setattr(groups, "ROWS_PER_SALT", 8)
    edit_chain = [words(1, 100)]
    for step in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 5))
    variants = [
        apply_random_edits(words(2, 100), seed, 2 + seed % 5) for seed in range(80)
    ]
    shared_prefix = [
        words(3, 60) + words(100 + seed, 4 + seed % 12) for seed in range(60)
    ]
    at_threshold = [list("abcdef"), list("abcde"), list("uvwxy"), list("uvwx")]
    texts = [
        *edit_chain,
        *variants,
        *shared_prefix,
        *at_threshold,
        *[words(4, 50)] * 90,
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(map(" ".join, texts), -50))
    actual = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=2)
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(brute_force.near_duplicates(rows, 2))


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        *edge_case_rows(20),
        (40, " ONE\n"),
        (41, "É"),
        (42, "é"),
    ]
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert sorted_tuples(actual) == sorted_tuples(brute_force.near_duplicates(rows, 5))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
