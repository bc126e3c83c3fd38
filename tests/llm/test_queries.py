"""Tests for the predefined queries on the sample corpus."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from shoptally.llm import queries
from shoptally.llm.bpe import SPLIT_PATTERN
from shoptally.llm.bpe_ranks import read_ranks
from tests.compare import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import sorted_tuples


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["exact_copies", "nearest_embeddings"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)


def test_near_duplicate_groups_match_brute_force(spark, folder, texts):
    expected = brute_force.near_duplicates(list(texts.items()), 2)
    assert sorted_tuples(
        queries.near_duplicate_groups(spark, folder).collect()
    ) == sorted_tuples(expected)


def test_bpe_digests_match_tiktoken(spark, folder, texts):
    ranks = read_ranks(queries.tokenizer_file(queries.BYTE_BPE_FILE))
    pattern = SPLIT_PATTERN.removeprefix("(?U)")
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in texts.items():
        ids = reference.encode_ordinary(text)
        ids_csv = ",".join(map(str, ids))
        digests = (
            hashlib.sha256(part.encode()).hexdigest() for part in (ids_csv, text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted_tuples(
        queries.bpe_round_trip(spark, folder).collect()
    ) == sorted_tuples(expected)


def test_token_file_index_matches_reference_tokenizer(spark, folder, texts):
    reference = Tokenizer.from_file(str(queries.tokenizer_file(queries.WORD_BPE_FILE)))
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = np.array(
            reference.encode(text, add_special_tokens=False).ids + [1], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted_tuples(
        queries.token_file_index(spark, folder).collect()
    ) == sorted_tuples(expected)


def held_out_with_labels(spark, data_root, query):
    folder = str(data_root / "sf0.1")
    held_out_df = query(spark, folder).where("held_out")
    return held_out_df.join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    ).toPandas()


def test_quality_recall_on_held_out_set(spark, data_root):
    predictions = held_out_with_labels(spark, data_root, queries.quality_scores)
    assert (predictions.predicted == predictions.quality).groupby(
        predictions.quality
    ).mean().min() > 0.99


def test_toxicity_recall_on_held_out_set(spark, data_root):
    predictions = held_out_with_labels(spark, data_root, queries.toxicity_scores)
    is_correct = predictions.predicted == predictions.toxic
    assert is_correct[predictions.toxic == 0].mean() > 0.99
    assert (
        is_correct[(predictions.toxic == 1) & (predictions.quality == 1)].mean() > 0.99
    )
    # 5% of the documents labelled toxic are low-quality text that contains no insults.
    assert is_correct[predictions.toxic == 1].mean() >= 0.95
