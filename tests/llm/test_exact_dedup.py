"""Tests for exact deduplication and its hash index."""

import hashlib

import pytest

from shoptally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from shoptally.llm.hash_index import HashIndex, grow_directory
from tests.llm.corpus import (
    sorted_tuples,
    documents,
    executed_plan,
    edge_case_rows,
    generate_prose,
)


def expected_dedup_rows(rows):
    normalised = [
        (n, (text or "").encode().lower()) for n, text in rows if n is not None
    ]
    for doc_id, text in normalised:
        group_ids = [
            other_id for other_id, other_text in normalised if other_text == text
        ]
        yield doc_id, max(group_ids), len(group_ids), doc_id == max(
            group_ids
        ), hashlib.sha256(text).hexdigest()


def test_directory_doubles_only_when_deepest_bucket_splits():
    assert grow_directory(set()) == [1]
    assert grow_directory({1, 3}) == [2, 2, 6, 7]
    assert grow_directory({1, 2, 3}) == [4, 5, 6, 7]
    assert grow_directory({1, 3, 6}) == [2, 2, 2, 2, 12, 13, 7, 7]


@pytest.mark.parametrize("key_bits", [2, 63])
def test_compares_bytes_to_resolve_hash_collisions(spark, tmp_path, key_bits):
    skewed_rows = [(n, "Hot text" if n % 2 else "hOT TEXT") for n in range(1000, 1900)]
    rows = [
        *edge_case_rows(),
        *skewed_rows,
        (30, "É"),
        (31, "é"),
        *((n, generate_prose(n % 40)) for n in range(40, 100)),
    ]
    index = HashIndex(spark, str(tmp_path), bucket_bytes=20_000, key_bits=key_bits)
    result_df = find_exact_duplicates(documents(spark, rows), index)
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        expected_dedup_rows(rows)
    )
    assert len(index.buckets()) > 2
    assert not any(
        keyword in executed_plan(result_df) for keyword in ("Python", "Arrow", "RDD")
    )
    pages_df = spark.read.parquet(*map(str, tmp_path.glob("*/bucket=*"))).filter(
        "text = 'hot text'"
    )
    assert pages_df.count() > 1


def test_incremental_insert_rewrites_only_affected_buckets(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=4000)
    batch1 = [(n, generate_prose(n % 20)) for n in range(30)]
    batch2 = [(30, generate_prose(3))]
    batch3 = [(-n, generate_prose(n % 90 if n < 200 else 5)) for n in range(1, 800)]
    find_exact_duplicates(documents(spark, batch1), index)
    find_exact_duplicates(documents(spark, batch2), index)
    buckets_before = index.buckets()
    assert sorted(buckets_before.values()) == [1] * (len(buckets_before) - 1) + [2]

    (tmp_path / "generation-3" / "directory").mkdir(parents=True)
    assert index.buckets() == buckets_before, "a stopped insert changes nothing"
    result_df = find_exact_duplicates(documents(spark, batch3), index)
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        expected_dedup_rows(batch1 + batch2 + batch3)
    )
    assert len(index.buckets()) > len(buckets_before)


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "A"), (2, "A"), (2, "b"), (3, "B"), (4, None), (5, "")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_tuples(deduped_df.select("doc_id", "text").collect()) == [
        (2, "A"),
        (3, "B"),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
