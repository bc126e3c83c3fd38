"""Tests for the corpus pipeline stages. The low-quality texts are deliberately corrupted."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from shoptally.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_labels_df,
    edge_case_rows,
    generate_prose,
    words,
)

GOOD_ROWS = [
    (n, generate_prose(n, 100 + n), f"source {n % 3}") for n in range(100, 190)
]
LOW_QUALITY_ROWS = [(n, " | ".join(words(n, n)), "source 0") for n in range(200, 230)]
EXACT_DUPLICATE = (300, GOOD_ROWS[0][1].lower(), None)
NEAR_DUPLICATE = (301, GOOD_ROWS[1][1] + " The end.", "source 1")
ROWS = [
    *GOOD_ROWS,
    *LOW_QUALITY_ROWS,
    EXACT_DUPLICATE,
    NEAR_DUPLICATE,
    *edge_case_rows(),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    labels_df = make_labels_df(
        spark, [(row[0], int(row in GOOD_ROWS)) for row in GOOD_ROWS + LOW_QUALITY_ROWS]
    )
    labels_df.selectExpr("doc_id", "label AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, data_dir):
    docs_df, id_counts = documents(spark, ROWS), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    null_text_id = 0
    empty_id = 1
    blank_id = 2
    long_id = 8
    duplicate_id = 9
    assert id_counts["quality"].keys() >= {
        *range(100, 190),
        300,
        301,
        long_id,
        duplicate_id,
        None,
    }
    assert (
        id_counts["quality"]
        .keys()
        .isdisjoint([*range(200, 230), null_text_id, empty_id, blank_id])
    )
    assert id_counts["quality"] - id_counts["exact_dedup"] == {
        100: 1,
        duplicate_id: 1,
        None: 1,
    }
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == {301: 1}
    assert (
        id_counts["mixing"].keys() <= id_counts["near_dedup"].keys()
        and max(id_counts["mixing"].values()) == 2
    )
    assert id_counts["bpe"] == id_counts["mixing"]
    text_by_id = {row[0]: row[1] for row in ROWS}
    for row in docs_df.collect():
        assert (
            row.decoded_sha256
            == hashlib.sha256(text_by_id[row.doc_id].encode()).hexdigest()
        )
        assert row.n_tokens == len(row.ids)


def test_empty_input_returns_no_rows(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
