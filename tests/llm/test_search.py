"""Tests comparing pivot-table search with brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from shoptally.llm.search import (
    PivotTable,
    Tile,
    select_farthest_pivots,
    pivot_distances,
    quantize,
)
from tests.llm.corpus import sorted_tuples, make_df


def build_pivot_table(spark, rows):
    return PivotTable.build(
        make_df(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))
    )


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], vectors[n]))
            for n in vectors
        }
        top_ids = sorted(vectors.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1))


def make_clustered_vectors(count, dimensions):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (20, dimensions))
    return centroids[rng.integers(0, 20, count)] + rng.integers(
        -2, 3, (count, dimensions)
    )


def test_top_k_matches_brute_force_across_tiles_with_ties(spark):
    vectors = dict(
        enumerate(
            make_clustered_vectors(400, 3).tolist() + [[900, 900, 900]] * 200, -100
        )
    )
    result_df = build_pivot_table(spark, vectors.items()).top_k(
        col("vec_id") % 7 == 0, 5, 40, 150
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        brute_force_top_k(vectors, [n for n in vectors if n % 7 == 0], 5)
    )


def test_bounds_prune_most_candidates_on_clustered_vectors():
    vectors = make_clustered_vectors(5000, 16)
    distances = pivot_distances(vectors, select_farthest_pivots(vectors, 32))
    tile = Tile(np.arange(5000), vectors, distances)
    for query_id in range(20):
        _, scores = tile.best(query_id, vectors[query_id], distances[query_id], 10)
        assert (
            list(scores)
            == sorted(np.delete(vectors @ vectors[query_id], query_id), reverse=True)[
                :10
            ]
        )
    assert tile.scored < 0.15 * 20 * 5000


@pytest.mark.parametrize("largest", [127, 128, 2**11, 2**20, 2**29])
def test_scores_are_exact_at_any_magnitude(largest):
    vectors = largest - np.random.default_rng(0).integers(0, 4, (200, 4))
    distances = pivot_distances(vectors, select_farthest_pivots(vectors, 8))
    _, scores = Tile(np.arange(200), vectors, distances).best(
        0, vectors[0], distances[0], 30
    )
    assert (
        scores.tolist()
        == sorted((vectors[1:] @ vectors[0]).tolist(), reverse=True)[:30]
    )


def test_top_k_handles_edge_case_vectors(spark):
    valid = {
        0: [1, 2],
        1: [],
        2: [3],
        3: [1, 1, 9],
        4: [2**30 + 1, 0],
        5: [2**30 + 3, -1],
    }
    invalid = [
        (6, None),
        (7, [1, None]),
        (None, [1, 1]),
        (8, [2**40, 0]),
        (0, [1, 2]),
        (2, [4]),
    ]
    result_df = build_pivot_table(spark, [*valid.items(), *invalid]).top_k(
        lit(True), 20
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        brute_force_top_k(valid, valid, 20)
    )


def test_empty_and_single_vector_tables_return_no_matches(spark):
    for rows in ([], [(0, [1])]):
        assert build_pivot_table(spark, rows).top_k(lit(True), 3).collect() == []


def test_quantize_rounds_down_and_nulls_invalid_values(spark):
    row = ([0.5, -0.01, 0.01, None, math.nan, -math.inf, 1e30],)
    embeddings_df = make_df(spark, [row], embedding=pa.list_(pa.float32()))
    (vector,) = embeddings_df.select(quantize(col("embedding"), 64)).first()
    assert vector == [32, -1, 0, None, None, None, None]
