"""Compare the operators that split skewed groups with plain Python reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from shoptally.operators.components import connected_components
from shoptally.operators.keyed import rows_missing_from
from shoptally.operators.ordered import value_runs, with_previous, with_running_max
from shoptally.operators.page_rank import DAMPING, page_rank
from shoptally.operators.pairs import co_occurrences
from shoptally.operators.ranking import with_rank, explode_ranks
from shoptally.operators.spans import activity_spans
from shoptally.plans.products import product_browse_rank
from shoptally.schemas import SESSION_KEY
from shoptally.sources.inputs import stored_events
from tests.rows import at, make_event, make_events_df, make_df, sort_rows, values

TIME_SERIES_SCHEMA = {"key": "bigint", "event_time": "timestamp", "value": "bigint"}
EDGE_SCHEMA = {"source": "bigint", "target": "bigint"}


@pytest.fixture
def timed_rows():
    """Return sorted ``(key, event_time, value)`` rows. Key 0 is dense; the rest leave many time buckets empty."""
    rng = random.Random(3)
    return [
        (
            key,
            at("1969-12-31 20:00") + timedelta(seconds=offset),
            rng.choice([1, 1, 1, 2, None]),
        )
        for key, size in enumerate([1500, 12, 3, 1])
        for offset in sorted(rng.sample(range(30_000), size))
    ]


def group_by_key(rows):
    return (list(group) for _, group in itertools.groupby(rows, key=lambda row: row[0]))


def exact_page_rank(nodes, weights):
    """Compute exact PageRank scores by solving the linear system."""
    node_index = {node: index for index, node in enumerate(nodes)}
    n = len(nodes)
    transitions = np.zeros((n, n))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n) - DAMPING * transitions.T, np.full(n, (1 - DAMPING) / n)
    )
    return dict(zip(nodes, scores))


def test_lag_carries_across_time_buckets(spark, timed_rows):
    expected = [
        (*row, previous_value)
        for rows in group_by_key(timed_rows)
        for row, previous_value in zip(rows, [None, *(value for _, _, value in rows)])
    ]
    actual_df = with_previous(
        make_df(spark, TIME_SERIES_SCHEMA, timed_rows), ["key"], "value", "before"
    )
    assert values(actual_df) == expected


def test_running_max_carries_across_time_buckets(spark, timed_rows):
    expected = [
        (
            *row,
            max(
                (event_time for _, event_time, value in rows[: n + 1] if value == 2),
                default=None,
            ),
        )
        for rows in group_by_key(timed_rows)
        for n, row in enumerate(rows)
    ]
    matching_time = when(col("value") == 2, col("event_time"))
    actual_df = with_running_max(
        make_df(spark, TIME_SERIES_SCHEMA, timed_rows), ["key"], matching_time, "latest"
    )
    assert values(actual_df) == expected


def test_value_runs_merge_across_time_buckets(spark, timed_rows):
    rows = [
        (key, event_time.replace(second=0), tiebreak, value)
        for tiebreak, (key, event_time, value) in enumerate(timed_rows)
        if value is not None
    ]
    expected = []
    for key_rows in group_by_key(rows):
        runs = [
            list(run) for _, run in itertools.groupby(key_rows, key=lambda row: row[3])
        ]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end) in enumerate(zip(runs, end_times), 1):
            key, start, _, value = run[0]
            expected.append((key, version, value, start, end, len(run)))
    schema = {
        "key": "bigint",
        "event_time": "timestamp",
        "tiebreak": "int",
        "value": "bigint",
    }
    assert (
        values(value_runs(make_df(spark, schema, rows), "key", "value", "tiebreak"))
        == expected
    )


def test_activity_span_ends_only_when_gap_exceeds_timeout(spark):
    timestamps = ["2019-12-28 23:45", "2019-12-29 00:15", "2019-12-29 00:45:00.000001"]
    spans_df = activity_spans(
        make_events_df(spark, *(make_event(ts, 1) for ts in timestamps)), 1800
    )
    assert values(spans_df, "span_no", "started_at", "event_count") == [
        (1, at(timestamps[0]), 2),
        (2, at(timestamps[2]), 1),
    ]


def test_co_occurrences_include_all_pairs_when_group_is_split_into_blocks(spark):
    baskets = {1: range(40), 2: range(35, 45), 3: [2, 3], 4: [9]}
    basket_items = [
        (basket, item) for basket, items in baskets.items() for item in items
    ]
    pair_counts = Counter(
        pair for items in baskets.values() for pair in itertools.combinations(items, 2)
    )
    df = make_df(spark, {"basket": "int", "item": "bigint"}, basket_items)
    actual_df = co_occurrences(df, ["basket"], "item", block_items=6)
    assert values(actual_df) == sort_rows(
        (*pair, count) for pair, count in pair_counts.items()
    )


def test_ranks_are_consecutive_across_partitions(spark):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    df = no_coalesce_session.range(1000).selectExpr("id < 900 AS is_large", "id")
    expected = [(n < 900, n, (900 if n < 900 else 1000) - n) for n in range(1000)]
    assert values(with_rank(df, ["is_large"], [desc("id")])) == sort_rows(expected)


def test_explode_ranks_covers_full_range_across_blocks(spark):
    df = make_df(spark, {"size": "bigint"}, [(1,), (4,), (9,)])
    expected = [(size, rank) for size in (1, 4, 9) for rank in range(1, size + 1)]
    assert values(explode_ranks(df, col("size"), block=4)) == expected


def test_anti_join_is_null_safe(spark):
    left_df = make_df(spark, EDGE_SCHEMA, [(1, None), (2, None)])
    right_df = make_df(spark, EDGE_SCHEMA, [(1, None)])
    assert values(rows_missing_from(left_df, right_df, EDGE_SCHEMA)) == [(2, None)]


def test_connected_components_resolve_long_chain_with_small_arrow_batches(spark):
    chain_nodes = random.Random(5).sample(range(-150, 150), 300)
    star_edges = [(2**63 - 1, leaf) for leaf in range(1000, 1100)]
    edges = [
        *itertools.pairwise(chain_nodes),
        *star_edges,
        (500, 501),
        (501, 500),
        (700, 700),
    ]
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    actual_df = connected_components(
        make_df(small_batch_session, EDGE_SCHEMA, edges), batches_at_once=1
    )
    components = [chain_nodes, [*range(1000, 1100), 2**63 - 1], [500, 501]]
    assert values(actual_df) == sorted(
        (node, min(component)) for component in components for node in component
    )


def test_page_rank_matches_exact_scores_when_hubs_are_split(spark):
    rng = random.Random(8)
    weights = {pair: rng.randint(1, 5) for pair in itertools.permutations(range(12), 2)}
    weights = {
        (a, b): weight for (a, b), weight in weights.items() if a < 2 or b < 6 > a
    }
    edges = [(*pair, weight) for pair, weight in weights.items()] + [(None, 12, 1)]
    scores_df = page_rank(
        make_df(spark, EDGE_SCHEMA | {"weight": "bigint"}, edges), hub_edges=6
    )
    assert dict(values(scores_df)) == pytest.approx(
        exact_page_rank(range(13), weights), abs=1e-7
    )


def test_browse_rank_uses_consecutive_views_within_session(spark, odd_dir):
    views_df = stored_events(spark, odd_dir).filter("event_type = 'view'")
    session_paths = defaultdict(list)
    for user_id, token, _, product_id in values(
        views_df, *SESSION_KEY, "event_time", "product_id"
    ):
        if token is not None and product_id is not None:
            session_paths[user_id, token].append(product_id)
    transitions = (
        pair for path in session_paths.values() for pair in itertools.pairwise(path)
    )
    transition_counts = Counter((a, b) for a, b in transitions if a != b)
    expected = exact_page_rank(
        sorted(set().union(*session_paths.values())), transition_counts
    )
    assert dict(values(product_browse_rank(spark, odd_dir))) == pytest.approx(
        expected, abs=1e-7
    )


def test_graph_operators_return_no_rows_for_empty_graph(spark):
    edges_df = make_df(spark, EDGE_SCHEMA | {"weight": "bigint"}, [])
    assert page_rank(edges_df).isEmpty() and connected_components(edges_df).isEmpty()
