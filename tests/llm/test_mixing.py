"""Tests for source mixing with capped water-filling."""

from collections import Counter
from dataclasses import replace
from itertools import cycle

import pytest

from shoptally.llm.mixing import (
    MixConfig,
    apply_mix,
    plan_mix,
    water_fill,
    weights_by_name,
)
from shoptally.llm.queries import TRAINING_MIX
from tests.llm.brute_force import WORD, mix_targets
from tests.llm.corpus import sorted_tuples, documents, edge_case_rows, generate_prose

SOURCES = ["Zeta", "big", "blank", "small", "é", "\uffff", "🙂", None]
ROWS = [
    *((n, generate_prose(n, 5 + n % 90), "big") for n in range(100, 500)),
    *(
        (n, generate_prose(n, 5 + n % 50), name)
        for n, name in zip(range(500, 740), cycle(SOURCES[3:]))
    ),
    *((doc_id, text, "Zeta") for doc_id, text in edge_case_rows()),
    (800, None, "blank"),
]


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (0.1, [9.0, 4.5, 1.5, 0.0]),
        (1.0, [20.0, 60.0, 70.0, 0.0]),
        (5.0, [20.0, 60.0, 200.0, 0.0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, budget, targets):
    sources_df = spark.sql(
        "VALUES (10, 6), (30, 3), (100, 1), (10, 0) AS t(source_size, weight)"
    )
    allocations = water_fill(sources_df, budget, 2).collect()
    assert [row.target for row in allocations] == pytest.approx(targets)


def test_mix_approximates_source_targets_with_whole_documents(spark):
    docs_df = documents(spark, ROWS)
    plan = plan_mix(docs_df, TRAINING_MIX).collect()
    doc_sizes = [
        (doc_id, len(WORD.findall(text or "")), source) for doc_id, text, source in ROWS
    ]
    assert sorted_tuples(
        (row.doc_id, row.size, row.source) for row in plan
    ) == sorted_tuples(doc_sizes)
    source_sizes = {
        name: sum(size for _, size, source in doc_sizes if source == name)
        for name in SOURCES
    }
    for name, target in mix_targets(
        source_sizes, dict(zip(SOURCES, cycle((5, 2, 1)))), 1.5, 2
    ).items():
        source_rows = [row for row in plan if row.source == name]
        assert {row.source_size for row in source_rows} == {source_sizes[name]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in plan
    )

    mixed_df = apply_mix(docs_df.repartition(5), TRAINING_MIX)
    assert mixed_df.columns == docs_df.columns
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == planned_copies
    )


def test_seed_determines_documents_sampled_for_partial_epoch(spark):
    docs_df = documents(spark, ROWS)
    config = MixConfig(weights_by_name({"big": 3, None: 0.1}), budget=0.1)
    plans = [
        plan_mix(docs_df, replace(config, seed=n)).filter("copies > 0").collect()
        for n in (1, 2)
    ]
    assert {row.doc_id for row in plans[0]} != {row.doc_id for row in plans[1]}
    assert {row.source for row in plans[0]} == {"big", None}
    big_source_rows = [row for row in plans[0] if row.source == "big"]
    assert sum(row.taken for row in big_source_rows) == pytest.approx(
        big_source_rows[0].target, abs=3
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), TRAINING_MIX).collect() == []
