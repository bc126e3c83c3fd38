"""Tests for the toxicity grammar and model. The abusive sentences are synthetic test data."""

import math
import random

import pytest

from shoptally.llm.toxicity.grammar import Lexicon, Matcher, compose_grammar
from shoptally.llm.toxicity.model import ToxicityModel, fit_toxicity_model
from shoptally.llm.toxicity.transducers import Transducer
from tests.llm.corpus import (
    documents,
    executed_plan,
    make_labels_df,
    edge_case_rows,
    generate_prose,
)

INVENTED_INSULTS = [
    "yuk",
    "zog",
    *(f"wrax{suffix}" for suffix in "abcdefghijklmnopqrstuvwxyzé"),
]


@pytest.fixture(scope="module")
def matcher():
    return Matcher(Lexicon(frozenset({"zog"}), frozenset({"wrax"})), compose_grammar())


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("An idiot.", [1]),
        ("You’re an IDIOT!", [2]),
        ("You are a total moron", [3]),
        ("you stupid stupid loser", [2, 2, 2]),
        ("You are not an idiot.", [0.2]),
        ("Not now. You idiot", [2]),
        ("It is not late, but stupid", [1]),
        ("They said you are an idiot", [0.4]),
        ('The sign read "idiot", you moron', [0.2, 2]),
        ("I will kill you", [2]),
        ("Je vais te tuer", [4]),
        ("I will never hurt you", [0.2]),
        ("We will kill the process", []),
        ("Skills of the closer oxymoron zogs", []),
        ("zog and wraxling", [1, 1]),
    ],
)
def test_match_weights_depend_on_clause_context(matcher, text, weights):
    assert [weight for _, weight in matcher.attacks(text)] == pytest.approx(weights)


def test_composed_transducer_matches_sequential_application():
    delay = Transducer.of(
        lambda prev, symbol: (symbol, prev, 1 + (prev == symbol)), "a", "ab"
    )
    counter = Transducer.of(
        lambda n, symbol: ((n + (symbol == "b")) % 3, "ab"[n == 2], n + 1), 0, "ab"
    )
    symbols = random.Random(0).choices("ab", k=200)
    intermediate, first_weights = zip(*delay.run(symbols))
    expected = [
        (out, w * weight)
        for w, (out, weight) in zip(first_weights, counter.run(intermediate))
    ]
    assert list(delay.compose(counter).run(symbols)) == expected


def test_learns_lexicon_from_labelled_documents(spark):
    def make_text(doc_id):
        rng = random.Random(doc_id)
        words = generate_prose(doc_id).split(" ")
        for insult in rng.choices(
            INVENTED_INSULTS, [9, 9] + [1] * 27, k=3 * (doc_id % 5 == 0)
        ):
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words) + " wraxling" * (doc_id % 100 == 1) * 3

    duplicates = [(n, make_text(0) + " quixotic") for n in range(1000, 1020)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (n, 1) for n, _ in duplicates
    ]
    docs_df = documents(
        spark, [*((n, make_text(n)) for n in range(500)), *duplicates, (2000, None)]
    )
    model = fit_toxicity_model(
        docs_df, make_labels_df(spark, [*labels, (2000, 0), (None, 1), (301, None)])
    )
    assert model.lexicon == Lexicon(
        *map(frozenset, (["yuk", "zog"], ["wrax"], ["wraxling"]))
    )
    flagged = (
        model.score(docs_df)
        .filter("doc_id BETWEEN 300 AND 499 AND score >= 0.3")
        .collect()
    )
    assert sorted(row.doc_id for row in flagged) == list(range(300, 500, 5))


def make_toxic_text(seed: int, insults: list[str]) -> str:
    return f"{generate_prose(seed)} {' '.join(insults)}."


def fit_model(spark, rows: list[tuple]) -> ToxicityModel:
    """Fit a toxicity model on ``(doc_id, text, label)`` rows."""
    docs_df = documents(spark, [(doc_id, text) for doc_id, text, _ in rows])
    return fit_toxicity_model(
        docs_df, make_labels_df(spark, [(doc_id, label) for doc_id, _, label in rows])
    )


@pytest.fixture(scope="module")
def examples():
    toxic_rows = [(n, make_toxic_text(n, ["yuk", "zog"]), 1) for n in range(40)]
    return [
        *toxic_rows,
        *((n, generate_prose(n), 0) for n in range(40, 199)),
        (199, "", 1),
    ]


@pytest.fixture(scope="module")
def model_without_copies(spark, examples):
    return fit_model(spark, examples)


@pytest.mark.parametrize(
    ("original", "ending"),
    [(0, ""), (0, " Reply {}"), (50, " Reply {}"), (199, " ")],
    ids=["exact toxic", "near toxic", "near clean", "blank"],
)
def test_duplicate_training_rows_do_not_affect_model(
    spark, examples, model_without_copies, original, ending
):
    _, text, label = examples[original]
    duplicates = [(n, text + ending.format(n), label) for n in range(1000, 1100)]
    model = fit_model(spark, examples + duplicates)
    assert model.lexicon == Lexicon(words=frozenset({"yuk", "zog"}))
    assert model == model_without_copies
    unseen_df = documents(
        spark, [(1, make_toxic_text(500, ["zog", "yuk"])), (2, generate_prose(501))]
    )
    assert [
        row.doc_id for row in model.score(unseen_df).filter("score >= 0.3").collect()
    ] == [1]


def test_fit_keeps_near_duplicates_with_different_labels_and_texts_sharing_an_id(spark):
    clean_rows = [(n, generate_prose(n), 0) for n in range(10)]
    model = fit_model(
        spark, [*clean_rows, *((99, make_toxic_text(n, ["zog"]), 1) for n in range(10))]
    )
    assert model.lexicon == Lexicon(words=frozenset({"zog"}))


def test_scores_edge_case_rows_without_truncation_or_shuffle(spark):
    rows = [*edge_case_rows(), (99, generate_prose(1, 60_000) + " I will kill you.")]
    result_df = ToxicityModel().score(documents(spark, rows))
    *clean_rows, threat_row = result_df.collect()
    assert all(
        row.score == pytest.approx(1 / (1 + math.exp(4.4))) for row in clean_rows
    )
    assert len(clean_rows) == len(edge_case_rows())
    assert threat_row.score > 0.3 and threat_row.worst == "i will kill you."
    assert "Exchange" not in executed_plan(result_df)


def test_fit_on_empty_input_returns_default_model(spark):
    model = fit_toxicity_model(documents(spark, []), make_labels_df(spark, []))
    assert model == ToxicityModel()
    assert model.score(documents(spark, [])).collect() == []
