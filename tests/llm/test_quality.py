"""Tests for the quality classifier. The low-quality texts are deliberately corrupted."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptally.llm.quality import FourierFeatures, fit_quality_model
from shoptally.llm.samples import sample_labelled_texts
from shoptally.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import (
    documents,
    make_labels_df,
    edge_case_rows,
    generate_prose,
    words,
)


def make_document_text(doc_id):
    num_words = 30 + doc_id % 170
    low_quality_texts = {
        0: " | ".join(words(doc_id, num_words)),
        1: "!! ".join(words(doc_id, num_words)).upper(),
        2: " ".join(word for word in words(doc_id, 5) for _ in range(num_words // 5)),
    }
    return low_quality_texts.get(doc_id % 10) or generate_prose(doc_id, num_words)


def collect_scores(model, docs_df):
    return [row[0] for row in docs_df.select(model.score(col("text"))).collect()]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 10 > 2)) for n in range(300)] + [
        (5, 1),
        (None, 0),
        (400, None),
        (999, 1),
    ]
    docs_df = documents(spark, [(n, make_document_text(n)) for n in range(500)])
    return fit_quality_model(docs_df, make_labels_df(spark, labels))


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(STATISTICS, compute_text_statistics(b"Go go go 1234!\nGo go go 1234!"))
    )
    assert stats["stutter_share"] == 2 / 8
    assert stats["commonest_word_share"] == stats["repeated_line_share"] == 1 / 2
    assert (stats["digit_share"], stats["symbol_share"]) == (8 / 29, 2 / 29)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(10, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_summed_normal_equations_match_ridge_solution(model):
    features = model.features(
        np.array(
            [
                compute_text_statistics(make_document_text(n).encode())
                for n in range(300)
            ]
        )
    )
    labels = np.arange(300) % 10 > 2
    dual_coef = np.linalg.solve(features @ features.T + 0.05 * np.eye(300), labels)
    assert model.weights == pytest.approx(features.T @ dual_coef, abs=1e-6)
    assert np.all(np.diff(model.probabilities) >= 0)


def test_classifies_held_out_documents(spark, model):
    scores = collect_scores(
        model, documents(spark, [(n, make_document_text(n)) for n in range(300, 500)])
    )
    assert [score >= 0.5 for score in scores] == [n % 10 > 2 for n in range(300, 500)]


def test_scores_edge_case_rows(spark, model):
    scores = collect_scores(model, documents(spark, edge_case_rows()))
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[:3] == [0, 0, 0]
    assert min(scores[-4:]) >= 0.5, "prose is good, also when it is very long"
    assert collect_scores(model, documents(spark, [])) == []


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(3, 1), (4, 1)], 1.0), ([(3, 0)], 0.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, known, score):
    docs_df = documents(spark, [(n, make_document_text(n)) for n in range(6)])
    assert (
        collect_scores(
            fit_quality_model(docs_df, make_labels_df(spark, known)), docs_df
        )
        == [score] * 6
    )


def test_sample_size_is_capped_at_max_labels(spark):
    docs_df = documents(spark, [(n, "a") for n in range(900)])
    labels = [(n, 1) for n in range(900)]
    assert (
        sample_labelled_texts(
            docs_df, make_labels_df(spark, labels), max_labels=50
        ).count()
        == 50
    )
