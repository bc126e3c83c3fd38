"""A quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the model is
linear in a fixed number of features. The normal equations are summed per partition, and only the
total is collected. Isotonic regression then calibrates ridge scores into probabilities. It is
fitted on leave-one-out scores, which have a closed form for ridge, so no holdout set is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
)

from shoptally.llm.batches import to_list_array
from shoptally.llm.samples import MAX_LABELS, sample_labelled_texts
from shoptally.llm.text import null_to_empty
from shoptally.llm.text_statistics import STATISTICS, compute_text_statistics
from shoptally.sources.scratch import temporary_table

FOURIER_FEATURES = 512

# Kernel bandwidth, in standard deviations of each statistic.
BANDWIDTH = 4.0

RIDGE = 0.05

_CHUNK_ROWS = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample frequencies. ``bandwidths`` is the kernel's standard deviation per statistic."""
        normal = np.random.default_rng(seed).standard_normal(
            (len(bandwidths), n_features // 2)
        )
        return cls(normal / bandwidths[:, None])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1]


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words.

        The regression has no intercept, so out-of-distribution texts score low.
        """

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            statistics = _compute_statistics(texts)
            scores = np.hstack(
                [
                    self.features(chunk) @ self.weights
                    for chunk in _split_into_chunks(statistics)
                ]
            )
            probability = np.interp(scores, self.ridge_scores, self.probabilities).clip(
                0, 1
            )
            return pa.array(probability * statistics.any(axis=1))

        return quality(null_to_empty(text).cast("binary"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    fourier_features: int = FOURIER_FEATURES,
    bandwidth: float = BANDWIDTH,
    ridge: float = RIDGE,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on a sample of at most ``max_labels`` labels, where 1 is good and 0 is bad.

    See ``sample_labelled_texts`` for which labels are valid. Texts without words are excluded from
    training. With only one class, every text with words scores that label; with no labels, 0.5.
    """
    labelled = sample_labelled_texts(docs, labels, max_labels)
    examples = labelled.select(
        null_to_empty(col("text")).cast("binary").alias("text"), "label"
    )
    schema = ", ".join(f"{name} double" for name in (*STATISTICS, "label"))
    with temporary_table(
        examples.mapInArrow(_extract_labelled_statistics, schema).filter(
            "log_words > 0"
        )
    ) as train_df:
        # Floor the stddev so a statistic that is constant in training can't make outliers of
        # all other texts.
        stddevs = (
            greatest(stddev_pop(name), lit(STATISTICS[name])) for name in STATISTICS
        )
        bandwidths = bandwidth * np.array(train_df.select(*stddevs).first())
        features = FourierFeatures.draw(bandwidths, fourier_features, seed)
        gram, moments = _compute_normal_equations(train_df, features)
        inverse = np.linalg.pinv(gram + ridge * np.eye(len(features)), hermitian=True)
        weights = inverse @ moments
        loo_scorer = partial(_score_leave_one_out, features, inverse, weights)
        calibration = _fit_isotonic_regression(
            train_df.mapInArrow(loo_scorer, "score double, label double")
        )
    return QualityModel(features, weights, *calibration)


def _compute_normal_equations(
    df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y. Each task emits its partial sums as one record per matrix row."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(features), len(features) + 1))
        for feature_matrix, labels in _apply_feature_map(features, batches):
            sums += feature_matrix.T @ np.column_stack([feature_matrix, labels])
        if sums.any():
            values = to_list_array(sums.ravel(), np.full(len(sums), sums.shape[1]))
            yield pa.record_batch({"row": np.arange(len(sums)), "sums": values})

    def merge_sums(partials: pa.Table) -> pa.Table:
        values = (
            partials["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(partials), -1)
        )
        return pa.table({"row": partials["row"][:1], "sums": [values.sum(axis=0)]})

    schema = "row bigint, sums array<double>"
    totals = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_sums, schema)
    )
    augmented_matrix = np.zeros((len(features), len(features) + 1))
    for row, sums in totals.collect():
        augmented_matrix[row] = sums
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _fit_isotonic_regression(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve from ``score`` to ``label``, using at most 3,001 bins."""
    score_bin = F.round(greatest(lit(-1.0), least("score", lit(2.0))), 3).alias(
        "features"
    )
    bins = scored.groupBy(score_bin).agg(
        avg("label").alias("label"), count("*").alias("rows")
    )
    model = IsotonicRegression(weightCol="rows").fit(bins.coalesce(1))
    if not len(model.boundaries):
        return np.array([0.0]), np.array([0.5])
    return model.boundaries.toArray(), model.predictions.toArray()


def _compute_statistics(texts: pa.BinaryArray) -> np.ndarray:
    return np.array([compute_text_statistics(text.as_py()) for text in texts]).reshape(
        -1, len(STATISTICS)
    )


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _CHUNK_ROWS + 1)


def _extract_labelled_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [
            *_compute_statistics(batch["text"]).T,
            batch["label"].cast(pa.float64()),
        ]
        yield pa.record_batch(columns, [*STATISTICS, "label"])


def _apply_feature_map(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in _split_into_chunks(np.column_stack(batch.columns)):
            yield features(chunk[:, :-1]), chunk[:, -1]


def _score_leave_one_out(
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the score that each row would get from a model fitted without it."""
    for feature_matrix, labels in _apply_feature_map(features, batches):
        leverage = (feature_matrix @ inverse * feature_matrix).sum(axis=1)
        scores = (feature_matrix @ weights - leverage * labels) / (1 - leverage)
        yield pa.record_batch({"score": scores, "label": labels})
