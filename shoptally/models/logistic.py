"""Training and evaluation of logistic regression on SQL feature expressions."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from shoptally.models.evaluation import ConvergenceError
from shoptally.session import cached

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000


def fit_probability_model(
    training_data: DataFrame, features: Sequence[str], label: Column
) -> tuple[Column, bool]:
    """Fit a logistic regression that predicts ``label`` from SQL feature expressions.

    Returns a probability column and whether a model was fitted. Regularisation guarantees a unique,
    finite optimum even with few examples. If either class is missing, training is skipped and the
    column is the smoothed base rate.
    """
    feature_cols = [expr(f"coalesce(double({feature}), 0)") for feature in features]
    dataset = training_data.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        label.cast("double").alias("label"),
    )
    with cached(dataset):
        num_examples, num_positive = dataset.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if num_positive in (0, num_examples):
            log.warning(
                "%d examples with only one outcome; predicting the base rate",
                num_examples,
            )
            return lit((num_positive + 1) / (num_examples + 2)), False
        model = LogisticRegression(regParam=1e-3, tol=1e-5, maxIter=MAX_ITERATIONS).fit(
            dataset
        )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the logistic regression took {MAX_ITERATIONS} iterations"
        )
    terms = (
        column * float(weight)
        for column, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept)))), True


def evaluate_probabilities(
    predictions: DataFrame, label: str
) -> dict[str, float | None]:
    """Compute ROC AUC and calibration metrics for ``probability`` against a boolean label."""
    scored = predictions.select("probability", col(label).cast("double").alias("label"))
    metrics = scored.selectExpr(
        "count(*) AS examples",
        "avg(label) AS true_share",
        "avg(probability) AS mean_probability",
    ).first()
    has_both_classes = metrics.examples > 0 and 0 < metrics.true_share < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return metrics.asDict() | {
        "roc_auc": evaluator.evaluate(scored) if has_both_classes else None
    }
