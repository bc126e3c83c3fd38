"""Multinomial logistic regression that predicts a paragraph's licence family from word n-grams.

The model is trained on template variants augmented with word dropout. The unknown class is trained
on hard negatives and a bounded sample of corpus paragraphs, and its probability is calibrated on
held-out examples (Platt, 1999). The vocabulary consists of the n-grams in the templates and hard
negatives, so the model's size doesn't depend on the corpus.
"""

import json
import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_set,
    exp,
    from_json,
    inline,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from shoptally.llm.licenses.ngrams import ngrams, split_paragraphs
from shoptally.llm.licenses.templates import (
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
    TEMPLATES,
    UNKNOWN,
)
from shoptally.llm.samples import bounded_sample
from shoptally.llm.text import select_id_and_text
from shoptally.sources.scratch import materialize, temporary_table

CORPUS_EXAMPLES = 1000

_COPIES = 8
_WORD_LOSS = 0.1
_CALIBRATION_FOLDS = 4
_MAX_ITERATIONS = 1000

# Exclude sampled paragraphs that might be notices, so they aren't mislabelled as unknown.
_NOTICE_PREFILTER_PATTERN = (
    r"(?i)licen[sc]|rights\W+reserved|permission|redistribut|public\W+domain|prohibit"
)


@dataclass(frozen=True)
class LicenseModel:
    """A fitted classifier. Class 0 is unknown; ``weights`` maps ``ngram`` to per-class weights."""

    classes: Sequence[str]
    weights: DataFrame
    intercepts: Sequence[float]
    calibration: tuple[float, float]
    templates: DataFrame

    def family(self, logits: Column) -> Column:
        """Return the most likely licence family, assuming the paragraph is a notice."""
        known_logits = _known_family_logits(logits)
        return lit(list(self.classes))[
            array_position(known_logits, array_max(known_logits))
        ]

    def probability_known(self, logits: Column) -> Column:
        """Return one minus the calibrated probability of the unknown class."""
        intercept, slope = self.calibration
        return 1 / (1 + exp(-intercept - slope * _margin(logits)))


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    corpus_examples: int = CORPUS_EXAMPLES,
) -> LicenseModel:
    """Train on ``templates`` and on at most ``corpus_examples`` paragraphs of ``docs``, if any."""
    spark = docs.sparkSession
    classes = [UNKNOWN, *templates]
    template_variants = [
        {"family": family, "paragraph": variant}
        for family, notices in templates.items()
        for notice in notices
        for variant in _generate_notice_variants(notice)
    ]
    seed_examples = template_variants + [
        {"family": UNKNOWN, "paragraph": text} for text in HARD_NEGATIVES
    ]
    seed_ngrams = (
        ngrams(_table(spark, seed_examples)).select("ngram").dropna().collect()
    )
    vocabulary = sorted({row.ngram for row in seed_ngrams})
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), "ngrams", "features", binary=True
    )
    examples = (
        _table(spark, list(_augment_examples(seed_examples)))
        .unionByName(_sample_corpus_paragraphs(docs, corpus_examples))
        .distinct()
        .withColumn("example", xxhash64("paragraph"))
        .transform(ngrams)
        .groupBy("family", "example")
        .agg(collect_set(col("ngram").cast("string")).alias("ngrams"))
        .transform(vectorizer.transform)
        .withColumn("label", array_position(lit(classes), col("family")) - 1)
        .withColumn("calibrates", pmod("example", _CALIBRATION_FOLDS) == 0)
    )
    # With at most a few thousand examples, training is fastest on a single partition.
    examples = examples.repartition(1).sortWithinPartitions("family", "example")
    with temporary_table(
        examples.select("features", "label", "calibrates")
    ) as examples:
        classifier = _fit_logistic_regression(
            examples.filter("NOT calibrates"), "multinomial", 0.001
        )
        held_out = classifier.transform(examples.filter("calibrates")).select(
            array_to_vector(array(_margin(vector_to_array("rawPrediction")))).alias(
                "features"
            ),
            least("label", lit(1)).alias("label"),
        )
        calibrator = _fit_logistic_regression(held_out, "binomial", 0.001)
    ngram_coefficients = classifier.coefficientMatrix.toArray().T.tolist()
    weights = [
        {"ngram": ngram, "weights": row}
        for ngram, row in zip(vocabulary, ngram_coefficients)
    ]
    return LicenseModel(
        classes,
        materialize(_table(spark, weights, "ngram: bigint, weights: array<double>")),
        classifier.interceptVector.toArray().tolist(),
        (calibrator.intercept, float(calibrator.coefficients[0])),
        _table(spark, template_variants),
    )


def _generate_notice_variants(notice: str) -> list[str]:
    if not notice.startswith(NOTICE_PREFIXES[0]):
        return [notice]
    return [
        prefix + notice.removeprefix(NOTICE_PREFIXES[0]) for prefix in NOTICE_PREFIXES
    ]


def _augment_examples(examples: Sequence[dict]) -> Iterator[dict]:
    """Yield each example, followed by copies with a copyright prefix and random word dropout."""
    rng = random.Random(0)
    for example in examples:
        yield example
        for copy_index in range(_COPIES):
            words = [
                word
                for word in example["paragraph"].split()
                if rng.random() > _WORD_LOSS
            ]
            yield example | {
                "paragraph": f"Copyright {2000 + copy_index} Someone. {' '.join(words)}"
            }


def _sample_corpus_paragraphs(docs: DataFrame, limit: int) -> DataFrame:
    paragraphs = split_paragraphs(
        bounded_sample(select_id_and_text(docs), "doc_id", limit)
    )
    non_notices = paragraphs.filter(~col("paragraph").rlike(_NOTICE_PREFILTER_PATTERN))
    sampled = non_notices.orderBy(
        xxhash64("doc_id", "paragraph_no"), "paragraph"
    ).limit(limit)
    return sampled.select(lit(UNKNOWN).alias("family"), "paragraph")


def _fit_logistic_regression(
    examples: DataFrame, family: str, reg_param: float
) -> LogisticRegressionModel:
    model = LogisticRegression(
        family=family,
        regParam=reg_param,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    ).fit(examples)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the licence classifier didn't converge in {_MAX_ITERATIONS} steps"
        )
    return model


def _known_family_logits(logits: Column) -> Column:
    return F.slice(logits, 2, size(logits) - 1)


def _margin(logits: Column) -> Column:
    """Return the highest known-family logit minus the unknown-class logit."""
    return array_max(_known_family_logits(logits)) - logits[0]


def _table(
    spark: SparkSession,
    rows: list[dict],
    schema: str = "family: string, paragraph: string",
) -> DataFrame:
    """Build a small DataFrame from a JSON literal, which avoids starting a Python worker."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
