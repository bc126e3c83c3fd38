"""Estimate the probability that a document is toxic from its attack weights."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    col,
    count,
    exp,
    log1p,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from shoptally.llm.near_dedup import SimilarityConfig, find_near_duplicates
from shoptally.llm.samples import MAX_LABELS, sample_labelled_texts
from shoptally.llm.text import null_to_empty
from shoptally.llm.toxicity.grammar import Lexicon, Matcher, compose_grammar
from shoptally.llm.toxicity.lexicon import learn_lexicon
from shoptally.operators.joins import broadcast_if_small
from shoptally.operators.keyed import top_per_key
from shoptally.sources.scratch import materialize, temporary_folder

# Default intercept and slope: a single insult scores 0.17 if untargeted and 0.5 if targeted.
PRIOR = (-4.4, 4.0)

# Use word bigrams so that near-duplicates are still detected after scattered edits.
DEDUP_SIMILARITY = SimilarityConfig(shingle_words=2)

_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 500

_EVIDENCE_TYPE = pa.struct(
    {"weight": pa.float64(), "attacks": pa.int32(), "worst": pa.string()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic model over log(1 + total attack weight). Usable without fitting."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    intercept: float = PRIOR[0]
    slope: float = PRIOR[1]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score, weight, attacks, worst`` for every row, without a shuffle.

        ``weight`` is the total weight of the document's ``attacks``, and ``worst`` is the sentence
        with the highest-weighted attack. Null or empty text has no attacks and gets the lowest
        score. Duplicate rows and rows with a null id are scored like any other.
        """
        log_odds = self.intercept + self.slope * log1p("evidence.weight")
        evidence = docs.select(
            "doc_id", extract_evidence(col("text"), self.lexicon).alias("evidence")
        )
        return evidence.select(
            "doc_id", (1 / (1 + exp(-log_odds))).alias("score"), "evidence.*"
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> ToxicityModel:
    """Fit the lexicon and logistic model on at most ``max_labels`` labels (1 = toxic, 0 = clean).

    See ``sample_labelled_texts`` for which labels are valid. With no valid labels, the unfitted
    model is returned. Each group of exact and near-duplicates counts once per distinct label.
    """
    with temporary_folder(docs.sparkSession, "toxicity") as temp_dir:
        labelled = _deduplicate_labelled_texts(
            sample_labelled_texts(docs, labels, max_labels), temp_dir
        )
        lexicon = learn_lexicon(labelled)
        log_weight = F.round(
            log1p(extract_evidence(col("text"), lexicon).weight), 2
        ).alias("level")
        bins = labelled.groupBy(log_weight).agg(count("*"), F.sum("label")).collect()
    return ToxicityModel(
        lexicon, *_fit_logistic_curve(*np.array(sorted(bins)).reshape(-1, 3).T)
    )


def extract_evidence(text: Column, lexicon: Lexicon) -> Column:
    """Return a ``weight, attacks, worst`` struct summarizing the grammar's matches in ``text``."""
    grammar = compose_grammar()

    def summarize_attacks(attacks: list[tuple[str, float]]) -> dict:
        worst, _ = max(attacks, key=lambda attack: attack[1], default=(None, 0))
        total_weight = math.fsum(weight for _, weight in attacks)
        return {"weight": total_weight, "attacks": len(attacks), "worst": worst}

    @arrow_udf(from_arrow_type(_EVIDENCE_TYPE))
    def match_attacks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon, grammar)
        for texts in batches:
            matches = (
                list(matcher.attacks(text.as_py().decode(errors="replace")))
                for text in texts
            )
            yield pa.array(map(summarize_attacks, matches), _EVIDENCE_TYPE)

    return match_attacks(null_to_empty(text).cast("binary"))


def _deduplicate_labelled_texts(labelled: DataFrame, temp_dir: str) -> DataFrame:
    """Return ``text, label`` for the lowest id in each group of near-duplicates.

    Blank texts form a single group. Each label is deduplicated separately, since a toxic text may
    differ from a clean one by only a single insult.
    """
    # Assign a surrogate key because different texts may share a doc_id.
    rows = materialize(
        labelled.withColumns(
            {"row": monotonically_increasing_id(), "hash": xxhash64("text")}
        ),
        temp_dir,
    )
    components = find_near_duplicates(
        rows.selectExpr("row AS doc_id", "text"), DEDUP_SIMILARITY
    ).selectExpr("doc_id AS row", "if(n_shingles > 0, component_id, NULL) AS component")
    members = rows.drop("text").join(components, "row")
    representatives = top_per_key(
        members, ["component", "label"], [asc("doc_id"), asc("hash")], 1
    )
    representative_keys = broadcast_if_small(
        materialize(representatives.select("row"), temp_dir)
    )
    return rows.join(representative_keys, "row", "left_semi").select("text", "label")


def _fit_logistic_curve(
    log_weights: np.ndarray, doc_counts: np.ndarray, toxic_counts: np.ndarray
) -> list[float]:
    """Fit a logistic regression to binned counts and return the intercept and slope.

    Weak L2 regularization towards ``PRIOR`` keeps the coefficients finite.
    """
    design = np.column_stack([np.ones_like(log_weights), log_weights])
    coefs = np.array(PRIOR)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (doc_counts * probs - toxic_counts) + _PRIOR_STRENGTH * (
            coefs - PRIOR
        )
        variance = doc_counts * probs * (1 - probs)
        hessian = design.T * variance @ design + _PRIOR_STRENGTH * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        # Cap the change in each bin's log odds at 1 to prevent Newton's method from overshooting.
        coefs -= step / np.abs(design @ step).max(initial=1)
        if np.abs(step).max() < 1e-8:
            return coefs.tolist()
    raise RuntimeError(f"the toxicity curve didn't converge in {_NEWTON_STEPS} steps")
