"""Classify every paragraph in a corpus and confirm the predictions against licence templates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_sort,
    broadcast,
    col,
    collect_set,
    count_if,
    inline,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shoptally.llm.licenses.classifier import LicenseModel
from shoptally.llm.licenses.ngrams import MAX_NGRAM_LENGTH, ngrams, split_paragraphs
from shoptally.llm.licenses.templates import UNKNOWN

MIN_PROBABILITY = 0.5
MIN_TEMPLATE_SHARE = 0.6


def find_license_notices(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_template_share: float = MIN_TEMPLATE_SHARE,
) -> DataFrame:
    """Return ``doc_id, paragraph_no, family, probability, template_share, confirmed`` per notice.

    A paragraph is a notice if its probability of belonging to a known family is at least
    ``min_probability``. Paragraphs with no in-vocabulary n-grams are treated as unknown and dropped
    by the join with the weights. ``template_share`` is the fraction of a template's word trigrams
    found in the paragraph, for the best-matching template of the predicted family.
    """
    paragraph_keys = ["doc_id", "paragraph_no"]
    logits = [
        intercept + F.sum(col("weights")[class_index])
        for class_index, intercept in enumerate(model.intercepts)
    ]
    trigrams = collect_set(when(col("n") == MAX_NGRAM_LENGTH, col("ngram")))
    weights = broadcast(model.weights)
    predictions = (
        ngrams(split_paragraphs(docs.filter(col("doc_id").isNotNull())))
        .join(weights, "ngram", "left_semi")
        .groupBy(*paragraph_keys)
        .agg(collect_set(struct("n", "ngram")).alias("present"))
        .select(*paragraph_keys, inline("present"))
        .join(weights, "ngram")
        .groupBy(*paragraph_keys)
        .agg(array(*logits).alias("logits"), trigrams.alias("triples"))
        .withColumn("family", model.family(col("logits")))
        .withColumn("probability", model.probability_known(col("logits")))
        .filter(col("probability") >= min_probability)
    )
    templates = (
        ngrams(model.templates.withColumn("wording", col("paragraph")))
        .groupBy("family", "wording")
        .agg(trigrams.alias("wanted"))
    )
    containment = try_divide(size(array_intersect("triples", "wanted")), size("wanted"))
    return (
        predictions.join(broadcast(templates), "family")
        .groupBy(*paragraph_keys, "family", "probability")
        .agg(zeroifnull(F.max(containment)).alias("template_share"))
        .withColumn("confirmed", col("template_share") >= min_template_share)
    )


def assign_document_licenses(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Return ``doc_id, license, probability, families, confirmed, unconfirmed`` for each row.

    ``license`` is the family of the most probable confirmed notice, and ``families`` is a
    comma-separated list of all confirmed families. With no confirmed notice (e.g. for null or empty
    text), the licence is unknown and ``probability`` is null. ``confirmed`` and ``unconfirmed`` are
    notice counts. Rows that share a ``doc_id`` are treated as one document, and rows with a null
    ``doc_id`` are labelled unknown.
    """
    is_confirmed = col("confirmed")
    best_notice = F.max(when(is_confirmed, struct("probability", "family")))
    families = array_sort(collect_set(when(is_confirmed, col("family"))))
    doc_licenses = notices.groupBy("doc_id").agg(
        best_notice.family.alias("license"),
        best_notice.probability.alias("probability"),
        array_join(families, ",").alias("families"),
        count_if(is_confirmed).alias("confirmed"),
        count_if(~is_confirmed).alias("unconfirmed"),
    )
    defaults = {"license": UNKNOWN, "families": "", "confirmed": 0, "unconfirmed": 0}
    return docs.select("doc_id").join(doc_licenses, "doc_id", "left").fillna(defaults)
