"""Predefined queries over a directory of corpus tables, each named ``<table>.parquet``.

Each ``*_SQL`` constant is the DuckDB equivalent of the query above it, used as a test reference.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from shoptally.llm import bpe
from shoptally.llm.bpe_ranks import Ranks, read_ranks
from shoptally.llm.exact_dedup import find_exact_duplicates
from shoptally.llm.licenses.classifier import fit_license_model
from shoptally.llm.licenses.scan import assign_document_licenses, find_license_notices
from shoptally.llm.mixing import MixConfig, plan_mix, round_robin_weights
from shoptally.llm.near_dedup import SimilarityConfig, find_near_duplicates
from shoptally.llm.quality import QualityModel, fit_quality_model
from shoptally.llm.samples import in_fold
from shoptally.llm.search import PivotTable, quantize
from shoptally.llm.token_files import read_token_files, write_token_files
from shoptally.llm.toxicity.model import fit_toxicity_model
from shoptally.llm.urls import Rule, classify_urls
from shoptally.sources.scratch import create_scratch_folder

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
TRAINING_MIX = MixConfig(round_robin_weights((5, 2, 1)), budget=1.5, max_epochs=2)
BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
MIN_QUALITY, MIN_TOXICITY = 0.5, 0.3

# Holdout splits excluded from training, as (fold, number of folds).
QUALITY_HOLDOUT, TOXICITY_HOLDOUT = (1, 3), (2, 4)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the reason."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.withColumn("terms", array_join("terms", ","))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    ranks = read_ranks(tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return with_bpe_digests(encoded, ranks).drop("ids")


def with_bpe_digests(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Return ``doc_id, n_tokens, ids_sha256, decoded_sha256, ids`` for each ``doc_id, ids`` row."""
    return bpe.decode(encoded, ranks).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using two-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    )
    return model.score(docs).select(
        *_prediction_columns(TOXICITY_HOLDOUT, MIN_TOXICITY), "weight", "attacks"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return PivotTable.build(vectors).top_k(col("vec_id") % 20 == 0, 20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence that each document declares, or unknown."""
    docs = read_table(spark, data_dir, "documents")
    return assign_document_licenses(
        docs, find_license_notices(docs, fit_license_model(docs))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, training without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(docs, data_dir).score(col("text")).alias("score")
    return docs.select("doc_id", score).select(
        *_prediction_columns(QUALITY_HOLDOUT, MIN_QUALITY)
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on ``docs`` using the training labels in ``data_dir``."""
    labels = _read_training_labels(
        docs.sparkSession, data_dir, "quality", QUALITY_HOLDOUT
    )
    return fit_quality_model(docs, labels)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    folder = create_scratch_folder(spark, "tokens")
    vocab_path = tokenizer_file(WORD_BPE_FILE, tokenizer_dir)
    write_token_files(docs, folder, vocab_path, end_id=1, by_word=True)
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "bigint(size(ids)) AS n_tokens", "crc32 AS ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, holdout: tuple[int, int]
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(col("doc_id"), *holdout)
    )
    return labels.select("doc_id", col(label_column).alias("label"))


def _prediction_columns(holdout: tuple[int, int], threshold: float) -> list[Column]:
    doc_id, score = col("doc_id"), col("score")
    predicted = (score >= threshold).cast("int").alias("predicted")
    return [doc_id, in_fold(doc_id, *holdout).alias("held_out"), score, predicted]
