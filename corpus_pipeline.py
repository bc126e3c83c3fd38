"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Every stage except the last returns rows of ``docs`` and preserves all input columns. No stage
truncates text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptally.llm import bpe, queries
from shoptally.llm.bpe_ranks import read_ranks
from shoptally.llm.exact_dedup import drop_exact_duplicates
from shoptally.llm.mixing import apply_mix
from shoptally.llm.near_dedup import drop_near_duplicates
from shoptally.sources.scratch import materialize, temporary_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null and blank texts.

    Scores depend only on the text, so duplicate rows and null ids get no special handling.
    """
    score = queries.train_quality_model(docs, sf_dir).score(col("text"))
    return docs.filter(score >= queries.MIN_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest id per text.

    Null text is treated as empty. Rows with a null id are dropped.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster.

    Texts are clustered at 80% similarity of their five-word shingles. Null and blank texts never
    match and are kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the training mix.

    Upsampled rows keep their id. A null source is its own group, and null text has zero words.
    """
    return apply_mix(docs, queries.TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the BPE token ids of each row, with digests of the ids and the decoded text.

    Duplicate rows are preserved. Null or empty text produces no tokens.
    """
    ranks = read_ranks(queries.tokenizer_file(queries.BYTE_BPE_FILE))
    # Materialize the ids before decoding so each task needs one Python worker instead of two.
    return queries.with_bpe_digests(materialize(bpe.encode(docs, ranks)), ranks)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, "pipeline") as temp_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return materialize(final_stage(spark, docs, sf_dir))
