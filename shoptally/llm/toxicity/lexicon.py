"""Learn a lexicon of insult words and stems from document-level labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    xxhash64,
)

from shoptally.llm.toxicity.grammar import Lexicon
from shoptally.llm.toxicity.vocabulary import INSULT, WORD_CLASSES
from shoptally.operators.joins import broadcast_if_small
from shoptally.operators.keyed import top_per_key
from shoptally.sources.scratch import materialize, temporary_folder

STEM_LENGTHS = (4, 5, 6, 7)
MAX_TERMS = 100_000

# Minimum toxic document count and toxic-to-clean ratio for a candidate term.
MIN_TOXIC_DOCUMENTS, MIN_ODDS = 3, 5

VOTES_PER_DOCUMENT, MIN_VOTES = 3, 2

_TERM_COLUMNS = ["term", "is_stem"]
_WORD = r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)?"


def learn_lexicon(labelled: DataFrame, max_terms: int = MAX_TERMS) -> Lexicon:
    """Learn up to ``max_terms`` terms that best predict toxicity from ``text, label`` rows.

    Candidates are words and stems that rarely occur in clean documents. Many qualify by chance,
    such as rare words in toxic documents, so each toxic document votes for its strongest few
    candidates and only terms with multiple votes are kept. Words that match a selected stem but are
    at least as common in clean documents are marked as harmless.

    Deduplicate the input first. Every row counts as a separate document, so ordinary words from a
    heavily duplicated toxic document would outrank real insults.
    """
    text = replace(lower("text"), lit("’"), lit("'"))
    word = explode(array_distinct(regexp_extract_all(text, lit(_WORD), 0))).alias(
        "word"
    )
    grammar_words = [
        word for word, word_class in WORD_CLASSES.items() if word_class != INSULT
    ]
    with temporary_folder(labelled.sparkSession, "lexicon") as temp_dir:
        doc_counts = materialize(
            labelled.select("label", word)
            .groupBy("word")
            .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")),
            temp_dir,
        ).filter(~col("word").isin(grammar_words))
        toxic_doc_words = labelled.filter("label = 1").select(
            xxhash64("text").alias("voter"), word
        )
        candidates = broadcast_if_small(
            materialize(_find_candidate_terms(doc_counts), temp_dir)
        )
        candidate_matches = _with_terms(toxic_doc_words).join(candidates, _TERM_COLUMNS)
        selected_terms = materialize(
            _select_terms_by_vote(candidate_matches, max_terms), temp_dir
        )
        harmless = (
            _with_terms(doc_counts.filter(col("clean") >= greatest("toxic", lit(2))))
            .join(broadcast(selected_terms), _TERM_COLUMNS)
            .orderBy(desc("clean"), "word")
            .limit(max_terms)
        )
        terms = selected_terms.collect()
        return Lexicon(
            words=frozenset(row.term for row in terms if not row.is_stem),
            stems=frozenset(row.term for row in terms if row.is_stem),
            harmless=frozenset(row.word for row in harmless.collect()),
        )


def _find_candidate_terms(doc_counts: DataFrame) -> DataFrame:
    """Derive ``term, is_stem, strength`` from per-word toxic and clean document counts."""
    return (
        _with_terms(doc_counts)
        .groupBy(_TERM_COLUMNS)
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            col("toxic") >= greatest(lit(MIN_TOXIC_DOCUMENTS), MIN_ODDS * col("clean"))
        )
        .select(
            *_TERM_COLUMNS, (col("toxic") - MIN_ODDS * col("clean")).alias("strength")
        )
    )


def _select_terms_by_vote(candidate_matches: DataFrame, max_terms: int) -> DataFrame:
    term_order = [desc("strength"), asc("is_stem"), desc(length("term"))]
    best_per_word = top_per_key(candidate_matches, ["voter", "word"], term_order, 1)
    return (
        top_per_key(
            best_per_word,
            ["voter"],
            [desc("strength"), asc("word")],
            VOTES_PER_DOCUMENT,
        )
        .groupBy(_TERM_COLUMNS)
        .agg(count_distinct("voter").alias("votes"))
        .filter(col("votes") >= MIN_VOTES)
        .orderBy(desc("votes"), *_TERM_COLUMNS)
        .limit(max_terms)
    )


def _with_terms(words: DataFrame) -> DataFrame:
    """Explode each row into one row for the full ``word`` and one for each of its stems."""
    return (
        words.withColumn("stem_length", explode(lit([0, *STEM_LENGTHS])))
        .filter("length(word) > stem_length")
        .withColumn("is_stem", col("stem_length") > 0)
        .withColumn("term", expr("if(is_stem, left(word, stem_length), word)"))
    )
