"""Synthetic documents and helpers for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Ünï ÇÖDÉ ß İ ǅ 漢字 🙂🙂 e\u0301 \u0301x J\u030c ΟΔΟΣ",
    "no\u00a0break\u2003em\u0085next\u2028line\x1c\x00nul",
    "It's  we'll I'M   they've 3.14 ½ ٣ ...!!\r\n\r\n  end  ",
    "<|endoftext|> is only text",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket component copies count digest draw evidence hits host ids kept key label node "
    "origin position row salt score size target text_sha256 weight word words"
).split()

_SYLLABLES = "an be ci do en fa gu hi jo ka le mi no pu ra se ti vo".split()
_STOP_WORDS = "the of and to a in is it".split()


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **fields: pa.DataType
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    extra_cols = {name: lit(name) for name in CONFLICTING_COLUMNS if name not in fields}
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_cols)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def edge_case_rows(first_id: int = 0) -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row and a null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(-1, 60_000), generate_prose(-2)], first_id
        )
    )
    return [*rows, rows[-1], (None, generate_prose(-3))]


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(f"words {seed}")
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate sentences from synthetic words and English stop words."""
    rng = random.Random(f"prose {seed}")
    tokens = [
        rng.choice(_STOP_WORDS) if rng.random() < 0.4 else w
        for w in words(seed, num_words)
    ]
    sentences = (
        " ".join(tokens[i : i + 9]).capitalize() for i in range(0, num_words, 9)
    )
    return "".join(
        sentence + rng.choice((". ", ". ", ".\n")) for sentence in sentences
    ).strip()


def sorted_tuples(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
