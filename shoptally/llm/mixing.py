"""Mix corpus sources according to target weights, with a cap on the epochs per source."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shoptally.llm.text import word_count
from shoptally.operators.ranking import with_rank
from shoptally.session import shuffle_partitions
from shoptally.sources.scratch import materialize, temporary_folder

_ROW_KEY_COLUMNS = ["origin", "draw"]

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        single_group = sources.withColumn("corpus", lit(0))
        ranked = with_rank(single_group, ["corpus"], [asc_nulls_last("source")])
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, lit(list(weights))[index].alias("weight")
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, capped at ``max_epochs``."""

    weigh: WeightFunction
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies, source`` for each row.

    Sizes are in words. The budget is split across sources by weight, and any excess over a source's
    cap is redistributed. If every source is capped, the mix falls short of the budget. Documents
    are never split: each is included once per full epoch of its source, and once more if sampled
    for the partial epoch. A source therefore misses its target by at most half a document. Sampling
    depends only on the rows and the seed.

    Null is treated as a regular source, and null text has zero words. Sources with no words or no
    weight contribute nothing. Rows with a null id are included. Duplicate rows each count, and are
    sampled together.
    """
    size = word_count(col("text")).alias("size")
    sizes = materialize(docs.select("doc_id", size, *_build_row_key(config.seed)))
    return sizes.join(_compute_copy_counts(sizes, config), _ROW_KEY_COLUMNS).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "origin.*",
    )


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each input row according to its ``copies`` in ``plan_mix``."""
    sizes = docs.select(
        word_count(col("text")).alias("size"), *_build_row_key(config.seed)
    )
    return (
        docs.select(*_build_row_key(config.seed), struct("*").alias("row"))
        .join(_compute_copy_counts(sizes, config), _ROW_KEY_COLUMNS)
        .select("row", explode(array_repeat(lit(0), col("copies"))))
        .select("row.*")
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a materialized DataFrame of ``source_size, weight`` by water-filling.

    Every source gets the same number of words per unit of weight (the level), up to its cap. Each
    iteration clamps the sources over their cap and raises the level to redistribute the excess.
    """
    weighted = sources.filter("weight > 0")
    cap = max_epochs * col("source_size").cast("double")
    weight = col("weight").cast("double")
    word_budget = budget * sources.select(zeroifnull(F.sum("source_size"))).first()[0]
    level, prev_capped_count = 0.0, -1
    while True:
        exceeds_cap = level * weight > cap
        capped_count, capped_words, uncapped_weight = weighted.select(
            count_if(exceeds_cap),
            zeroifnull(F.sum(when(exceeds_cap, cap))),
            F.sum(when(~exceeds_cap, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            allocation = when(weight > 0, level * weight).otherwise(0.0)
            return sources.withColumn("target", least(allocation, cap))
        level = (word_budget - capped_words) / uncapped_weight
        prev_capped_count = capped_count


def _build_row_key(seed: int) -> list[Column]:
    """Return the source as a struct, for null-safe joins, and a hash giving the sampling order."""
    row_hash = xxhash64(lit(seed), col("doc_id").cast("long"), "text")
    return [struct("source").alias("origin"), row_hash.alias("draw")]


def _compute_copy_counts(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``source_size, target, copies`` for each ``origin, draw`` key.

    Each source is split by hash range into roughly as many slices as there are shuffle partitions.
    The number of slices doesn't affect the result.
    """
    slice_bits = shuffle_partitions(sizes.sparkSession).bit_length()
    with temporary_folder(sizes.sparkSession, "mix") as folder:
        keys = sizes.groupBy(_ROW_KEY_COLUMNS).agg(F.sum("size").alias("size"))
        keys = keys.withColumn("slice", shiftright("draw", 64 - slice_bits))
        keys = materialize(keys, folder)
        slices = keys.groupBy("origin", "slice").agg(F.sum("size").alias("slice_size"))
        sources = keys.groupBy("origin", "origin.source").agg(
            F.sum("size").alias("source_size")
        )
        sources = materialize(config.weigh(materialize(sources, folder)), folder)
        targets = water_fill(sources, config.budget, config.max_epochs).drop(
            "source", "weight"
        )
        marked = materialize(
            _mark_rows_within_budget(keys, slices.join(targets, "origin")), folder
        )
        return materialize(_with_copy_counts(marked))


def _mark_rows_within_budget(sizes: DataFrame, slices: DataFrame) -> DataFrame:
    """Add the source's full ``epochs``, leftover word budget (``rest``) and a ``fits`` flag."""
    by_source = Window.partitionBy("origin").orderBy("slice")
    slices = slices.withColumn(
        "before", F.sum("slice_size").over(by_source) - col("slice_size")
    )
    by_slice = Window.partitionBy("origin", "slice").orderBy("draw")
    return (
        sizes.join(slices, ["origin", "slice"])
        .withColumn("epochs", zeroifnull(floor(try_divide("target", "source_size"))))
        .withColumn("rest", expr("target - epochs * source_size"))
        .withColumn("words_so_far", col("before") + F.sum("size").over(by_slice))
        .withColumn("fits", expr("rest > 0 AND words_so_far <= rest"))
        .drop("before", "slice_size", "words_so_far")
    )


def _with_copy_counts(marked: DataFrame) -> DataFrame:
    """Compute ``copies``, adding one for rows that fit and the row closest to the source's gap.

    Gaps and best rows are aggregated per slice, then per source, and joined by slice to avoid skew.
    """
    keys = ["origin", "slice"]
    by_source = Window.partitionBy("origin")
    gaps = (
        marked.groupBy(*keys, "rest")
        .agg(F.sum(when(col("fits"), col("size")).otherwise(0)).alias("fitted"))
        .select(*keys, (col("rest") - F.sum("fitted").over(by_source)).alias("gap"))
    )
    abs_error = F.abs(col("size") - col("gap"))
    candidate = when(~col("fits") & (abs_error < col("gap")), struct(abs_error, "draw"))
    scored = marked.join(gaps, keys).withColumn("offer", candidate)
    best = scored.groupBy(*keys).agg(F.min("offer").alias("offer"))
    best = best.select(*keys, F.min("offer").over(by_source).alias("best_offer"))
    copies = "int(epochs + int(fits OR (offer = best_offer) IS TRUE)) AS copies"
    return scored.join(best, keys).selectExpr(
        *_ROW_KEY_COLUMNS, "source_size", "target", copies
    )
