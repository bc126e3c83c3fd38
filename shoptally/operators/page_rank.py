"""Weighted PageRank using iterative joins.

Edges are partitioned by source once and cached. Each iteration keeps the scores co-partitioned
with them, so only contributions are shuffled, after map-side aggregation. The edges of a hub (a
node with high out-degree) are spread over several partitions. Scores are checkpointed to scratch
storage every few iterations.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr

from shoptally.session import cached, shuffle_partitions
from shoptally.sources.scratch import materialize, temporary_folder

DAMPING = 0.85
TOLERANCE = 1e-7
HUB_EDGES = 1_000_000

_ITERATIONS_PER_PASS = 6


def page_rank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    hub_edges: int = HUB_EDGES,
) -> DataFrame:
    """Compute PageRank as ``node, score``, iterating until the L1 error is below ``tolerance``.

    ``edges`` has one ``weight`` per ``source, target``. Every node must appear as a target; a row
    with a null source declares a node without adding an edge. Dangling nodes (no outgoing edges)
    distribute their score uniformly across all nodes. Scores sum to 1.
    """
    spark = edges.sparkSession
    # Each iteration's L1 delta is at most ``damping`` times the previous one, bounding the error.
    delta_threshold = tolerance * (1 - damping) / damping
    with temporary_folder(spark, "page-rank") as scratch_dir:
        edges = materialize(edges, scratch_dir)
        nodes = materialize(_build_nodes(edges, hub_edges), scratch_dir)
        hubs = nodes.filter("parts > 1").selectExpr("node AS source", "parts")
        hubs = None if hubs.isEmpty() else materialize(hubs, scratch_dir)
        transitions = _build_transitions(edges, nodes).repartition(
            shuffle_partitions(spark), *_join_key(hubs)
        )
        with cached(transitions):
            scores = nodes.selectExpr(
                "node", "is_dead_end", "1D AS score", "0D AS before"
            )
            stats = _convergence_stats(scores)
            while stats.nodes and stats.moved > delta_threshold * stats.score:
                # Teleportation and dangling nodes add the same base score to every node. Its value
                # only scales the solution, so it is recomputed once per pass.
                base_score = (
                    (1 - damping) * stats.score + damping * stats.stranded
                ) / stats.nodes
                for _ in range(_ITERATIONS_PER_PASS):
                    scores = _propagate_scores(
                        scores, transitions, hubs, base_score, damping
                    )
                scores = materialize(scores, scratch_dir)
                stats = _convergence_stats(scores)
        return materialize(
            scores.select("node", (col("score") / stats.score).alias("score"))
        )


def _build_nodes(edges: DataFrame, hub_edges: int) -> DataFrame:
    """Compute each node's total outgoing weight and how many ``parts`` to split its edges into."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    return (
        endpoints.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.sum("weight").alias("out_weight"),
            ceil(count("weight") / hub_edges).alias("parts"),
        )
        .withColumn("is_dead_end", col("parts") == 0)
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges with their transition probability as ``share``.

    Each node also gets a self-loop with a null ``share`` so that no iteration drops it.
    """
    transitions = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).selectExpr(
        "source",
        "pmod(xxhash64(target), parts) AS part",
        "target",
        "weight / out_weight AS share",
    )
    self_loops = nodes.selectExpr(
        "node AS source", "0L AS part", "node AS target", "is_dead_end"
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _join_key(hubs: DataFrame | None) -> list[str]:
    return ["source"] if hubs is None else ["source", "part"]


def _propagate_scores(
    scores: DataFrame,
    transitions: DataFrame,
    hubs: DataFrame | None,
    base_score: float,
    damping: float,
) -> DataFrame:
    source_scores = scores.selectExpr("node AS source", "score")
    if hubs is not None:
        part_ids = expr("explode(sequence(0L, coalesce(parts, 1) - 1))")
        source_scores = source_scores.join(hubs, "source", "left").withColumn(
            "part", part_ids
        )
    return (
        transitions.join(source_scores.hint("shuffle_hash"), _join_key(hubs))
        .groupBy(col("target").alias("node"))
        .agg(
            (base_score + damping * expr("coalesce(sum(score * share), 0)")).alias(
                "score"
            ),
            expr("max(IF(share IS NULL, score, NULL)) AS before"),
            F.max("is_dead_end").alias("is_dead_end"),
        )
    )


def _convergence_stats(scores: DataFrame) -> Row:
    return scores.selectExpr(
        "count(*) AS nodes",
        "sum(score) AS score",
        "sum(IF(is_dead_end, score, 0)) AS stranded",
        "sum(abs(score - before)) AS moved",
    ).first()
