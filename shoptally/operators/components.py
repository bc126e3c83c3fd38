"""Connected components of a ``source, target`` edge list with integer node ids.

Each iteration is materialized in the shared scratch directory, which truncates lineage and limits
recomputation after executor loss to one iteration. High-degree nodes don't cause bottlenecks: their
edges are spread across tasks, and joins run on materialized tables, which Spark broadcasts when
their measured size allows and otherwise shuffles with skewed partitions split.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from shoptally.sources.scratch import materialize, temporary_folder

# At the default Arrow batch size, a task processes one million edges per chunk.
MAX_BATCHES_PER_CHUNK = 100
_BATCH_ROWS = 10_000


def connected_components(
    edges: DataFrame, batches_at_once: int = MAX_BATCHES_PER_CHUNK
) -> DataFrame:
    """Return ``node, component`` for non-isolated nodes, labelling components by minimum node id.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node is replaced by the locally reachable node with the lowest hash until
    no edges remain. Each iteration removes a constant fraction of the nodes on average, even on
    long chains.
    """
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        edges = materialize(_drop_self_loops(edges), temp_dir)
        mappings = []
        for seed in itertools.count():
            mappings.append(
                materialize(_find_local_roots(edges, seed, batches_at_once), temp_dir)
            )
            edges = materialize(
                _drop_self_loops(_contract_edges(edges, mappings[-1])), temp_dir
            )
            if edges.isEmpty():
                break
        roots = mappings.pop()
        for mapping in reversed(mappings):
            roots = materialize(_compose_mappings(mapping, roots), temp_dir)
        labels = materialize(
            roots.groupBy("root").agg(F.min("node").alias("component")), temp_dir
        )
        return materialize(roots.join(labels, "root").select("node", "component"))


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return edges.filter("source != target").selectExpr(*endpoints).distinct()


def _find_local_roots(edges: DataFrame, seed: int, batches_at_once: int) -> DataFrame:
    """Map each ``node`` to the lowest-hash ``root`` reachable within any single chunk of edges."""

    # Nested functions are pickled by value, so executors don't need this package installed.
    def find_chunk_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, batches_at_once)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            ids = np.concatenate(columns[:2])
            hashes = np.concatenate(columns[2:])
            # Index nodes in hash order. The hash is collision-free for 64-bit ids.
            _, first_indices, endpoints = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = ids[first_indices]
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(first_indices))
            while endpoints.size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
                endpoints = root[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch([nodes, nodes[root]], names=["node", "root"])

    hashes = (
        xxhash64(lit(seed), name).alias(f"{name}_hash") for name in ("source", "target")
    )
    # Coalesce to fill each chunk and merge more nodes, so many small files don't add iterations.
    num_partitions = edges.count() // (batches_at_once * _BATCH_ROWS) + 1
    return (
        edges.coalesce(num_partitions)
        .select("source", "target", *hashes)
        .mapInArrow(find_chunk_roots, "node bigint, root bigint")
        .groupBy("node")
        .agg(min_by("root", xxhash64(lit(seed), "root")).alias("root"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("source", "new_source"), "source")
        .join(mapping.toDF("target", "new_target"), "target")
        .selectExpr("new_source AS source", "new_target AS target")
    )


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the node-to-root mapping equivalent to applying ``first`` and then ``second``."""
    joined = first.join(second.toDF("root", "last_root"), "root", "left")
    return joined.selectExpr("node", "coalesce(last_root, root) AS root")
