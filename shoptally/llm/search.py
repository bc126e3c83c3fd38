"""Exact top-k inner product search using a pivot table (Micó, Oncina and Vidal, 1994).

Distances from each vector to a set of pivots are precomputed. By the triangle inequality, the
distance between a query q and a vector x is at least the difference of their distances to any
pivot. Since 2 q.x = |q|² + |x|² - |q - x|², the largest such difference gives an upper bound on
the score. Candidates are scored in descending order of that bound until it falls below the k-th
best score.

Queries and candidates are partitioned into tiles of bounded size, and the per-tile results are
merged. Pruning depends on the data: it skips nearly all candidates for clustered vectors, but few
for vectors spread uniformly over many dimensions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoptally.llm.batches import to_list_array, list_lengths
from shoptally.llm.groups import explode_salts, hash_salt
from shoptally.llm.samples import bounded_sample
from shoptally.operators.keyed import top_per_key
from shoptally.session import shuffle_partitions
from shoptally.sources.scratch import materialize

PIVOTS = 32
PIVOT_SAMPLE = 4096
TILE_CANDIDATES = 8192
TILE_QUERIES = 1024

# Below this squared norm, every inner product fits in 64 bits.
MAX_SQUARED_LENGTH = 2.0**62

# Relative tolerance used to relax the bounds, well above float32 rounding error.
_TOLERANCE = 1e-6

_MAX_STEP = 2048

_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: Column, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it is null, non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(embedding, quantize_component)


@dataclass(frozen=True)
class PivotTable:
    """A materialized index of ``vec_id, vector, distances``, with one distance per pivot."""

    rows: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = PIVOTS,
        pivot_sample_size: int = PIVOT_SAMPLE,
    ) -> "PivotTable":
        """Index ``vec_id, vector`` rows, selecting pivots from at most ``pivot_sample_size`` rows.

        Vectors contain integers, and shorter ones are treated as zero-padded. A row is dropped if
        its id, vector or any component is null, or if its scores could overflow 64 bits. Rows are
        deduplicated by id, keeping the vector that sorts first.
        """
        squared_norm = expr(
            "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
        )
        typed = vectors.select(
            col("vec_id").cast("long"), col("vector").cast("array<long>")
        )
        valid = typed.where(
            col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_LENGTH)
        )
        sample = bounded_sample(valid, "vec_id", pivot_sample_size).toArrow()
        pivot_vectors = select_farthest_pivots(
            _to_padded_matrix(sample["vector"].combine_chunks()), pivots
        )
        deduplicated = top_per_key(valid, ["vec_id"], [col("vector")], 1).drop(
            "position"
        )
        schema = "vec_id bigint, vector array<bigint>, distances array<float>"
        return cls(
            materialize(
                deduplicated.mapInArrow(partial(_with_distances, pivot_vectors), schema)
            )
        )

    def top_k(
        self,
        is_query: Column,
        k: int,
        queries_per_tile: int = TILE_QUERIES,
        candidates_per_tile: int = TILE_CANDIDATES,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the top ``k`` matches of each query row.

        Self-matches are excluded and ties are broken by ascending id. A query with fewer than ``k``
        candidates returns all of them.
        """
        candidate_count, query_count = self.rows.select(
            count("*"), count_if(is_query)
        ).first()
        grid_rows = max(math.ceil(query_count / queries_per_tile), 1)
        grid_columns = max(math.ceil(candidate_count / candidates_per_tile), 1)
        num_partitions = min(
            grid_rows * grid_columns, shuffle_partitions(self.rows.sparkSession)
        )

        def group_by_tile(
            df: DataFrame, tile_row: Column, tile_column: Column
        ) -> GroupedData:
            tiled = df.withColumn("row", tile_row).withColumn("column", tile_column)
            partition_id = expr(
                f"int((bigint(row) * {grid_columns} + column) % {num_partitions})"
            )
            partitioned = tiled.withColumn("task", partition_id).repartitionById(
                num_partitions, "task"
            )
            return partitioned.groupBy("task", "row", "column")

        queries = group_by_tile(
            self.rows.where(is_query),
            hash_salt("vec_id", grid_rows),
            explode_salts(grid_columns),
        )
        candidates = group_by_tile(
            self.rows, explode_salts(grid_rows), hash_salt("vec_id", grid_columns)
        )
        matches = queries.cogroup(candidates).applyInArrow(
            lambda left, right: _search_top_k(left, right, k),
            from_arrow_schema(_MATCHES_SCHEMA),
        )
        top_matches = top_per_key(
            matches, ["query_id"], [desc("score"), asc("vec_id")], k
        )
        return top_matches.selectExpr("query_id", "position AS rank", "vec_id", "score")


def select_farthest_pivots(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting with the origin."""
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.inf
    while len(points) and len(pivots) < num_pivots:
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
        pivots.append(points[np.argmax(min_distances)].astype(float))
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    pivots = np.pad(pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])])
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], 1, dtype="f4"
    )


class Tile:
    """Candidates held in memory by one task. ``scored`` counts the inner products computed."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self.ids, self.scored = ids, 0
        # Use the narrowest dtype to speed up random access to candidates.
        self.vectors = vectors.astype(
            np.min_scalar_type(-np.abs(vectors).max(initial=0) - 1)
        )
        self.by_pivot = np.ascontiguousarray(distances.T)
        self.squared_lengths = np.square(vectors, dtype=float).sum(axis=1)
        self.longest_distance = float(distances.max())
        self.gaps = np.empty_like(self.by_pivot)

    def best(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates, excluding ``query_id``."""
        upper_bounds = self._score_ceilings(query, distances)
        pending = np.argsort(-upper_bounds)
        pending = pending[self.ids[pending] != query_id]
        query = query.astype(self._exact_type(query))
        ids = scores = np.empty(0, np.int64)
        threshold, batch_size = -np.inf, 4 * k
        while len(pending) and upper_bounds[pending[0]] >= threshold:
            indices = pending[:batch_size]
            pending = pending[batch_size:]
            indices = indices[upper_bounds[indices] >= threshold]
            vectors = self.vectors.take(indices, axis=0).astype(query.dtype)
            new_scores = (vectors @ query).astype(np.int64)
            meets_threshold = new_scores >= threshold
            ids = np.concatenate([ids, self.ids[indices[meets_threshold]]])
            scores = np.concatenate([scores, new_scores[meets_threshold]])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            threshold = scores[-1] if len(scores) == k else threshold
            self.scored, batch_size = self.scored + len(indices), min(
                4 * batch_size, _MAX_STEP
            )
        return ids, scores

    def _exact_type(self, query: np.ndarray) -> type:
        """Return the fastest dtype in which every partial sum of an inner product is exact."""
        max_score = math.sqrt(
            self.squared_lengths.max() * np.square(query, dtype=float).sum()
        )
        return (
            np.float32
            if max_score < 2**23
            else np.float64 if max_score < 2**52 else np.int64
        )

    def _score_ceilings(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        np.subtract(self.by_pivot, distances[:, None], out=self.gaps)
        min_distance = np.abs(self.gaps, out=self.gaps).max(axis=0).astype(float)
        error_margin = _TOLERANCE * (self.longest_distance + float(distances.max()))
        min_distance = np.maximum(min_distance - error_margin, 0)
        squared_norm_sums = (
            self.squared_lengths + np.square(query, dtype=float).sum()
        ) * (1 + _TOLERANCE)
        return (squared_norm_sums - min_distance**2) / 2


def _to_padded_matrix(lists: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    lengths = list_lengths(lists)
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _with_distances(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = pivot_distances(
            _to_padded_matrix(batch["vector"], pivots.shape[1]), pivots
        )
        distance_lists = to_list_array(
            distances.ravel(), np.full(len(batch), len(pivots))
        )
        yield batch.append_column("distances", distance_lists)


def _search_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not (len(queries) and len(candidates) and k > 0):
        return _MATCHES_SCHEMA.empty_table()
    width = max(list_lengths(table["vector"]).max() for table in (queries, candidates))

    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = table["vector"].combine_chunks()
        distances = table["distances"].combine_chunks()
        return (
            table["vec_id"].to_numpy(),
            _to_padded_matrix(vectors, width),
            _to_padded_matrix(distances),
        )

    tile = Tile(*to_arrays(candidates))
    ids, scores = zip(*(tile.best(*query, k) for query in zip(*to_arrays(queries))))
    query_ids = np.repeat(
        queries["vec_id"].to_numpy(), [len(match_ids) for match_ids in ids]
    )
    return pa.table(
        [query_ids, np.concatenate(ids), np.concatenate(scores)], schema=_MATCHES_SCHEMA
    )
