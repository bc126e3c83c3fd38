"""Near-duplicate detection using MinHash LSH buckets and star-shaped candidate edges.

Documents with identical word sequences collapse into one node. Two passes avoid an all-pairs
comparison within each bucket:

1. Each bucket forms a star centred on the member with the most collisions, which tends to be the
   original document. A node is compared only with the centre it shares the most buckets with.
2. A bucket whose members now belong to one component is resolved. In the other buckets, each member
   outside the largest component becomes the centre of its own star. An exact bound prunes the edges
   that can't reach the threshold, and the rest are verified.

The resulting components match those of an all-pairs comparison within every bucket. Every edge is
verified against the full shingle sets.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    mode,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoptally.llm.batches import small_batches
from shoptally.llm.groups import (
    explode_salts,
    salted_join,
    select_one_row_per_key,
    hash_salt,
)
from shoptally.llm.minhash import (
    BITMAP_WORDS,
    Banding,
    parity_bitmap,
    shingle_hashes,
    build_shingles,
    split_words,
)
from shoptally.llm.text import select_id_and_text
from shoptally.operators.components import connected_components
from shoptally.operators.joins import broadcast_if_small
from shoptally.sources.scratch import materialize, temporary_folder

# Approximate maximum number of centres, and of members, that one task compares for a bucket.
TILE_SIDE = 512

_SIGNATURES = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "buckets": pa.list_(pa.int64()),
    }
)
_CANDIDATES = pa.schema(
    {
        "node": pa.int64(),
        "text": pa.binary(),
        "size": pa.int64(),
        "bitmap": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``percent``.

    With 64 bands of 8 rows, the LSH false negative probability is 8e-6 at exactly 80 percent
    similarity and 1e-9 at 85 percent. A lower ``percent`` needs fewer rows per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    rows: int = 8


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for each row.

    Text is split on ASCII whitespace with A to Z lowercased, and a text with too few words forms a
    single shingle. ``component_id`` is the minimum id in the connected component, and that document
    is marked ``kept``. Null or blank text has no shingles and no edges. Rows that share an id each
    get a result, and rows with a null id are excluded.
    """
    spark = docs.sparkSession
    texts = (
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .withColumn("text", expr("binary(text)"))
    )
    with small_batches(spark), temporary_folder(spark, "near-dedup") as folder:
        signatures = texts.mapInArrow(
            partial(_compute_signatures, likeness), from_arrow_schema(_SIGNATURES)
        )
        signatures = materialize(signatures, folder)
        nodes = materialize(_build_nodes(signatures), folder)
        members = materialize(_find_colliding_nodes(nodes, folder), folder)
        candidates = materialize(_select_candidates(texts, members, likeness), folder)

        edges = _verify_edges(
            _select_best_centres(members, folder), candidates, likeness, folder
        )
        components = connected_components(edges)
        cross_edges = _find_cross_component_edges(
            members, components, candidates, likeness, folder
        )
        extra_edges = _verify_edges(cross_edges, candidates, likeness, folder)
        if not extra_edges.isEmpty():
            components = connected_components(edges.union(extra_edges))

        component = coalesce("component", "node")
        component = when(col("n_shingles") > 0, component).otherwise(col("doc_id"))
        return materialize(
            salted_join(
                signatures.drop("buckets"),
                nodes.drop("buckets"),
                "digest",
                "copies",
                "doc_id",
            )
            .join(components, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", col("doc_id") == col("component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row, the one with the minimum id, per ``find_near_duplicates`` cluster."""
    canonical_ids = find_near_duplicates(docs, likeness).where("kept").select("doc_id")
    return select_one_row_per_key(docs, [col("doc_id")], canonical_ids)


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Collapse documents with identical word sequences into one node."""
    return signatures.groupBy("digest").agg(
        F.min("doc_id").alias("node"),
        count("*").alias("copies"),
        any_value("buckets").alias("buckets"),
    )


def _find_colliding_nodes(nodes: DataFrame, folder: str) -> DataFrame:
    """Return each colliding ``node`` with its shared ``buckets`` and total ``collisions``."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().where("count > 1"), folder
    )
    return (
        salted_join(entries, shared_buckets, "bucket", "count", "node")
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("collisions")
        )
    )


def _select_candidates(
    texts: DataFrame, members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Select the texts that may need comparing, so the full corpus is joined only once."""
    return (
        texts.withColumnRenamed("doc_id", "node")
        .join(broadcast_if_small(members.select("node")), "node", "left_semi")
        .distinct()
        .mapInArrow(partial(_with_bitmaps, likeness), from_arrow_schema(_CANDIDATES))
    )


def _select_best_centres(members: DataFrame, folder: str) -> DataFrame:
    """Return at most one ``centre, node`` edge per node, to its most frequent centre."""
    entries = members.select("node", "collisions", explode("buckets").alias("bucket"))
    centres = entries.groupBy("bucket").agg(
        F.max(struct("collisions", "node")).node.alias("centre"),
        count("*").alias("members"),
    )
    return (
        salted_join(entries, materialize(centres, folder), "bucket", "members", "node")
        .where("node != centre")
        .groupBy("node")
        .agg(mode("centre", deterministic=True).alias("centre"))
    )


def _find_cross_component_edges(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
    folder: str,
) -> DataFrame:
    """Return the ``centre, node`` pairs that share a bucket and could merge two components."""
    entries = members.join(components, "node", "left").selectExpr(
        "node", "coalesce(component, node) AS component", "explode(buckets) AS bucket"
    )
    unresolved_buckets = (
        entries.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).component.alias("largest"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .where("outsiders > 0")
    )
    entries = materialize(
        salted_join(
            entries,
            materialize(unresolved_buckets, folder),
            "bucket",
            "members",
            "node",
        )
        .join(candidates.drop("text"), "node")
        .withColumn("is_outsider", col("component") != col("largest")),
        folder,
    )
    row_tiles, column_tiles = (
        ceil(col(side) / TILE_SIDE) for side in ("outsiders", "members")
    )
    centres = entries.where("is_outsider").withColumn(
        "row", hash_salt("node", row_tiles)
    )
    centres = centres.withColumn("column", explode_salts(column_tiles))
    leaves = entries.withColumn("column", hash_salt("node", column_tiles))
    leaves = leaves.withColumn("row", explode_salts(row_tiles))
    return (
        centres.alias("centre")
        .join(leaves.alias("leaf"), ["bucket", "row", "column"])
        .where("centre.component != leaf.component")
        .where("NOT leaf.is_outsider OR centre.node < leaf.node")
        .where(_may_be_similar("centre", "leaf", likeness.percent))
        .selectExpr("centre.node AS centre", "leaf.node")
        .distinct()
    )


def _may_be_similar(left: str, right: str, percent: int) -> Column:
    """Build a filter that rejects a pair only if sizes or bitmaps prove it is below ``percent``."""
    differing_bits = " + ".join(
        f"bit_count({left}.bitmap[{word}] ^ {right}.bitmap[{word}])"
        for word in range(BITMAP_WORDS)
    )
    max_diff = f"({100 - percent} * ({left}.size + {right}.size) DIV {100 + percent})"
    return expr(
        f"abs({left}.size - {right}.size) <= {max_diff} AND {differing_bits} <= {max_diff}"
    )


def _verify_edges(
    edges: DataFrame, candidates: DataFrame, likeness: SimilarityConfig, folder: str
) -> DataFrame:
    """Return the ``centre, node`` edges that meet the threshold, as ``source, target``."""
    edges = materialize(edges, folder)
    texts = candidates.select("node", "text")
    centres = (
        edges.groupBy("centre")
        .count()
        .join(texts.toDF("centre", "centre_text"), "centre")
    )
    pairs = salted_join(
        edges.join(texts, "node"),
        materialize(centres, folder),
        "centre",
        "count",
        "node",
    )
    verified = pairs.mapInArrow(
        partial(_verify_similarity, likeness), "source bigint, target bigint"
    )
    return materialize(verified, folder)


def _compute_signatures(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    banding = Banding(likeness.bands, likeness.rows)
    for batch in batches:
        digests, sizes, buckets = [], [], []
        for text in batch["text"]:
            words = split_words(text.as_py())
            hashes = shingle_hashes(words, likeness.shingle_words)
            digests.append(hashlib.blake2b(b" ".join(words), digest_size=20).digest())
            sizes.append(len(hashes))
            buckets.append(banding.buckets(hashes))
        yield pa.record_batch([batch["doc_id"], digests, sizes, buckets], _SIGNATURES)


def _with_bitmaps(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, bitmaps = [], []
        for text in batch["text"]:
            hashes = shingle_hashes(split_words(text.as_py()), likeness.shingle_words)
            sizes.append(len(hashes))
            bitmaps.append(parity_bitmap(hashes))
        yield pa.record_batch(
            [batch["node"], batch["text"], sizes, bitmaps], _CANDIDATES
        )


def _verify_similarity(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_shingles(text: pa.BinaryScalar) -> set:
        return build_shingles(split_words(text.as_py()), likeness.shingle_words)

    last_centre_text, centre = None, set()
    for batch in batches:
        mask = []
        for centre_text, text in zip(batch["centre_text"], batch["text"]):
            if centre_text != last_centre_text:
                last_centre_text = centre_text
                centre = to_shingles(centre_text)
            leaf = to_shingles(text)
            overlap = len(centre & leaf)
            mask.append(
                100 * overlap
                >= likeness.percent * (len(centre) + len(leaf) - overlap)
                > 0
            )
        edges = batch.select(["centre", "node"]).rename_columns(["source", "target"])
        yield edges.filter(pa.array(mask, pa.bool_()))
