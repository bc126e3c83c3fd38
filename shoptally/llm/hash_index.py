"""An extendible hash index of texts on shared storage (Fagin et al., 1979), using only DataFrames.

Each text is keyed by a 63-bit hash. A bucket holds the keys with a given prefix, and its id is that
prefix with a leading 1 bit: bucket 1 holds all keys, and bucket b splits into 2b and 2b + 1. The
directory maps every prefix of the maximum length in use (the global depth) to its bucket, and
doubles when that depth increases.

Each insert creates a generation. It writes the buckets that it modifies or splits, followed by a
directory recording which generation holds each bucket. Files are immutable, so an interrupted
insert leaves the index unchanged. Concurrent writers are not supported.

A bucket has one row per document. A *head* row stores the text, and rows with identical text
reference it. Heads that share a key form its collision chain. A hot key is salted across several
pages, each in a separate task with its own head; those heads are compared again at read time.
"""

import math
from collections.abc import Set
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    nvl2,
    octet_length,
    posexplode,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from shoptally.llm.groups import compute_salt_counts, hash_salt
from shoptally.session import shuffle_partitions
from shoptally.sources.folders import entries, exists
from shoptally.sources.scratch import temporary_table

KEY_BITS = 63
BUCKET_BYTES = 16 * 2**20

# Caps the size of the broadcast directory. Beyond this depth, buckets grow and their tasks spill.
MAX_DEPTH = 20

_ROW_BYTES = 24
_ENTRY_SCHEMA = "key bigint, doc_id bigint, head_id bigint, paged boolean, text string, text_sha256 string"


def grow_directory(overfull: Set[int]) -> list[int]:
    """Double the directory until no slot maps to an overfull bucket; return each slot's bucket."""
    slots = [1]
    while not overfull.isdisjoint(slots):
        slots = [
            2 * bucket + bit if bucket in overfull else bucket
            for bucket in slots
            for bit in (0, 1)
        ]
    return slots


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored at ``path``. Fewer ``key_bits`` give longer chains but equal results."""

    spark: SparkSession
    path: str
    bucket_bytes: int = BUCKET_BYTES
    key_bits: int = KEY_BITS

    def insert(self, docs: DataFrame) -> None:
        """Insert ``doc_id, text`` rows. Both columns must be non-null."""
        key = shiftrightunsigned(xxhash64("text"), 64 - self.key_bits)
        new_entries = docs.select(
            shiftleft(key, KEY_BITS - self.key_bits).alias("key"), *docs.columns
        )
        stored_entries, bucket_generations = self._entries(), self.buckets()
        all_entries = new_entries.unionByName(stored_entries, allowMissingColumns=True)
        generation = max(self._generations(), default=0) + 1
        folder = self._folder(generation)
        with temporary_table(_estimate_bytes_by_key(all_entries)) as key_stats:
            already_split = {
                bucket >> shift
                for bucket in bucket_generations
                for shift in range(1, bucket.bit_length())
            }
            slots = grow_directory(already_split | self._overfull(key_stats))
            new_keys = self._located(key_stats.filter("is_new"), slots)
            modified_buckets = {
                row.bucket for row in new_keys.select("bucket").distinct().collect()
            }
            unchanged_buckets = {
                bucket: bucket_generations[bucket]
                for bucket in bucket_generations.keys() & set(slots) - modified_buckets
            }
            entries_to_rewrite = self._entries(
                {
                    b: gen
                    for b, gen in bucket_generations.items()
                    if b not in unchanged_buckets
                }
            )
            pending_entries = new_entries.unionByName(
                entries_to_rewrite, allowMissingColumns=True
            )
            chained_entries = self._chained(
                self._located(pending_entries, slots), key_stats, len(set(slots))
            )
            chained_entries.write.partitionBy("bucket").parquet(
                folder, compression="zstd"
            )
        bucket_generations = [
            unchanged_buckets.get(bucket, generation) for bucket in slots
        ]
        directory = self._table(bucket=slots, generation=bucket_generations)
        directory.write.parquet(f"{folder}/directory")

    def groups(self) -> DataFrame:
        """Return each row's duplicate group as ``doc_id, keep_id, group_size, text_sha256``."""
        stored_entries = self._entries()
        head_cols = ["key", "head_id"]
        head_stats = stored_entries.groupBy(*head_cols).agg(
            F.max("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
            F.max("text_sha256").alias("text_sha256"),
        )
        paged_heads = (
            stored_entries.filter("paged AND text IS NOT NULL")
            .select(*head_cols, "text")
            .distinct()
        )
        text_window = Window.partitionBy(
            "key", "text", nvl2("text", lit(None), "head_id")
        )
        group_stats = head_stats.join(paged_heads, head_cols, "left").select(
            *head_cols,
            F.max("keep_id").over(text_window).alias("keep_id"),
            F.sum("group_size").over(text_window).alias("group_size"),
            "text_sha256",
        )
        return (
            stored_entries.select(*head_cols, "doc_id")
            .join(group_stats, head_cols)
            .drop(*head_cols)
        )

    def buckets(self) -> dict[int, int]:
        """Return the bucket-to-generation mapping from the latest committed directory."""
        for generation in sorted(self._generations(), reverse=True):
            folder = f"{self._folder(generation)}/directory"
            if exists(self.spark, f"{folder}/_SUCCESS"):
                return dict(self.spark.read.parquet(folder).drop("slot").collect())
        return {}

    def _overfull(self, key_stats: DataFrame) -> set[int]:
        """Return the buckets, at any depth, that exceed capacity and have multiple keys to split."""
        total_bytes = key_stats.select(zeroifnull(F.sum("bytes"))).first()[0]
        # Keys are uniformly distributed, so a few levels beyond the average required depth suffice.
        depth = min(
            math.ceil(total_bytes / self.bucket_bytes).bit_length() + 2, MAX_DEPTH - 1
        )
        leaf_bucket = shiftright("key", KEY_BITS - depth) + 2**depth
        enclosing_buckets = array(
            *(shiftright("deepest", shift) for shift in range(depth + 1))
        )
        overfull = (
            key_stats.groupBy(leaf_bucket.alias("deepest"))
            .agg(F.sum("bytes").alias("bytes"), count("*").alias("keys"))
            .withColumn("bucket", explode(enclosing_buckets))
            .groupBy("bucket")
            .agg(
                ((F.sum("bytes") > self.bucket_bytes) & (F.sum("keys") > 1)).alias(
                    "overfull"
                )
            )
            .filter("overfull")
        )
        return {row.bucket for row in overfull.collect()}

    def _located(self, df: DataFrame, slots: list[int]) -> DataFrame:
        """Add each key's ``bucket`` and ``owner`` (the bucket's index in key order)."""
        bucket_indices = {
            bucket: index for index, bucket in enumerate(dict.fromkeys(slots))
        }
        directory = self._table(
            bucket=slots, owner=[bucket_indices[bucket] for bucket in slots]
        )
        slot = shiftright("key", KEY_BITS - (len(slots).bit_length() - 1))
        return df.withColumn("slot", slot).join(broadcast(directory), "slot", "left")

    def _chained(
        self, df: DataFrame, key_stats: DataFrame, num_buckets: int
    ) -> DataFrame:
        """Repartition rows by bucket, salting hot keys, and link each new row to a head row."""
        num_partitions = max(num_buckets, shuffle_partitions(self.spark))
        salt = zeroifnull(hash_salt("doc_id", col("salts")))
        text_window = Window.partitionBy("task", "bucket", "key", "text")
        stored_head, new_head = (
            F.max(name).over(text_window) for name in ("head_id", "doc_id")
        )
        return (
            df.join(compute_salt_counts(key_stats, "key", "rows"), "key", "left")
            .withColumn("task", (col("owner") + salt) % num_partitions)
            .withColumn("paged", expr("paged IS TRUE OR salts IS NOT NULL"))
            .repartitionById(num_partitions, "task")
            .withColumn("head_id", coalesce("head_id", stored_head, new_head))
            .withColumn("text", when(col("doc_id") == col("head_id"), col("text")))
            .select("bucket", "key", "doc_id", "head_id", "paged", "text")
            .withColumn("text_sha256", sha2("text", 256))
        )

    def _entries(self, bucket_generations: dict[int, int] | None = None) -> DataFrame:
        """Read the rows of the given buckets (all by default). Empty buckets have no folder."""
        bucket_generations = (
            self.buckets() if bucket_generations is None else bucket_generations
        )
        folders = [
            f"{self._folder(generation)}/{name}"
            for generation in set(bucket_generations.values())
            for name in entries(self.spark, self._folder(generation), "bucket=*")
            if bucket_generations.get(int(name.removeprefix("bucket="))) == generation
        ]
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*folders)

    def _table(self, **columns: list[int]) -> DataFrame:
        """Build a ``slot``-indexed table from lists, via string literals to avoid Python workers."""
        arrays = (
            split(lit(",".join(map(str, values))), ",").cast("array<int>").alias(name)
            for name, values in columns.items()
        )
        indexed_rows = posexplode(arrays_zip(*arrays)).alias("slot", "row")
        return (
            self.spark.range(1, numPartitions=1)
            .select(indexed_rows)
            .select("slot", "row.*")
        )

    def _generations(self) -> list[int]:
        names = entries(self.spark, self.path, "generation-*")
        return [int(name.removeprefix("generation-")) for name in names]

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation-{generation}"


def _estimate_bytes_by_key(df: DataFrame) -> DataFrame:
    """Estimate each key's storage size as one copy of its text plus a fixed per-row overhead."""
    return df.groupBy("key").agg(
        count("*").alias("rows"),
        (F.max(octet_length("text")) + _ROW_BYTES * count("*")).alias("bytes"),
        bool_or(col("head_id").isNull()).alias("is_new"),
    )
