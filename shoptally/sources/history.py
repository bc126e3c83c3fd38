"""Version history of a store's keys, used to roll back loads."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from shoptally import schemas
from shoptally.functions.days import DaySet
from shoptally.operators.joins import join_lookup
from shoptally.schemas import EVENT_KEY
from shoptally.sources.scratch import temporary_table
from shoptally.sources.tables import Table, WeeklyTable

_LINEAGE_COLUMNS = {"ingest_seq": "bigint", "load_id": "bigint"}


class LoadHistory:
    """Tracks every loaded row in ``versions``, plus each replaced baseline row with null lineage.

    Loads and rollbacks only append to the history, so both are safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = WeeklyTable(
            spark, f"{path}/versions", schemas.EVENT | _LINEAGE_COLUMNS, EVENT_KEY
        )
        self.withdrawn = Table(spark, f"{path}/withdrawn", {"load_id": "bigint"})

    def begin(self) -> None:
        """Enable history tracking. Subsequent loads need ``ingest_seq`` and ``load_id``."""
        self.versions.mark("_SUCCESS")

    def is_kept(self) -> bool:
        return self.versions.exists()

    def start_over(self) -> None:
        """Clear the history, as required when a full load overwrites the store."""
        if self.is_kept():
            self.versions.clear()
            self.withdrawn.clear()

    @contextmanager
    def enter(
        self, events: DataFrame, stored: DataFrame, days: DaySet
    ) -> Iterator[DataFrame]:
        """Record ``events`` before they replace ``stored`` rows; yield their keys' active versions.

        The yielded DataFrame is only valid inside the ``with`` block.
        """
        if not _LINEAGE_COLUMNS.keys() <= set(events.columns):
            raise ValueError("a store that keeps a history takes only numbered files")
        self.versions.finish_interrupted_swap()
        key = list(EVENT_KEY)
        history = self.versions.read_days(days)
        incoming_keys = events.select(key).distinct()
        tracked_keys = history.select(key).distinct()
        # Record baseline rows first: once a key has any version, its stored row is skipped.
        self._note_earlier(stored, incoming_keys.join(tracked_keys, key, "left_anti"))
        self._note_loaded(events.select(*schemas.EVENT, *_LINEAGE_COLUMNS), days)
        with (
            temporary_table(
                tracked_keys.join(incoming_keys, key, "left_semi")
            ) as matched_keys,
            temporary_table(
                join_lookup(history, matched_keys, key, "left_semi")
            ) as previous,
        ):
            yield self.standing(
                self.versions.read_appended(days, history).unionByName(previous)
            )

    def standing(self, versions: DataFrame) -> DataFrame:
        """Return the ``versions`` whose load hasn't been rolled back."""
        return join_lookup(versions, self.withdrawn.read(), ["load_id"], "left_anti")

    def _note_earlier(self, stored: DataFrame, untracked_keys: DataFrame) -> None:
        """Record the stored rows for ``untracked_keys`` as baseline versions.

        Most incoming keys are new, so the few that replace a row are found by joining keys only.
        """
        key = list(EVENT_KEY)
        null_lineage = (f"bigint(NULL) {name}" for name in _LINEAGE_COLUMNS)
        with temporary_table(
            stored.select(key).join(untracked_keys, key, "left_semi")
        ) as replaced:
            baseline = join_lookup(stored, replaced, key, "left_semi")
            self.versions.append(baseline.selectExpr(*schemas.EVENT, *null_lineage))

    def _note_loaded(self, events: DataFrame, days: DaySet) -> None:
        """Append ``events`` to the history, skipping duplicates.

        Rows with a unique ``ingest_seq`` can't be duplicates, so they need no shuffle.
        """
        seq = zeroifnull("ingest_seq").alias("number")
        all_seqs = events.select(seq).union(self.versions.read_days(days).select(seq))
        duplicates = (
            all_seqs.groupBy("number").count().filter("count > 1").select("number")
        )
        with_seq = events.select("*", seq)
        with temporary_table(duplicates) as dup_seqs:
            unique = join_lookup(with_seq, dup_seqs, ["number"], "left_anti")
            self.versions.append(unique, gathered=True)
            candidates = join_lookup(with_seq, dup_seqs, ["number"], "left_semi").drop(
                "number"
            )
            self.versions.append_missing(candidates, [*EVENT_KEY, "ingest_seq"], days)
