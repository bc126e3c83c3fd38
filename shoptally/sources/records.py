"""Load metadata for a store: rejected data, ledgers, history, erasures and retention cutoffs."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptally import schemas
from shoptally.sources.history import LoadHistory
from shoptally.sources.tables import Table

LEDGER_METRICS = (
    "rows_read",
    "rows_rejected",
    "keys_inserted",
    "keys_replaced",
    "rows_collapsed",
)

_LINEAGE_COLUMNS = {
    "ingest_seq": "bigint",
    "load_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
}
_REJECTED_FILE_SCHEMA = {"file_name": "string", "header": "string", "lines": "bigint"}
_PROCESSED_FILE_SCHEMA = {
    "file_name": "string",
    "rows_read": "bigint",
    "rows_rejected": "bigint",
}


class StoreRecords:
    """The metadata tables of a store, kept in sibling directories."""

    def __init__(self, spark: SparkSession, store_path: str):
        self.quarantine = Quarantine(spark, f"{store_path}_quarantine")
        self.refused_files = DeliveryLog(
            spark, f"{store_path}_refused_files", _REJECTED_FILE_SCHEMA
        )
        self.ledger = Ledger(spark, f"{store_path}_ledger")
        self.finished_files = DeliveryLog(
            spark, f"{store_path}_finished_files", _PROCESSED_FILE_SCHEMA
        )
        self.history = LoadHistory(spark, f"{store_path}_history")
        self.erased_users = Table(
            spark, f"{store_path}_erased_users", {"user_id": "bigint"}
        )
        self.expiries = Table(spark, f"{store_path}_expiries", {"cutoff": "timestamp"})

    def forget_loads(self) -> None:
        """Clear the metadata that a full load invalidates. Erasures are preserved."""
        self.ledger.start_over()
        self.history.start_over()
        for table in (self.finished_files, self.expiries):
            if table.exists():
                table.clear()


class DeliveryLog(Table):
    """A log table with one partition per ``delivery``, which makes reruns idempotent."""

    def __init__(self, spark: SparkSession, path: str, columns: schemas.Columns):
        delivery_cols = {"delivery": "string", "delivery_hash": "string"}
        super().__init__(spark, path, {**columns, **delivery_cols}, ["delivery_hash"])

    def record(self, df: DataFrame, delivery: str) -> None:
        """Overwrite the partition for ``delivery`` with ``df``."""
        self.replace_partition([_hash_name(delivery)], self._labelled(df, delivery))

    def start_over(self, df: DataFrame, delivery: str) -> None:
        """Like ``record``, but also delete all other deliveries."""
        self.overwrite(self._labelled(df, delivery))

    def _labelled(self, df: DataFrame, delivery: str) -> DataFrame:
        delivery_cols = {
            "delivery": lit(delivery),
            "delivery_hash": lit(_hash_name(delivery)),
        }
        # Each input split has only a few of these rows, so rebalance to avoid small files.
        return df.withColumns(delivery_cols).hint("rebalance")


class Quarantine(DeliveryLog):
    """Rejected rows with their rejection reason, lineage and raw text."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, _LINEAGE_COLUMNS | {"reason": "string"} | schemas.EVENT_TEXT
        )

    def _labelled(self, df: DataFrame, delivery: str) -> DataFrame:
        missing_cols = _LINEAGE_COLUMNS.keys() - df.columns
        null_cols = {
            name: lit(None).cast(_LINEAGE_COLUMNS[name]) for name in missing_cols
        }
        return super()._labelled(df.withColumns(null_cols), delivery)


class Ledger:
    """Row count reconciliation per load: ``rows_read`` equals the sum of the other metrics."""

    def __init__(self, spark: SparkSession, path: str):
        columns = dict.fromkeys(("load_id", *LEDGER_METRICS), "bigint") | {
            "finished": "boolean"
        }
        self._entries = Table(spark, path, columns)

    def finished(self) -> DataFrame:
        return self._entries.read().filter("finished").drop("finished")

    def unfinished(self) -> DataFrame:
        started = self._entries.read().filter("NOT finished").drop("finished")
        return started.join(self.finished(), "load_id", "left_anti")

    def begin(self, metrics: DataFrame) -> None:
        self._enter(metrics, finished=False)

    def finish(self, load_ids: list[int]) -> None:
        self._enter(
            self._entries.read().filter(col("load_id").isin(load_ids)), finished=True
        )

    def start_over(self) -> None:
        """Clear the ledger, as required when a full load overwrites the store."""
        if self._entries.exists():
            self._entries.clear()

    def _enter(self, metrics: DataFrame, finished: bool) -> None:
        # One row per load in the commit. Writing a single file makes the append atomic.
        self._entries.append(metrics.withColumn("finished", lit(finished)).coalesce(1))


def _hash_name(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()[:32]
