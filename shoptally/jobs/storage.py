"""Resolve the names in a job's arguments to its event store and count collections."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from shoptally import schemas
from shoptally.sources.collections import AnyCollection, Collection, CountCollections
from shoptally.sources.event_store import EventStore
from shoptally.sources.external import Connector, ExternalCollection, ExternalStore
from shoptally.sources.tables import JSON_LINES, PARQUET, FileFormat

AnyStore = EventStore | ExternalStore


@dataclass(frozen=True)
class Storage:
    """Storage backends for ``events`` and ``results``, each a file format or a connector.

    With files, a namespace is a folder and a table is a subfolder. A connector receives the names
    as the options ``keyspace`` and ``table``, or ``database`` and ``collection``. It also requires
    ``records``, a folder for auxiliary data that is accessible to all executors.
    """

    events: FileFormat | Connector = PARQUET
    results: FileFormat | Connector = JSON_LINES
    records: str | None = None

    def store(self, spark: SparkSession, namespace: str, table: str) -> AnyStore:
        if isinstance(self.events, FileFormat):
            return EventStore(spark, f"{namespace}/{table}", self.events)
        records_path = self._records_of(namespace, table)
        return ExternalStore(
            spark, self.events.at(keyspace=namespace, table=table), records_path
        )

    def collections(
        self, spark: SparkSession, database: str, hourly_name: str, daily_name: str
    ) -> CountCollections:
        if hourly_name.strip("/") == daily_name.strip("/"):
            raise ValueError("the hourly and the daily collection need different names")
        return CountCollections(
            self._collection(spark, database, hourly_name, schemas.HOURLY_COUNT),
            self._collection(spark, database, daily_name, schemas.DAILY_COUNT),
        )

    def _collection(
        self, spark: SparkSession, database: str, name: str, schema: schemas.Columns
    ) -> AnyCollection:
        if isinstance(self.results, FileFormat):
            return Collection(spark, f"{database}/{name}", schema, self.results)
        connector = self.results.at(database=database, collection=name)
        return ExternalCollection(
            spark, connector, schema, self._records_of(database, name)
        )

    def _records_of(self, namespace: str, table: str) -> str:
        if not self.records:
            raise ValueError("a connector needs a shared folder for its records")
        return f"{self.records}/{namespace}/{table}"


DEFAULT_STORAGE = Storage()
