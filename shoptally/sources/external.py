"""Database-backed storage for events and counts, accessed through a Spark connector.

The operator must provide the connector JAR and connection settings, and create the tables.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptally import schemas
from shoptally.functions.calendar import utc_date
from shoptally.functions.days import DaySet
from shoptally.operators.ingest import prepare_for_upsert
from shoptally.sources import folders
from shoptally.sources.records import StoreRecords
from shoptally.sources.tables import Table


@dataclass(frozen=True)
class Connector:
    """A Spark data source with its options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def at(self, **table_options: str) -> "Connector":
        """Return a copy of this connector configured for a specific table."""
        return Connector(self.name, {**self.options, **table_options})

    def read(self, spark: SparkSession, columns: schemas.Columns) -> DataFrame:
        """Read the table and cast its columns to the declared types."""
        df = spark.read.format(self.name).options(**self.options).load()
        return df.select(*(col(name).cast(dtype) for name, dtype in columns.items()))

    def write(self, df: DataFrame, mode: str) -> None:
        df.write.format(self.name).options(**self.options).mode(mode).save()


class ExternalStore:
    """An event store in a database table with the primary key ((year, week), event_time, user_id).

    The database must treat writes as upserts. It can't tell which of two rows in a batch is newer,
    so each batch is deduplicated by key before it is written. The quarantine and other load
    metadata are stored in files with the prefix ``path``.
    """

    def __init__(self, spark: SparkSession, connector: Connector, path: str):
        self.spark = spark
        self.connector = connector
        self.path = path
        self.records = StoreRecords(spark, path)

    def require(self) -> None:
        """Raise the connector's own error if the table doesn't exist."""
        self.read()

    def read(self) -> DataFrame:
        return self.connector.read(self.spark, schemas.STORED_EVENT)

    def read_days(self, days: DaySet) -> DataFrame:
        """Read the given days, using key predicates that a connector can push down."""
        return self.read().filter(days.contain_event())

    def reload(self, events: DataFrame, version: Sequence[str]) -> None:
        self.connector.write(
            prepare_for_upsert(events, version, schemas.STORED_EVENT), "overwrite"
        )

    def upsert(self, events: DataFrame, version: Sequence[str]) -> DaySet:
        self.connector.write(
            prepare_for_upsert(events, version, schemas.STORED_EVENT), "append"
        )
        return DaySet.of(events, utc_date())


class ExternalCollection:
    """A database collection of documents dated by ``date1``, with the write API of ``Collection``.

    Spark can't delete individual documents, so replacing days rewrites the whole collection (at
    most 24 documents per day). The new content is first staged under ``path``. Until the database
    write completes, reads use the staged copy and the next write retries the rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        connector: Connector,
        fields: schemas.Columns,
        path: str,
    ):
        self.spark = spark
        self.connector = connector
        self.fields = fields
        self.path = path
        self._copy = Table(spark, f"{path}/copy", fields)

    def documents(self) -> DataFrame:
        if self._open_rewrite():
            return self._copy.read()
        # Pass an explicit schema, since none can be inferred from an empty collection.
        reader = self.spark.read.format(self.connector.name).schema(
            schemas.ddl(self.fields)
        )
        return reader.options(**self.connector.options).load()

    def overwrite(self, documents: DataFrame) -> None:
        self.connector.write(documents.select(*self.fields), "overwrite")
        if rewrite_id := self._open_rewrite():
            folders.touch(self.spark, f"{self.path}/sent-{rewrite_id}")

    def append(self, documents: DataFrame) -> None:
        self._finish_rewrite()
        self.connector.write(documents.select(*self.fields), "append")

    def replace_days(self, documents: DataFrame, days: DaySet) -> None:
        self._finish_rewrite()
        unchanged = self.documents().filter(~days.contain_date("date1"))
        self._copy.overwrite(unchanged.unionByName(documents.select(*self.fields)))
        folders.touch(self.spark, f"{self.path}/saved-{self._rewrites() + 1}")
        self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        if self._open_rewrite():
            self.overwrite(self._copy.read())

    def _rewrites(self) -> int:
        return len(folders.entries(self.spark, self.path, "saved-*"))

    def _open_rewrite(self) -> int:
        """Return the ID of the staged rewrite not yet fully written to the database, or 0."""
        latest_id = self._rewrites()
        return (
            0
            if folders.exists(self.spark, f"{self.path}/sent-{latest_id}")
            else latest_id
        )
