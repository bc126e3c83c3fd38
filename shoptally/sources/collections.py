"""The two result collections: one document per hour and one per day."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptally import schemas
from shoptally.functions.days import DaySet
from shoptally.session import run_concurrently
from shoptally.sources.external import ExternalCollection
from shoptally.sources.scratch import temporary_table
from shoptally.sources.tables import JSON_LINES, FileFormat, WeeklyTable


class Collection(WeeklyTable):
    """Documents with a ``date1`` field, partitioned by week and stored as JSON Lines by default."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: schemas.Columns,
        file_format: FileFormat = JSON_LINES,
    ):
        sort_columns = [name for name in ("date1", "hour") if name in fields]
        super().__init__(spark, path, fields, sort_columns, file_format)
        self.fields = fields

    def documents(self) -> DataFrame:
        return self.read().select(*self.fields)

    def read_lines(self) -> DataFrame:
        """Read each document's raw text into the ``document`` column."""
        lines = self.spark.read.text(self.path, recursiveFileLookup=True)
        return lines.select(col("value").alias("document"))

    def replace_days(self, documents: DataFrame, days: DaySet) -> None:
        """Overwrite ``days`` with ``documents``, clearing any of those days that have none."""
        self.finish_interrupted_swap()
        retained = self._read_beside(days).select(*self.fields)
        self.replace_weeks(
            retained.unionByName(documents.select(*self.fields)), days.weeks()
        )


AnyCollection = Collection | ExternalCollection


class CountCollections:
    """The hourly and daily collections, written together from one DataFrame of counts.

    ``counts`` has the columns ``grain, date1, hour, user_count`` plus any others that the
    collections declare. It is materialized once, before either collection is modified.
    """

    def __init__(self, hourly: AnyCollection, daily: AnyCollection):
        self.spark = hourly.spark
        self.hourly = hourly
        self.daily = daily

    @classmethod
    def in_folder(
        cls, spark: SparkSession, base_path: str, labels: schemas.Columns | None = None
    ) -> "CountCollections":
        """Use JSON Lines in subfolders ``hourly`` and ``daily``; ``labels`` are leading fields."""
        label_fields = dict(labels or {})
        return cls(
            Collection(
                spark, f"{base_path}/hourly", label_fields | schemas.HOURLY_COUNT
            ),
            Collection(spark, f"{base_path}/daily", label_fields | schemas.DAILY_COUNT),
        )

    def read(self) -> DataFrame:
        """Read both collections as one DataFrame of counts."""
        hourly = self.hourly.documents()
        daily = self.daily.documents()
        labels = [name for name in hourly.columns if name not in schemas.HOURLY_COUNT]
        return (
            hourly.withColumn("grain", lit("hour"))
            .unionByName(
                daily.withColumn("grain", lit("day")), allowMissingColumns=True
            )
            .select(*labels, "grain", *schemas.HOURLY_COUNT)
        )

    def read_lines(self) -> DataFrame:
        """Return ``collection, document`` with the raw text that an importer would read."""
        hourly = self.hourly.read_lines()
        daily = self.daily.read_lines()
        return hourly.select(lit("hourly").alias("collection"), "document").unionByName(
            daily.select(lit("daily").alias("collection"), "document")
        )

    def replace_all(self, counts: DataFrame) -> None:
        """Overwrite both collections with ``counts``."""
        self._publish(
            counts, lambda collection, documents: collection.overwrite(documents)
        )

    def append(self, counts: DataFrame) -> None:
        """Append ``counts`` to both collections. Publishing a day twice creates duplicates."""
        self._publish(
            counts, lambda collection, documents: collection.append(documents)
        )

    def replace_days(self, counts: DataFrame, days: DaySet) -> None:
        """Overwrite ``days`` with ``counts``, leaving other days unchanged."""
        self._publish(
            counts,
            lambda collection, documents: collection.replace_days(documents, days),
        )

    def _publish(
        self, counts: DataFrame, write: Callable[[AnyCollection, DataFrame], None]
    ) -> None:
        with temporary_table(counts) as counts:
            hourly = counts.filter("grain = 'hour'")
            daily = counts.filter("grain = 'day'")
            run_concurrently(
                self.spark,
                lambda: write(self.hourly, hourly),
                lambda: write(self.daily, daily),
            )
