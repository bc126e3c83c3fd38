"""File-based tables with explicit schemas, modified through Spark's DataFrameWriter.

Concurrent writes to the same table are not supported.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, expr, struct, unix_date

from shoptally import schemas
from shoptally.functions.calendar import partition_columns, partition_for_day, utc_date
from shoptally.functions.days import DaySet, in_weeks
from shoptally.operators.keyed import rows_missing_from
from shoptally.session import run_concurrently
from shoptally.sources import folders


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its reader and writer options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json")

# Adds a boolean ``unwanted`` column that flags the rows to delete.
RowMarker = Callable[[DataFrame], DataFrame]

# Where Spark stages the files of a dynamic partition overwrite until it commits them.
_STAGING_GLOB = ".spark-staging-*"
_DATA_GLOB = "[!_.]*"

# Session tokens dominate table size and compress poorly with Spark's default codec.
_WRITER_DEFAULTS = {"parquet": {"compression": "zstd"}}


class InterruptedWrite(RuntimeError):
    """Raised when a table is read while a partition overwrite is not fully committed."""


class Table:
    """A directory of data files, optionally partitioned into ``column=value`` subdirectories.

    Pass ``gathered=True`` when the DataFrame is already partitioned for writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schemas.Columns,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns
        self.partition_by = tuple(partition_by)
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether the table has data files or an empty write has completed."""
        return bool(
            folders.entries(
                self.spark, self.path, f"{{_SUCCESS,{_DATA_GLOB},{_STAGING_GLOB}}}"
            )
        )

    def read(self) -> DataFrame:
        """Read all rows (none before the first write). Raise if a commit is incomplete."""
        return self.read_partitions([()])

    def read_partitions(self, partitions: Iterable[Sequence[object]]) -> DataFrame:
        """Read partitions by their leading column values, without listing any others."""
        if self._unfinished_swaps():
            raise InterruptedWrite(
                f"a write to {self.path} hasn't finished; run it again"
            )
        paths = [
            p
            for p in map(self._partition_path, partitions)
            if folders.exists(self.spark, p)
        ]
        if not paths:
            return self._no_rows()
        return (
            self._load(paths)
            if paths == [self.path]
            else self._load(paths, basePath=self.path)
        )

    def overwrite(self, df: DataFrame, gathered: bool = False) -> None:
        """Replace all rows. Raise if the directory contains anything that isn't table data."""
        self._require_only_data(self.path)
        self._save(self._arranged(df, gathered), "overwrite")

    def append(self, df: DataFrame, gathered: bool = False) -> None:
        self._save(self._arranged(df, gathered), "append")

    def replace_partitions(self, df: DataFrame, gathered: bool = False) -> None:
        """Dynamically overwrite the partitions present in ``df``, which may read from this table.

        Spark stages the new files and commits them only after every task has succeeded.
        """
        self._save(self._arranged(df, gathered), "overwrite", only_touched=True)

    def replace_partition(self, values: Sequence[object], df: DataFrame) -> None:
        """Overwrite a single partition with ``df``, even if ``df`` is empty."""
        schema = {
            col: dtype
            for col, dtype in self.columns.items()
            if col not in self.partition_by
        }
        Table(
            self.spark, self._partition_path(values), schema, (), self.file_format
        ).overwrite(df)

    def clear(self) -> None:
        self.overwrite(self._no_rows())

    def clear_partitions(self, partitions: Iterable[Sequence[object]]) -> None:
        """Delete the data files of the partitions with these leading column values."""
        paths = map(self._partition_path, partitions)
        nonempty_paths = (
            path for path in paths if folders.entries(self.spark, path, _DATA_GLOB)
        )
        run_concurrently(
            self.spark, *(partial(self._empty, path) for path in nonempty_paths)
        )

    def discard(self, mark_rows: RowMarker) -> None:
        """Delete the rows flagged by ``mark_rows``, rewriting only the affected partitions."""
        if not self.exists():
            return
        self.finish_interrupted_swap()
        should_delete = expr("unwanted IS TRUE")
        affected = (
            self._with_partition(mark_rows(self.read()))
            .groupBy(struct(*self.partition_by).alias("values"))
            .agg(
                bool_or(should_delete).alias("some"),
                bool_and(should_delete).alias("whole"),
            )
            .filter("some")
            .collect()
        )
        if to_rewrite := [row.values for row in affected if not row.whole]:
            self.replace_partitions(
                mark_rows(self.read_partitions(to_rewrite)).filter(~should_delete)
            )
        self.clear_partitions(row.values for row in affected if row.whole)

    def finish_interrupted_swap(self) -> None:
        """Complete a ``replace_partitions`` call that was killed during its commit.

        Spark commits partitions one at a time, so a crash can leave a partition only in the
        staging directory. Writers call this before reading the rows they will replace.
        """
        data_glob = f"{self._data_prefix}*"
        for name in self._unfinished_swaps():
            staging = f"{self.path}/{name}"
            if folders.entries(self.spark, staging, data_glob):
                self.replace_partitions(
                    self._load(f"{staging}/{data_glob}", basePath=staging)
                )
            self.mark(f"{name}/_SWAPPED")

    def mark(self, name: str) -> None:
        """Create an empty marker file in the table directory."""
        folders.touch(self.spark, f"{self.path}/{name}")

    def _unfinished_swaps(self) -> list[str]:
        """List the staging directories that are fully written but not yet committed."""
        return [
            name
            for name in folders.entries(self.spark, self.path, _STAGING_GLOB)
            if folders.exists(self.spark, f"{self.path}/{name}/_SUCCESS")
            and not folders.exists(self.spark, f"{self.path}/{name}/_SWAPPED")
        ]

    @property
    def _data_prefix(self) -> str:
        return f"{self.partition_by[0]}=" if self.partition_by else "part-"

    def _require_only_data(self, path: str) -> None:
        prefixes = ("_", ".", self._data_prefix)
        if path != self.path:
            prefixes += ("part-", *(f"{name}=" for name in self.partition_by))
        if unknown := [
            n for n in folders.entries(self.spark, path) if not n.startswith(prefixes)
        ]:
            raise FileExistsError(
                f"not replacing {path}: {unknown[0]} is no part of a table"
            )

    def _empty(self, path: str) -> None:
        self._require_only_data(path)
        # Use a partitioned write: an unpartitioned one creates a data file even with no rows.
        writer = self.spark.sql("SELECT 0 AS a, 0 AS b WHERE false").write.partitionBy(
            "a"
        )
        writer.option("partitionOverwriteMode", "static").parquet(path, "overwrite")

    def _with_partition(self, df: DataFrame) -> DataFrame:
        """Return ``df``, read from this table, with all of the table's partition columns."""
        return df

    def _partition_path(self, values: Sequence[object]) -> str:
        segments = (f"{name}={value}" for name, value in zip(self.partition_by, values))
        return "/".join([self.path, *segments])

    def _no_rows(self) -> DataFrame:
        null_cols = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return self.spark.sql(f"SELECT {', '.join(null_cols)} WHERE false")

    def _load(self, path: str | list[str], **options: str) -> DataFrame:
        reader = self.spark.read.format(self.file_format.name).schema(
            schemas.ddl(self.columns)
        )
        return reader.load(path, **self.file_format.options, **options).select(
            *self.columns
        )

    def _arranged(self, df: DataFrame, gathered: bool = False) -> DataFrame:
        """Apply the table's storage layout to ``df`` before writing."""
        return df.select(*self.columns)

    def _save(self, df: DataFrame, mode: str, only_touched: bool = False) -> None:
        (
            df.write.format(self.file_format.name)
            .options(**_WRITER_DEFAULTS.get(self.file_format.name, {}))
            .options(**self.file_format.options)
            .option("partitionOverwriteMode", "dynamic" if only_touched else "static")
            .partitionBy(*self.partition_by)
            .mode(mode)
            .save(self.path)
        )


class WeeklyTable(Table):
    """A table partitioned by (year, week) and sorted within each file.

    The first column of ``order`` is the date or timestamp that determines a row's week. Rows are
    rebalanced by day before writing, with adaptive query execution splitting skewed days and
    coalescing small ones. This keeps files well sized and lets a single-day read skip most of them.
    ``within_week`` lists additional partition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schemas.Columns,
        order: Sequence[str],
        file_format: FileFormat = PARQUET,
        within_week: Sequence[str] = (),
    ):
        partition_by = (*schemas.WEEK, *within_week)
        super().__init__(
            spark, path, {**columns, **schemas.WEEK}, partition_by, file_format
        )
        self.layout = (*partition_by, *order)
        self._dated_by = order[0]
        self._has_instants = columns[order[0]] == "timestamp"

    def read_weeks(self, weeks: Sequence[tuple[int, int]]) -> DataFrame:
        return self.read_partitions(weeks).filter(in_weeks(weeks))

    def read_days(self, days: DaySet) -> DataFrame:
        """Read the given days, scanning only their partitions."""
        return self.read_weeks(days.weeks()).filter(self._lies_on(days))

    def read_appended(self, days: DaySet, snapshot: DataFrame) -> DataFrame:
        """Read the rows appended to ``days`` since ``snapshot``, an earlier ``read_days(days)``."""
        df = self.read_days(days)
        # File names are unique to each write, so new names identify the appended rows.
        names = {
            path.rpartition("/")[2]
            for path in {*df.inputFiles()} - {*snapshot.inputFiles()}
        }
        return (
            df.filter(F.col("_metadata.file_name").isin(names))
            if names
            else self._no_rows()
        )

    def replace_days(self, df: DataFrame, days: DaySet) -> None:
        """Overwrite ``days`` with ``df``, which must cover each of them that already has rows.

        The other days of the same weeks are copied over without a shuffle.
        """
        self._swap_in(self._read_beside(days).unionByName(self._gathered_by_day(df)))

    def replace_weeks(self, df: DataFrame, weeks: Iterable[tuple[int, int]]) -> None:
        """Overwrite ``weeks`` with ``df``, using an extra pass to find the weeks to clear."""
        empty_weeks = set(weeks) - set(DaySet.of(df, self._day).weeks())
        self.replace_partitions(df)
        self.clear_partitions(empty_weeks)

    def append_missing(self, df: DataFrame, key: Sequence[str], days: DaySet) -> None:
        """Append one row of ``df`` per key not yet stored. All rows must fall within ``days``.

        This is idempotent, and a retry completes an interrupted attempt.
        """
        # Lead the key with the table's sort order so that each task gets a contiguous time range.
        key = list(
            dict.fromkeys([*(name for name in self.layout if name in key), *key])
        )
        self.append(rows_missing_from(df, self.read_days(days), key), gathered=True)

    @property
    def _day(self) -> Column:
        return utc_date(self._dated_by) if self._has_instants else F.col(self._dated_by)

    def _read_beside(self, days: DaySet) -> DataFrame:
        """Read the other days that share a partition with ``days``."""
        return self.read_weeks(days.weeks()).filter(~self._lies_on(days))

    def _lies_on(self, days: DaySet) -> Column:
        build_predicate = (
            days.contain_instant if self._has_instants else days.contain_date
        )
        return build_predicate(self._dated_by)

    def _arranged(self, df: DataFrame, gathered: bool = False) -> DataFrame:
        partitioned = (
            self._filed_under(self._day, df) if gathered else self._gathered_by_day(df)
        )
        return partitioned.sortWithinPartitions(*self.layout)

    def _gathered_by_day(self, df: DataFrame) -> DataFrame:
        rebalanced = df.withColumn("file_day", self._day).hint("rebalance", "file_day")
        return self._filed_under(F.col("file_day"), rebalanced)

    def _filed_under(self, day: Column, df: DataFrame) -> DataFrame:
        return self._with_partition(
            df.withColumns(partition_columns(day)).select(*self.columns)
        )

    def _swap_in(self, gathered: DataFrame) -> None:
        """Like ``replace_partitions``, for a DataFrame that is already partitioned for writing."""
        self._save(
            gathered.sortWithinPartitions(*self.layout), "overwrite", only_touched=True
        )


class DailyTable(WeeklyTable):
    """A weekly table subpartitioned by day, so that a change rewrites only the affected days.

    The partition column ``epoch_day`` (days since 1970) is not part of the table's schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schemas.Columns,
        order: Sequence[str],
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(
            spark, path, columns, order, file_format, within_week=["epoch_day"]
        )

    def read_days(self, days: DaySet) -> DataFrame:
        df = self.read_partitions(self._partitions_of(days))
        return df.filter(in_weeks(days.weeks()) & self._lies_on(days))

    def replace_days(self, df: DataFrame, days: DaySet) -> None:
        """Overwrite ``days`` with ``df``, which must cover each of them that already has rows."""
        self.replace_partitions(df)

    def rewrite_days(self, df: DataFrame, days: DaySet, gathered: bool = False) -> None:
        """Overwrite ``days`` with ``df``, using an extra pass to find the days to clear."""
        empty_days = days - DaySet.of(df, self._day)
        self.replace_partitions(df, gathered)
        self.clear_days(empty_days)

    def clear_days(self, days: DaySet) -> None:
        self.clear_partitions(self._partitions_of(days))

    def _partitions_of(self, days: DaySet) -> list[tuple[int, ...]]:
        """Return the partitions for ``days``, using the whole week if it contains no other days."""
        days_by_week, partitions = defaultdict(set), []
        for epoch_day in days.numbers:
            days_by_week[partition_for_day(epoch_day)].add(epoch_day)
        for week, requested in sorted(days_by_week.items()):
            names = folders.entries(self.spark, self._partition_path(week), _DATA_GLOB)
            if not all(name.startswith("epoch_day=") for name in names):
                raise ValueError(
                    f"week {week} of {self.path} has files outside the days' folders"
                )
            existing = {int(name.removeprefix("epoch_day=")) for name in names}
            selected = sorted(existing & requested)
            partitions += (
                [week] if existing <= requested else [(*week, day) for day in selected]
            )
        return partitions

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn("epoch_day", unix_date(self._day))
