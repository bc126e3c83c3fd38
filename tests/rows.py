"""Helpers for building small test tables and collecting results as Python values."""

import csv
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoptally import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """The UTC instant of a text such as '2019-12-29 10:15'."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def week_of(day: date) -> tuple[int, int]:
    """Return the ``(year, week)`` partition for a date, computed by counting Sundays."""
    week_start = day - timedelta(days=day.isoweekday() % 7)
    if (week_start + timedelta(days=6)).year > day.year:
        return day.year, 1
    days_since_new_year = (
        day - timedelta(days=n) for n in range(day.timetuple().tm_yday - 1)
    )
    return day.year, 1 + sum(d.isoweekday() == 7 for d in days_since_new_year)


def make_event(time: str | datetime, user: int | None, **fields: object) -> dict:
    """Build a stored event row, including its partition columns."""
    time = at(time) if isinstance(time, str) else time
    year, week = week_of(time.date())
    return {"event_time": time, "user_id": user, "year": year, "week": week} | fields


def make_raw_event(
    seq: int, time: str | datetime, user: object, load_id: int = 1, **fields: object
) -> dict:
    """Build a raw event row with a well-formed ``event_time``, unless ``fields`` overrides it."""
    time = at(time) if isinstance(time, str) else time
    key = {"event_time": f"{time:%Y-%m-%d %H:%M:%S} UTC", "user_id": str(user)}
    return {"ingest_seq": seq, "load_id": load_id} | key | fields


def arrow_table(columns: schemas.Columns, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, columns: schemas.Columns, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(columns, rows))


def make_events_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.STORED_EVENT, rows)


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.RAW_EVENT, rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by all columns, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    normalized_columns = (
        (
            column.cast(ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sort_rows(zip(*(column.to_pylist() for column in normalized_columns)))


def expected_user_counts(events: Iterable[tuple[datetime, int | None]]) -> list[tuple]:
    """Aggregate ``(time, user)`` pairs into ``(grain, date1, hour, user_count)`` rows."""
    users_by_period = defaultdict(set)
    for time, user in events:
        users_by_period["hour", time.date(), time.hour].add(user)
        users_by_period["day", time.date(), None].add(user)
    return sort_rows((*period, len(users)) for period, users in users_by_period.items())


def write_csv(path: Path, columns: Sequence[str], rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(
            file, list(columns), extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def data_files(directory: str | Path) -> set[Path]:
    """Return all part files under a directory. Spark generates new file names on every write."""
    return set(Path(directory).rglob("part-*"))
