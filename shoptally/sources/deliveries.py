"""Readers for deliveries (input batches) of raw rows in two CSV formats.

An *export* has the nine event columns, in any order, and its rows are ordered by line number. A
*numbered* file has a fixed header: ``ingest_seq``, ``load_id`` and the nine event columns.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    spark_partition_id,
    when,
    xxhash64,
)

from shoptally import schemas
from shoptally.operators.csv_exports import (
    parse_export_rows,
    file_headers,
    refused_files,
)
from shoptally.operators.joins import broadcast_if_small
from shoptally.schemas import LINE_KEY
from shoptally.session import cached
from shoptally.sources.scratch import temporary_table
from shoptally.sources.tables import FileFormat

# Comma-separated with a header, which Spark validates against the schema.
NUMBERED_CSV = FileFormat(
    "csv", {"header": "true", "sep": ",", "enforceSchema": "false"}
)

# Files up to this size aren't worth splitting across tasks.
LARGE_FILE_BYTES = 16 * 2**20

_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"

_COMPLETE_FIELD_PATTERN = r'(?:"(?:[^"\\\r]++|\\[^\r])*+"|[^",\r]*+)'
_COMPLETE_ROW_PATTERN = (
    rf"\A{','.join([_COMPLETE_FIELD_PATTERN] * len(schemas.RAW_EVENT))}\z"
)


@dataclass(frozen=True)
class Delivery:
    """A batch of raw ``rows`` to load, identified in the quarantine by ``name``.

    Deduplication keeps the row with the highest ``version`` columns per key. ``refused_files``
    lists the exports skipped because of an invalid header, and ``files`` lists all exports.
    """

    name: str
    rows: DataFrame
    version: tuple[str, ...] = ("ingest_seq",)
    refused_files: DataFrame | None = None
    files: DataFrame | None = None


@contextmanager
def open_delivery(
    spark: SparkSession,
    path: str,
    numbered: bool = False,
    options: Mapping[str, str] | None = None,
) -> Iterator[Delivery]:
    """Yield a delivery of the exports or numbered files at a file, folder or glob pattern.

    The delivery is valid only within the context. Raises if there are no files or all exports are
    refused, so that a wrong path can't truncate a store.
    """
    if numbered:
        yield read_numbered_delivery(spark, path, options)
        return
    if options:
        raise ValueError("CSV options apply only to numbered files")
    with export_delivery(spark, path) as delivery:
        if delivery.rows.isEmpty() and not delivery.refused_files.isEmpty():
            raise ValueError(
                f"no file at {path} has events under a header of the event columns"
            )
        yield delivery


def read_numbered_delivery(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> Delivery:
    """Read numbered files with additional CSV ``options``. A header mismatch fails the read.

    With ``multiLine``, Spark reads each file in a single task regardless of size. Large files with
    one record per line are therefore read without that option, so they can be split.
    """
    string_schema = schemas.ddl(dict.fromkeys(schemas.RAW_EVENT, "string"))
    reader = spark.read.schema(string_schema).options(
        **{**NUMBERED_CSV.options, **(options or {})}
    )
    bigint_casts = {
        name: col(name).try_cast("bigint") for name in ("ingest_seq", "load_id")
    }
    name = delivery_name(spark, path)
    rows = reader.csv(path)
    if splittable_files := _find_splittable_files(spark, path, options or {}):
        is_splittable = col("_metadata.file_path").isin(splittable_files)
        rows = rows.filter(~is_splittable).union(
            reader.csv(path, multiLine=False).filter(is_splittable)
        )
    return Delivery(name, rows.withColumns(bigint_casts))


@contextmanager
def export_delivery(
    spark: SparkSession,
    path: str,
    arrivals: DataFrame | None = None,
    only: Sequence[str] = (),
) -> Iterator[Delivery]:
    """Yield a delivery of exports, versioned for deduplication by file name, then line number.

    If lines arrived in another order, pass it as ``arrivals``: ``file_name, line_no, line_id`` for
    every line. ``only`` selects a subset of the files in the folder by their full paths.
    """
    name = delivery_name(spark, path, only)
    with export_lines(spark, path, only) as lines, temporary_table(
        file_headers(lines)
    ) as headers:
        rows, version_columns = parse_export_rows(lines, headers), LINE_KEY
        if arrivals is not None:
            missing_id_error = raise_error(
                format_string("%s, line %d has no line_id", *LINE_KEY)
            )
            rows = rows.join(
                arrivals.select(*LINE_KEY, "line_id"), list(LINE_KEY), "left"
            )
            rows = rows.withColumn("line_id", coalesce("line_id", missing_id_error))
            version_columns = ("line_id", *LINE_KEY)
        yield Delivery(
            name,
            rows,
            version_columns,
            refused_files(headers),
            headers.select("file_name"),
        )


def list_files(spark: SparkSession, path: str, only: Sequence[str] = ()) -> DataFrame:
    """List ``path, file_name, length, modificationTime`` of non-empty files without opening any."""
    files = _load_files(spark.read.format("binaryFile"), path, only)
    file_name = expr(
        "string(export)" if "export" in files.columns else "_metadata.file_path"
    )
    return files.select(
        "path", file_name.alias("file_name"), "length", "modificationTime"
    )


def delivery_name(spark: SparkSession, path: str, only: Sequence[str] = ()) -> str:
    """Return the path plus a digest of its files' names, sizes and modification times.

    The name is stable across reruns on the same files and changes when the files do. Raises
    ``FileNotFoundError`` if there are no files.
    """
    digest_expr = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    (digest,) = list_files(spark, path, only).select(digest_expr).first()
    if digest is None:
        raise FileNotFoundError(f"no file to load at {path}")
    return f"{path}#{digest}"


@contextmanager
def export_lines(
    spark: SparkSession, path: str, only: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield ``file_name, line_no, line_text`` for the exports at a file, folder or glob pattern.

    Lines end with LF or CRLF. Everything else is preserved, including a lone CR and a byte order
    mark (BOM). An export may also consist of part files in an ``export=<name>`` subfolder, which
    are concatenated in file name order.

    A large file is read by many tasks. Each numbers the lines of its own split, and a table with
    one row per split supplies the line offsets. The lines are cached within the context so that
    both steps see the same splits.
    """
    split_key = ["task", "split_hash"]
    with cached(_read_lines_by_split(spark, path, only)) as lines:
        preceding_window = (
            Window.partitionBy("file_name")
            .orderBy("piece", "split_start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        lines_before = coalesce(F.sum("lines").over(preceding_window), lit(0))
        # Hadoop's reader strips the BOM. Detect it from the file size, which exceeds the total line
        # bytes by three, or by two if there is no trailing newline.
        extra_bytes = col("size") - F.sum("bytes").over(
            Window.partitionBy("file_name", "piece")
        )
        is_uncompressed_start = (col("split_start") == 0) & ~col("piece").rlike(
            _COMPRESSED_FILE_PATTERN
        )
        has_bom = is_uncompressed_start & extra_bytes.isin(2, 3)
        offsets = (
            lines.groupBy("file_name", "piece", "size", "split_start", *split_key)
            .agg(
                F.min("row_id").alias("first_row_id"),
                count("*").alias("lines"),
                F.sum(octet_length("value") + 1).alias("bytes"),
            )
            .select(
                *split_key,
                (lines_before + 1 - col("first_row_id")).alias("shift"),
                when(has_bom, col("first_row_id")).alias("marked_row_id"),
            )
        )
        bom = when(col("row_id") == col("marked_row_id"), _BYTE_ORDER_MARK).otherwise(
            ""
        )
        line_text = expr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
        )
        with temporary_table(offsets) as offsets:
            yield lines.join(broadcast_if_small(offsets), split_key).select(
                "file_name",
                (col("row_id") + col("shift")).alias("line_no"),
                concat(bom, line_text).alias("line_text"),
            )


def _find_splittable_files(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> list[str]:
    """Return the large files in a ``multiLine`` read that have one complete record per line.

    Skips small files (never opened), compressed files (not splittable) and other CSV dialects.
    """
    dialect = {name.lower(): value for name, value in options.items()}
    if str(dialect.pop("multiline", False)).lower() != "true" or dialect.keys() - {
        "linesep"
    }:
        return []
    file = col("_metadata.file_path")
    size = col("_metadata.file_size")
    lines = spark.read.options(**dialect).text(path)
    candidates = lines.filter(
        (size > LARGE_FILE_BYTES) & ~lower(file).rlike(_COMPRESSED_FILE_PATTERN)
    )
    file_checks = candidates.groupBy(file).agg(
        bool_and(col("value").rlike(_COMPLETE_ROW_PATTERN))
    )
    return [name for name, is_splittable in file_checks.collect() if is_splittable]


def _read_lines_by_split(
    spark: SparkSession, path: str, only: Sequence[str]
) -> DataFrame:
    reader = spark.read.format("text").option("lineSep", "\n")
    lines = _load_files(reader, path, only)
    file_name = part_path = col("_metadata.file_path")
    if "export" in lines.columns:
        lines = _load_files(reader.schema("value string, export string"), path, only)
        file_name = coalesce("export", lit(""))
    split_start = col("_metadata.file_block_start")
    return lines.select(
        file_name.alias("file_name"),
        part_path.alias("piece"),
        col("_metadata.file_size").alias("size"),
        split_start.alias("split_start"),
        # These two columns form a join key compact enough to broadcast a million splits.
        spark_partition_id().alias("task"),
        xxhash64(part_path, split_start).alias("split_hash"),
        monotonically_increasing_id().alias("row_id"),
        "value",
    )


def _load_files(reader: DataFrameReader, path: str, only: Sequence[str]) -> DataFrame:
    if not only:
        return reader.load(path)
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in only]
    is_partitioned = any("/export=" in file for file in only)
    return reader.load(escaped_paths, **({"basePath": path} if is_partitioned else {}))
