"""Validation and parsing of CSV export lines.

Input lines have the columns ``file_name, line_no, line_text``. Line 1 is the header. A file is
accepted only if its header contains exactly the nine event columns, in any order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from shoptally import schemas
from shoptally.functions.csv_fields import is_blank, unquote, split_raw_fields
from shoptally.functions.parsing import text_or_null
from shoptally.operators.joins import broadcast_if_small


def parse_export_rows(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse the data lines of accepted files, replacing ``line_text`` with nine string columns.

    Blank lines are skipped. Missing and empty fields become null, and extra fields are dropped.
    Pass the result of ``file_headers`` as ``headers`` if it is already available.
    """
    if headers is None:
        headers = lines.filter("line_no = 1").selectExpr(
            "file_name", "line_text AS header"
        )
    text = col("line_text")
    passthrough_cols = lines.drop("line_text").columns
    return (
        data_lines(lines)
        .join(broadcast_if_small(_column_indexes(headers)), "file_name")
        .withColumn("fields", split_raw_fields(text))
        .selectExpr(
            *passthrough_cols,
            *(f"get(fields, {name}) AS {name}" for name in schemas.EVENT),
        )
        .withColumns({name: unquote(col(name)) for name in schemas.EVENT})
        .withColumns({name: text_or_null(col(name)) for name in schemas.EVENT})
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines after the header."""
    return lines.filter((col("line_no") > 1) & ~is_blank(col("line_text")))


def file_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name, header, lines`` per file. The header is null if line 1 is missing."""
    # Including the header in the grouping key lets the first, large aggregation stay hash-based.
    by_header = lines.groupBy(
        "file_name", expr("IF(line_no = 1, line_text, NULL) AS header")
    )
    return (
        by_header.count()
        .groupBy("file_name")
        .agg(F.max("header").alias("header"), F.sum("count").alias("lines"))
    )


def refused_files(headers: DataFrame) -> DataFrame:
    """Filter the output of ``file_headers`` to files with a missing or invalid header."""
    return headers.filter(isnull("header") | ~_is_event_header(col("header")))


def check_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count its data, blank, short and long lines."""
    text = col("line_text")
    expected_fields = len(schemas.EVENT)
    is_header = col("line_no") == 1
    is_body = col("line_no") > 1
    line_stats = lines.select(
        "file_name",
        (is_header & _is_event_header(text)).alias("good_header"),
        (is_body & is_blank(text)).alias("blank"),
        when(is_body & ~is_blank(text), size(split_raw_fields(text))).alias("fields"),
    )
    header_ok = bool_or("good_header")
    return line_stats.groupBy("file_name").agg(
        header_ok.alias("header_ok"),
        count("fields").alias("data_lines"),
        count_if("blank").alias("blank_lines"),
        when(header_ok, count_if(col("fields") < expected_fields)).alias("short_lines"),
        when(header_ok, count_if(col("fields") > expected_fields)).alias("long_lines"),
    )


def _column_indexes(headers: DataFrame) -> DataFrame:
    """Return one row per accepted file with the zero-based field index of each event column."""
    index_exprs = (
        f"int(array_position(names, '{name}')) - 1 AS {name}" for name in schemas.EVENT
    )
    return (
        headers.filter(_is_event_header(col("header")))
        .withColumn("names", _column_names(col("header")))
        .selectExpr("file_name", *index_exprs)
    )


def _is_event_header(line: Column) -> Column:
    return sort_array(_column_names(line)) == lit(sorted(schemas.EVENT))


def _column_names(header: Column) -> Column:
    return transform(split_raw_fields(header), unquote)
