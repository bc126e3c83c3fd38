"""Tests for reading large numbered CSV files. All rows are synthetic."""

import pytest
from pyspark.sql.functions import array, col, lit, nullif, spark_partition_id, xxhash64

from shoptally import schemas
from shoptally.sources.deliveries import read_numbered_delivery

MULTI_LINE = {"multiLine": "true", "lineSep": "\n"}
ROW_COUNT = 2000
BRANDS = ["plain", "a,b", '12" line', '"', 'x\\",', "a,\\", "\\", " é ", "", None]


def write_delivery_file(spark, inbox, brands, count=ROW_COUNT, **options):
    """Add a CSV file of 10 KB rows to ``inbox`` and return the rows expected on read."""
    brand = array(*map(lit, brands))[col("id") % len(brands)]
    event_columns = dict.fromkeys(schemas.EVENT, lit("x" * 1250)) | {"brand": brand}
    df = spark.range(0, count, 1, 1).withColumns(
        {"ingest_seq": col("id"), **event_columns}
    )
    df = df.withColumnRenamed("id", "load_id").select(*schemas.RAW_EVENT)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(str(inbox), "append", header=True, **whitespace_options, **options)
    return df.withColumn("brand", nullif("brand", lit("")))


def row_hashes(df):
    return sorted(df.select(xxhash64(*schemas.RAW_EVENT)).collect())


def test_large_multiline_file_is_split_across_partitions(spark, tmp_path):
    inbox = tmp_path / "in box"
    conf_key = "spark.sql.files.maxPartitionBytes"
    expected_df = write_delivery_file(spark, inbox, BRANDS)
    spark.conf.set(conf_key, "4m")
    try:
        actual_df = read_numbered_delivery(spark, str(inbox), MULTI_LINE).rows
        partition_counts = actual_df.groupBy(spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(conf_key)
    assert max(count for _, count in partition_counts) < ROW_COUNT / 4
    assert row_hashes(actual_df) == row_hashes(expected_df)


def test_reads_all_rows_from_mixed_splittable_and_unsplittable_files(spark, tmp_path):
    row_like_text = ",".join("7" * len(schemas.RAW_EVENT))
    expected_df = (
        write_delivery_file(spark, tmp_path, BRANDS)
        .union(
            write_delivery_file(spark, tmp_path, [*BRANDS, f"a\n{row_like_text}\nb"])
        )
        .union(write_delivery_file(spark, tmp_path, BRANDS, compression="gzip"))
        .union(write_delivery_file(spark, tmp_path, ["a\nb"], count=3))
    )
    assert row_hashes(
        read_numbered_delivery(spark, str(tmp_path), MULTI_LINE).rows
    ) == row_hashes(expected_df)
