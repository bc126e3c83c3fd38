"""Tests for reading CSV exports. The malformed lines are synthetic."""

import gzip

import pytest
from pyspark.sql.functions import col, spark_partition_id, transform

from shoptally import schemas
from shoptally.functions.csv_fields import unquote, split_raw_fields
from shoptally.jobs.load import load_full
from shoptally.operators.csv_exports import check_files
from shoptally.sources.deliveries import export_delivery, export_lines, open_delivery
from tests.rows import make_df, make_raw_event, values, write_csv

HEADER = ",".join(schemas.EVENT)

LINES = {
    "a,b,c": ["a", "b", "c"],
    ",,": ["", "", ""],
    '"a,b",c': ["a,b", "c"],
    '"",""': ["", ""],
    r'"say \"hi\", inc",x': ['say "hi", inc', "x"],
    '5" disk,x': ['5" disk', "x"],
    ' "a,b"': [' "a', 'b"'],
    'a,"cut, short': ["a", "cut, short"],
    r"back\slash,x": ["back\\slash", "x"],
    '"' + "long," * 20_000 + '",x': ["long," * 20_000, "x"],
}


def test_splits_lines_on_unquoted_commas(spark):
    lines_df = make_df(spark, {"line": "string"}, zip(LINES))
    fields = transform(split_raw_fields(col("line")), unquote)
    assert dict(values(lines_df.select("line", fields))) == LINES


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    lines = ["" if n % 7 == 0 else f"line {n}" for n in range(1, 2001)]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    with export_lines(small_split_session, str(tmp_path)) as lines_df:
        assert lines_df.select(spark_partition_id()).distinct().count() > 5
        assert values(lines_df, "line_no", "line_text") == list(enumerate(lines, 1))


def test_matches_columns_by_name_and_rejects_invalid_headers(spark, tmp_path):
    columns = list(schemas.EVENT)
    write_csv(
        tmp_path / "plain.csv", columns, [make_raw_event(0, "2019-12-29", 1, brand="a")]
    )
    write_csv(
        tmp_path / "reversed.csv",
        columns[::-1],
        [make_raw_event(0, "2019-12-29", 2, brand="b")],
    )
    (tmp_path / "windows.csv").write_bytes(f"{HEADER}\r\n,,,,,c,3\r\n".encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n,,,,,d,4".encode())
    )
    (tmp_path / "semicolons.csv").write_text(HEADER.replace(",", ";") + "\n1;2\n")
    with export_delivery(spark, str(tmp_path)) as delivery:
        assert values(delivery.rows, "user_id", "brand") == list(zip("1234", "abcd"))
        assert values(delivery.refused_files, "header", "lines") == [
            (HEADER.replace(",", ";"), 2)
        ]


def test_open_delivery_raises_when_all_files_are_rejected(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("order_id,total\n1,2\n")
    with pytest.raises(ValueError, match="no file"), open_delivery(
        spark, str(tmp_path)
    ):
        pass


def test_file_lines_match_arrivals_table_and_load_keeps_latest_arrival(
    spark, store, tmp_path
):
    def make_line(user_id, brand):
        return f"2019-12-29 00:00:00 UTC,,,,,{brand},{user_id}"

    files = {
        "returns": (
            [HEADER, make_line(1, '"x\ry"'), make_line(2, "new"), make_line(2, "old")],
            "\n",
        ),
        "windows": ([HEADER, make_line(3, "z"), ""], "\r\n"),
        "marked": (["\ufeff" + HEADER, make_line(4, "z")], "\n"),
    }
    arrival_rows = []
    for name, (lines, line_sep) in files.items():
        (export_dir := tmp_path / f"inbox/export={name}").mkdir(parents=True)
        (export_dir / "0").write_bytes(
            "".join(line + line_sep for line in lines).encode()
        )
        arrival_rows += [
            (-len(arrival_rows) - line_no, name, line_no, line)
            for line_no, line in enumerate(lines, 1)
        ]
    arrivals_df = make_df(spark, schemas.CSV_LINE, arrival_rows)
    inbox = str(tmp_path / "inbox")
    with export_lines(spark, inbox) as lines_df:
        assert values(lines_df) == values(arrivals_df.drop("line_id"))
    with export_delivery(spark, inbox, arrivals_df) as delivery:
        load_full(store, delivery)
    assert values(store.read(), "user_id", "brand") == [
        (1, "x\ry"),
        (2, "new"),
        (3, "z"),
    ]
    rejected_files = values(
        check_files(arrivals_df).filter("NOT header_ok"), "file_name"
    )
    assert (
        values(store.records.refused_files.read(), "file_name")
        == rejected_files
        == [("marked",)]
    )

    with export_delivery(spark, inbox, arrivals_df.filter("line_no != 3")) as delivery:
        pytest.raises(Exception, delivery.rows.collect).match("line 3 has no line_id")
