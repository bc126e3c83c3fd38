"""Tests for parsing raw string fields. The malformed values are synthetic."""

import pytest
from pyspark.sql.functions import col

from shoptally.functions.parsing import parse_id, parse_price, parse_time, text_or_null
from shoptally.operators.ingest import rejected_rows, valid_events
from shoptally.operators.repair import with_repaired_key
from tests.rows import at, make_df, make_raw_event, make_raw_df, values

TIMES = {
    "2019-12-29 10:15:00 UTC": at("2019-12-29 10:15"),
    "2019-12-29 10:15:00 GMT": at("2019-12-29 10:15"),
    "2019-12-29 03:00:00 GMT+05:30": at("2019-12-28 21:30"),
    "2019-12-29 22:00:00 GMT-04:00": at("2019-12-30 02:00"),
    "2020-02-29 00:00:00 UTC": at("2020-02-29"),
    "2019-02-29 00:00:00 UTC": None,
    "2019-12-29 24:00:00 UTC": None,
    "2019-12-29 23:59:60 UTC": None,
    "2019-12-29 10:15:00": None,
    "2019-12-29 10:15:00.5 UTC": None,
    "2019-12-29 10:15:00 UTC ": None,
    " 2019-12-29 10:15:00 UTC": None,
    "2019-1-9 1:15:00 UTC": None,
    "+12019-12-29 10:15:00 UTC": None,
    "2019-12-29T10:15:00Z": None,
}
IDS = {
    "42": 42,
    " 007 ": 7,
    "+7": 7,
    "-1": -1,
    "9007199254740993": 2**53 + 1,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    "0000000000000000000000042": 42,
    "9223372036854775808": None,
    "7.0": None,
    "2.05e18": None,
    "7\n": None,
    "\t7": None,
    "٧": None,
    "+": None,
}
PRICES = {
    "35.79": 35.79,
    " -3 ": -3.0,
    ".5": 0.5,
    "12,50": None,
    "$3": None,
    "3d": None,
    "0x1p3": None,
    "NaN": None,
    "Infinity": None,
    "1e999": None,
}
TEXTS = {" Acme ": " Acme ", " ": " "}


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parse_time, TIMES),
        (parse_id, IDS),
        (parse_price, PRICES),
        (text_or_null, TEXTS),
    ],
    ids=["time", "id", "price", "text"],
)
def test_parses_strictly_or_returns_null(spark, parse, cases):
    cases = cases | {"": None, None: None}
    text_df = make_df(spark, {"text": "string"}, zip(cases))
    assert dict(values(text_df.select("text", parse(col("text"))))) == cases


def test_rejects_only_invalid_keys_and_preserves_raw_values(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_event(1, "2019-12-29", 1, price="free", product_id="sku-1"),
        make_raw_event(2, "2019-12-29", "guest", price=" 1.50", brand=""),
        make_raw_event(3, "2019-12-29", "guest", event_time="pending"),
    )
    assert values(valid_events(raw_df), "ingest_seq", "price", "product_id") == [
        (1, None, None)
    ]
    assert values(
        rejected_rows(raw_df), "ingest_seq", "reason", "event_time", "price", "brand"
    ) == [
        (2, "user_id", "2019-12-29 00:00:00 UTC", " 1.50", ""),
        (3, "event_time", "pending", None, None),
    ]


def test_repair_accepts_only_known_alternative_formats(spark):
    timestamp = at("2019-12-29 10:00")
    cases = [
        ("2019-12-29T11:00:00+01:00", "u5", (timestamp, 5, "iso_8601", "prefix")),
        ("2019-12-29 10:00:00.900 UTC", "5", (timestamp, 5, "fraction", None)),
        ("29/12/2019 10:00:00 UTC", "guest", (timestamp, None, "day_first", None)),
        ("1577613600", "", (timestamp, None, "epoch_seconds", None)),
        ("2019-12-29 10:00:00", "5", (None, 5, None, None)),
    ]
    rows = (
        make_raw_event(seq, timestamp, user, event_time=time)
        for seq, (time, user, _) in enumerate(cases)
    )
    repaired_df = with_repaired_key(make_raw_df(spark, *rows))
    actual = values(
        repaired_df, "ingest_seq", "event_time", "user_id", "time_fix", "user_fix"
    )
    assert [row[1:] for row in actual] == [expected for _, _, expected in cases]
