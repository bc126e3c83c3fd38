"""Strict parsers for raw string columns. Invalid values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_to_timestamp, when

# Expected input formats for timestamps, ids and prices.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss z"
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *\z"
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def parse_time(text: Column, time_format: str = EVENT_TIME_FORMAT) -> Column:
    """The instant of a text such as '2019-12-29 10:15:00 UTC' or '... GMT+05:30'."""
    # Require a leading digit because Spark's "yyyy" also accepts a signed year of any length.
    starts_with_digit = F.ascii(text).between(ord("0"), ord("9"))
    return when(starts_with_digit, try_to_timestamp(text, lit(time_format)))


def parse_id(text: Column) -> Column:
    """Parse optionally signed ASCII digits as an exact bigint, ignoring surrounding spaces."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_price(text: Column) -> Column:
    """Parse a decimal number as a finite double, ignoring surrounding spaces."""
    price = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(price) < float("inf")), price)


def text_or_null(text: Column) -> Column:
    """Convert empty strings to null and leave other values unchanged."""
    return when(text != "", text)


PARSER_BY_TYPE = {
    "timestamp": parse_time,
    "bigint": parse_id,
    "double": parse_price,
    "string": text_or_null,
}
