"""Key repair for rejected rows whose values use a known alternative format.

Ambiguous values are not repaired, such as a timestamp without a time zone, a date without a time
or a user ID like 'guest'.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from shoptally.functions.parsing import parse_id, parse_time

# Alternative timestamp and user ID formats produced by the shop's source systems.
FALLBACK_TIME_FORMATS = {
    "iso_8601": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "fraction": "yyyy-MM-dd HH:mm:ss.SSSSSS z",
    "day_first": "dd/MM/yyyy HH:mm:ss z",
}
EPOCH_SECONDS_PATTERN = r"^([0-9]{10})\z"
PREFIXED_USER_PATTERN = r"^u([0-9]+)\z"


def with_repaired_key(raw: DataFrame) -> DataFrame:
    """Parse ``event_time`` and ``user_id`` with fallback formats, giving null if none matches.

    ``time_fix`` and ``user_fix`` record the repair applied. Timestamps are truncated to seconds.
    """
    raw_time = col("event_time")
    raw_user = col("user_id")
    time_candidates = {
        None: parse_time(raw_time),
        **{
            fix: parse_time(raw_time, fmt) for fix, fmt in FALLBACK_TIME_FORMATS.items()
        },
        "epoch_seconds": timestamp_seconds(
            _extract_integer(raw_time, EPOCH_SECONDS_PATTERN)
        ),
    }
    user_candidates = {
        None: parse_id(raw_user),
        "prefix": _extract_integer(raw_user, PREFIXED_USER_PATTERN),
    }
    return (
        raw.withColumns(
            {
                "time": _coalesce_repairs(time_candidates),
                "user": _coalesce_repairs(user_candidates),
            }
        )
        .withColumns(
            {
                "event_time": timestamp_seconds(unix_seconds("time.value")),
                "user_id": col("user.value"),
                "time_fix": col("time.fix"),
                "user_fix": col("user.fix"),
            }
        )
        .drop("time", "user")
    )


def _extract_integer(text: Column, pattern: str) -> Column:
    return parse_id(regexp_extract(text, pattern, 1))


def _coalesce_repairs(candidates: dict[str | None, Column]) -> Column:
    """Return a struct of the first non-null candidate ``value`` and the name of its ``fix``."""
    return coalesce(
        *(
            when(value.isNotNull(), struct(value.alias("value"), lit(fix).alias("fix")))
            for fix, value in candidates.items()
        )
    )
