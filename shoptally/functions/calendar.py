"""UTC date and time helpers for events and the store's week partitions.

Dates and hours are derived from Unix epoch seconds, so results are independent of the session
and system time zones.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    ceil,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofweek,
    dayofyear,
    floor,
    inline,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
EPOCH = date(1970, 1, 1)

# Dates and weekdays repeat every 400 years.
_DAYS_IN_400_YEARS = 146_097


def time_slot(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket for a timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str = "event_time") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str = "event_time") -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return pmod(time_slot(timestamp, HOUR_SECONDS), lit(24)).cast("int")


def hour_start(day: Column | str, hour: Column) -> Column:
    """Return the timestamp at the start of a UTC hour."""
    return timestamp_seconds(
        unix_date(day).cast("bigint") * DAY_SECONDS + hour * HOUR_SECONDS
    )


def midnight(day: date) -> Column:
    """Return midnight UTC on the given date as a constant timestamp."""
    return timestamp_seconds(lit(day_number(day) * DAY_SECONDS))


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before the given date."""
    return date_sub(day, dayofweek(day) - 1)


def period_start(grain: str, day: Column) -> Column:
    """Truncate a date to its 'day', 'week', 'month' or 'year'; return null for 'all'."""
    match grain:
        case "day":
            return day
        case "week":
            return week_start(day)
        case "month" | "year":
            return trunc(day, grain)
        case "all":
            return lit(None).cast("date")
    raise ValueError(f"unknown grain: {grain!r}")


def explode_periods(day: Column, grains: tuple[str, ...]) -> Column:
    """Explode a date into one ``(grain, period_start)`` row per grain."""
    periods = [
        struct(
            lit(grain).alias("grain"), period_start(grain, day).alias("period_start")
        )
        for grain in grains
    ]
    return inline(array(*periods))


def partition_columns(day: Column) -> dict[str, Column]:
    """Return the ``year`` and ``week`` partition columns for a date.

    Weeks start on Sunday and any week containing 1 January is week 1, but ``year`` is the
    calendar year. 2019-12-29 and 2019-01-01 therefore share partition (2019, 1). This differs
    from Spark's ``weekofyear``, which follows ISO 8601.
    """
    saturday = date_add(day, 7 - dayofweek(day))
    return {"year": year(day), "week": ceil(dayofyear(saturday) / 7).cast("int")}


def partition_for_day(epoch_day: int) -> tuple[int, int]:
    """Return the (year, week) partition of an epoch day, matching ``partition_columns``.

    Supports days outside Python's date range.
    """
    cycles, day_offset = divmod(epoch_day, _DAYS_IN_400_YEARS)
    day = EPOCH + timedelta(days=day_offset)
    saturday = day + timedelta(days=6 - day.isoweekday() % 7)
    return day.year + 400 * cycles, (saturday.timetuple().tm_yday + 6) // 7


def day_number(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - EPOCH).days
