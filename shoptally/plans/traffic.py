"""Queries for active users per hour and per day."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.operators import counts
from shoptally.operators.ingest import with_typed_key
from shoptally.plans.sql import (
    STORED_EVENTS,
    TYPED_EVENTS,
    partition_sql,
    user_counts_sql,
)
from shoptally.reports import traffic
from shoptally.sources.inputs import event_feed, raw_events, stored_events

MARKET_ZONES = ("America/New_York", "Asia/Kolkata")

# CTEs: ``hourly`` has hours with events; ``series`` has every hour from the first day to the last.
HOURLY_SERIES = f"""{STORED_EVENTS},
hourly AS (
    SELECT date1, hour, count(DISTINCT user_id) AS user_count, count(*) AS event_count
    FROM stored GROUP BY ALL
),
series AS (
    SELECT date1, hour, coalesce(user_count, 0) AS user_count,
           coalesce(event_count, 0) AS event_count
    FROM (
        SELECT date1, unnest(range(24))::INT AS hour
        FROM (SELECT unnest(generate_series(min(date1), max(date1), INTERVAL 1 DAY))::DATE AS date1
              FROM stored))
    LEFT JOIN hourly USING (date1, hour)
)"""


def user_count_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly active users in a typed feed, treating all null user IDs as one user."""
    return counts.users_per_hour(event_feed(spark, data_dir))


USER_COUNT_HOURLY_SQL = """
SELECT ts::DATE AS date1, hour(ts)::INT AS hour,
       count(DISTINCT user_id) + max((user_id IS NULL)::INT) AS user_count
FROM events GROUP BY ALL
"""


def user_count_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users in a typed feed, treating all null user IDs as one user."""
    return counts.users_per_day(event_feed(spark, data_dir))


USER_COUNT_DAILY_SQL = """
SELECT ts::DATE AS date1, count(DISTINCT user_id) + max((user_id IS NULL)::INT) AS user_count
FROM events GROUP BY ALL
"""


def distinct_user_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and active hour."""
    return counts.user_hours(stored_events(spark, data_dir))


DISTINCT_USER_HOUR_SQL = (
    f"WITH {STORED_EVENTS} SELECT DISTINCT user_id, date1, hour FROM stored"
)


def distinct_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and active day, with its event count."""
    return counts.user_days(stored_events(spark, data_dir))


DISTINCT_USER_DAY_SQL = f"""
WITH {STORED_EVENTS} SELECT user_id, date1, count(*) AS event_count FROM stored GROUP BY ALL
"""


def user_count_null_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users directly from raw rows, treating all unidentified visitors as one user."""
    return traffic.daily_users_with_unidentified(
        with_typed_key(raw_events(spark, data_dir))
    )


USER_COUNT_NULL_USER_SQL = f"""
WITH {TYPED_EVENTS}
SELECT event_time::DATE AS date1,
       count(DISTINCT user_id) + max((user_id IS NULL)::INT) AS user_count,
       count(DISTINCT user_id) AS known_users
FROM typed WHERE event_time IS NOT NULL GROUP BY ALL
"""


def user_count_hourly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly user counts with each hour's timestamp and date parts."""
    return traffic.hourly_calendar(stored_events(spark, data_dir))


USER_COUNT_HOURLY_CALENDAR_SQL = f"""
WITH {STORED_EVENTS}
SELECT date_trunc('hour', event_time) AS date, year(date1)::INT AS year, month(date1)::INT AS month,
       day(date1)::INT AS day, hour, count(DISTINCT user_id) AS user_count
FROM stored GROUP BY ALL
"""


def user_count_month_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one document per month that maps each day to its user count."""
    return traffic.month_maps_by_day(stored_events(spark, data_dir))


USER_COUNT_MONTH_MAP_SQL = f"""
WITH {STORED_EVENTS}
SELECT year(date1)::INT AS year, month(date1)::INT AS month,
       map_from_entries(list((day(date1)::VARCHAR, users) ORDER BY day(date1)::VARCHAR))
           AS user_count
FROM (SELECT date1, count(DISTINCT user_id) AS users FROM stored GROUP BY ALL) GROUP BY ALL
"""


def user_count_month_hour_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one document per month that maps each day and hour to its user count."""
    return traffic.month_maps_by_hour(stored_events(spark, data_dir))


USER_COUNT_MONTH_HOUR_MAP_SQL = f"""
WITH {STORED_EVENTS}
SELECT year(date1)::INT AS year, month(date1)::INT AS month,
       map_from_entries(list((day_hour, users) ORDER BY day_hour)) AS user_count
FROM (
    SELECT date1, strftime(event_time, '%d-%H') AS day_hour, count(DISTINCT user_id) AS users
    FROM stored GROUP BY ALL)
GROUP BY ALL
"""


def user_count_hourly_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly user and event counts, so outages appear as zeros."""
    return traffic.unbroken_hourly_series(stored_events(spark, data_dir))


USER_COUNT_HOURLY_GAP_FILLED_SQL = f"""
WITH {HOURLY_SERIES}
SELECT date1, hour, {partition_sql("date1")}, user_count, event_count FROM series
"""


def user_count_local_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly and daily users in each market's local time zone."""
    return traffic.local_user_counts(stored_events(spark, data_dir), MARKET_ZONES)


USER_COUNT_LOCAL_ZONE_SQL = f"""
WITH clocks AS (
    SELECT zone, user_id, timezone(zone, event_time)::DATE AS date1,
           hour(timezone(zone, event_time))::INT AS hour
    FROM (SELECT *, unnest({list(MARKET_ZONES)}) AS zone FROM event_store)
)
{user_counts_sql("clocks", by="zone")}
"""


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak hour, distinct user count and sum of hourly user counts."""
    return traffic.peak_hours(stored_events(spark, data_dir))


DAILY_PEAK_HOUR_SQL = f"""
WITH {HOURLY_SERIES}
SELECT date1, first(hour ORDER BY user_count DESC, hour) AS peak_hour,
       max(user_count) AS peak_users,
       day_users, sum(user_count)::BIGINT AS user_hours, count(*)::INT AS active_hours
FROM hourly
JOIN (SELECT date1, count(DISTINCT user_id) AS day_users FROM stored GROUP BY ALL) USING (date1)
GROUP BY ALL
"""


def hourly_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour against the same hour in recent weeks to flag outages and traffic spikes."""
    return traffic.hourly_anomalies(stored_events(spark, data_dir))


HOURLY_COUNT_ANOMALIES_SQL = f"""
WITH {HOURLY_SERIES},
compared AS (
    SELECT now.date1, now.hour, now.user_count, median(past.user_count::DOUBLE) AS baseline
    FROM series now JOIN series past
      ON past.hour = now.hour AND now.date1 - past.date1 IN (7, 14, 21, 28)
    WHERE past.date1 IN (SELECT date1 FROM hourly)
    GROUP BY ALL HAVING count(*) = 4
)
SELECT *, (user_count - baseline) / sqrt(baseline + 1) AS score, abs(score) > 4 AS is_anomaly
FROM compared
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum user count for each weekday and hour."""
    return traffic.weekday_hour_profile(stored_events(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {HOURLY_SERIES}
SELECT (dayofweek(date1) + 1)::INT AS weekday, hour, count(*) AS day_count,
       avg(user_count) AS mean_users, max(user_count) AS max_users
FROM series WHERE date1 IN (SELECT date1 FROM hourly) GROUP BY ALL
"""


def peak_concurrent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent users per day."""
    return traffic.peak_concurrency(stored_events(spark, data_dir))


PEAK_CONCURRENT_USERS_SQL = f"""
WITH {STORED_EVENTS},
instants AS (SELECT event_time AS instant FROM stored UNION SELECT date1::TIMESTAMP FROM stored),
online AS (
    SELECT instant, count(DISTINCT user_id) AS users
    FROM instants JOIN stored
      ON event_time <= instant AND instant < event_time + INTERVAL 300 SECOND
    GROUP BY ALL
)
SELECT instant::DATE AS date1, max(users) AS peak_users,
       first(instant ORDER BY users DESC, instant) AS peak_at
FROM online GROUP BY ALL
"""
