"""Queries for distinct users over longer periods, by segment and by cohort."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.plans.sql import STORED_EVENTS
from shoptally.reports import audience
from shoptally.sources.inputs import stored_events


def user_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact active user counts per day, week, month, year and overall."""
    return audience.users_by_period(stored_events(spark, data_dir))


USER_COUNT_ROLLUP_SQL = f"""
WITH {STORED_EVENTS}
SELECT grain, period_start, count(DISTINCT user_id) AS user_count, count(*) AS event_count
FROM (
    SELECT user_id, unnest(['day', 'week', 'month', 'year', 'all']) AS grain,
           unnest([date1, sunday, date_trunc('month', date1)::DATE, date_trunc('year', date1)::DATE,
                   NULL]) AS period_start
    FROM stored)
GROUP BY ALL
"""


def user_count_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users by event type, by brand, by both and in total."""
    return audience.users_by_segment(stored_events(spark, data_dir))


USER_COUNT_BY_SEGMENT_SQL = f"""
WITH {STORED_EVENTS}
SELECT date1, level, event_type, brand, count(DISTINCT user_id) AS user_count,
       count(*) AS event_count
FROM (
    SELECT date1, user_id, 'type_brand' AS level, event_type, brand FROM stored
    UNION ALL SELECT date1, user_id, 'type', event_type, NULL FROM stored
    UNION ALL SELECT date1, user_id, 'brand', NULL, brand FROM stored
    UNION ALL SELECT date1, user_id, 'all', NULL, NULL FROM stored)
GROUP BY ALL
"""


def user_count_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active users at every level of the category tree."""
    return audience.users_by_category(stored_events(spark, data_dir))


USER_COUNT_CATEGORY_TREE_SQL = f"""
WITH {STORED_EVENTS},
split AS (SELECT *, [p FOR p IN string_split(category_code, '.') IF p <> ''] AS pieces FROM stored)
SELECT date_trunc('month', date1)::DATE AS month_start,
       array_to_string(pieces[:depth], '.') AS path,
       depth, count(DISTINCT user_id) AS user_count, count(*) AS event_count
FROM (SELECT *, unnest(generate_series(1, len(pieces)))::INT AS depth FROM split)
GROUP BY ALL
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 1-day, 7-day and 30-day active user counts for every day."""
    return audience.rolling_users(stored_events(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {STORED_EVENTS},
days AS (
    SELECT unnest(generate_series(min(date1), max(date1), INTERVAL 1 DAY))::DATE AS date1
    FROM stored
)
SELECT days.date1,
       count(DISTINCT user_id) FILTER (stored.date1 = days.date1) AS users_1d,
       count(DISTINCT user_id) FILTER (stored.date1 > days.date1 - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       users_1d / nullif(users_30d, 0) AS stickiness
FROM days LEFT JOIN stored ON stored.date1 BETWEEN days.date1 - 29 AND days.date1
GROUP BY days.date1
"""


def new_and_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning users per day, with the cumulative user total."""
    return audience.new_and_returning(stored_events(spark, data_dir))


NEW_AND_RETURNING_USERS_SQL = f"""
WITH {STORED_EVENTS}
SELECT *, (sum(new_users) OVER (ORDER BY date1))::BIGINT AS total_users
FROM (
    SELECT date1, count(DISTINCT user_id) AS user_count,
           count(DISTINCT user_id) FILTER (date1 = first_day) AS new_users,
           count(DISTINCT user_id) FILTER (date1 > first_day) AS returning_users
    FROM (SELECT *, min(date1) OVER (PARTITION BY user_id) AS first_day FROM stored)
    GROUP BY ALL)
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's retention in subsequent weeks."""
    return audience.weekly_retention(stored_events(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
WITH {STORED_EVENTS},
members AS (
    SELECT user_id, min(sunday) AS cohort_week,
           count(*) OVER (PARTITION BY min(sunday)) AS cohort_size
    FROM stored GROUP BY user_id
)
SELECT cohort_week, ((sunday - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM stored JOIN members USING (user_id) GROUP BY 1, 2, 3
"""


def weekly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly user growth into new, retained, resurrected and churned users."""
    return audience.weekly_growth(stored_events(spark, data_dir))


WEEKLY_USER_GROWTH_SQL = f"""
WITH {STORED_EVENTS},
active AS (
    SELECT DISTINCT user_id, sunday AS week_start,
           sunday = min(sunday) OVER (PARTITION BY user_id) AS is_new
    FROM stored
),
earlier AS (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM active)
SELECT week_start, count(is_new) AS user_count, count(*) FILTER (is_new) AS new_users,
       count(is_new) FILTER (was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS resurrected_users,
       count(*) FILTER (is_new IS NULL) AS churned_users
FROM active FULL JOIN earlier USING (user_id, week_start)
WHERE week_start <= (SELECT max(sunday) FROM stored)
GROUP BY ALL
"""


def monthly_visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly distribution of users by number of active days."""
    return audience.monthly_frequency(stored_events(spark, data_dir))


MONTHLY_VISIT_FREQUENCY_SQL = f"""
WITH {STORED_EVENTS}
SELECT month_start, active_days, count(*) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
FROM (
    SELECT date_trunc('month', date1)::DATE AS month_start, user_id,
           count(DISTINCT date1)::INT AS active_days
    FROM stored GROUP BY ALL)
GROUP BY month_start, active_days
"""


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first and last seen, active hours and days, and the longest daily streak per user."""
    return audience.user_activity(stored_events(spark, data_dir))


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {STORED_EVENTS},
streaks AS (
    SELECT *, date1 - (dense_rank() OVER (PARTITION BY user_id ORDER BY date1))::INT AS streak
    FROM stored
)
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(*) AS event_count,
       count(DISTINCT (date1, hour)) AS active_hours, count(DISTINCT date1) AS active_days,
       max(days) AS longest_streak
FROM (SELECT *, count(DISTINCT date1) OVER (PARTITION BY user_id, streak) AS days FROM streaks)
GROUP BY ALL
"""
