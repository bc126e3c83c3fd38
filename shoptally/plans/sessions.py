"""Queries on sessions and visits."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.plans.sql import STORED_EVENTS, visits_sql
from shoptally.reports import sessions
from shoptally.sources.inputs import stored_events


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each recorded session: span, entry product, products seen, purchases, revenue."""
    return sessions.session_summaries(stored_events(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
WITH {STORED_EVENTS}
SELECT user_id, user_session, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS event_count, count(DISTINCT product_id) AS product_count,
       first(product_id ORDER BY event_time) AS entry_product_id,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM stored WHERE user_session IS NOT NULL GROUP BY ALL
"""


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity gaps over 30 minutes."""
    return sessions.visits(stored_events(spark, data_dir))


ACTIVITY_SESSIONS_SQL = f"WITH {STORED_EVENTS} {visits_sql('stored')}"


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions reaching each funnel stage in order: view, cart, purchase."""
    return sessions.purchase_funnel(stored_events(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
WITH {STORED_EVENTS},
viewing AS (
    SELECT *, min(event_time) FILTER (event_type = 'view')
              OVER (PARTITION BY user_id, user_session) AS viewed_at
    FROM stored WHERE user_session IS NOT NULL
),
carting AS (
    SELECT *, min(event_time) FILTER (event_type = 'cart' AND event_time > viewed_at)
              OVER (PARTITION BY user_id, user_session) AS carted_at
    FROM viewing
)
SELECT date1, count(*) AS sessions, count(viewed_at) AS viewed, count(carted_at) AS carted,
       count(purchased_at) AS purchased
FROM (
    SELECT user_id, user_session, viewed_at, carted_at, min(date1) AS date1,
           min(event_time) FILTER (event_type = 'purchase' AND event_time > carted_at)
               AS purchased_at
    FROM carting GROUP BY ALL)
GROUP BY ALL
"""


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components linked by shared session tokens."""
    return sessions.linked_users(stored_events(spark, data_dir))


LINKED_USERS_SQL = f"""
WITH RECURSIVE
tokens AS (
    SELECT DISTINCT user_id, user_session FROM event_store
    WHERE user_session <> '{sessions.PLACEHOLDER_SESSION}'
),
links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM tokens a JOIN tokens b USING (user_session)
),
reach(user_id, member) AS (
    SELECT DISTINCT user_id, user_id FROM event_store
    UNION SELECT user_id, other FROM reach JOIN links ON member = one
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""
