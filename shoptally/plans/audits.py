"""Queries that audit the store and the published counts."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.jobs.replay import published_counts
from shoptally.operators.ingest import valid_events
from shoptally.plans.jobs import COUNT_RUNS_REPLAY_SQL
from shoptally.plans.sql import (
    STORED_EVENTS,
    TYPED_EVENTS,
    partition_sql,
    user_counts_sql,
)
from shoptally.reports.audits import audit_counts, audit_store
from shoptally.sources.inputs import count_runs, load_runs, raw_events, stored_events


def store_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with null keys, duplicate keys or the wrong year or week per store partition."""
    return audit_store(stored_events(spark, data_dir))


STORE_KEY_AUDIT_SQL = f"""
WITH {STORED_EVENTS},
judged AS (
    SELECT year AS filed_year, week AS filed_week, {partition_sql("date1")},
           CASE WHEN event_time IS NOT NULL AND user_id IS NOT NULL
                THEN (event_time, user_id) END AS k
    FROM stored
)
SELECT filed_year AS year, filed_week AS week, count(*) AS row_count,
       count(*) - count(k) AS keyless_rows,
       count(k) FILTER (judged.year <> filed_year OR judged.week <> filed_week) AS misfiled_rows,
       count(k) - count(DISTINCT k) AS surplus_rows,
       keyless_rows + misfiled_rows + surplus_rows = 0 AS is_sound
FROM judged GROUP BY filed_year, filed_week
"""


def published_counts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the counts published by scheduled runs against all valid events received so far."""
    raw = raw_events(spark, data_dir)
    published = published_counts(
        count_runs(spark, data_dir), load_runs(spark, data_dir), raw
    )
    return audit_counts(published, valid_events(raw))


PUBLISHED_COUNTS_AUDIT_SQL = f"""
WITH {TYPED_EVENTS},
published AS (
    SELECT grain, date1, coalesce(hour, -1) AS h, count(*) AS copies, max(user_count) AS highest
    FROM ({COUNT_RUNS_REPLAY_SQL}) GROUP BY ALL
),
fresh AS (
    SELECT grain, date1, coalesce(hour, -1) AS h, user_count AS users
    FROM ({user_counts_sql("valid")})
)
SELECT grain, date1, nullif(h, -1) AS hour, coalesce(copies, 0) AS documents,
       highest AS published_count, coalesce(users, 0) AS user_count,
       CASE WHEN documents = 0 THEN 'missing' WHEN highest < user_count THEN 'stale'
            WHEN highest > user_count THEN 'overstated' WHEN documents > 1 THEN 'repeated'
            ELSE 'current' END AS verdict
FROM published FULL JOIN fresh USING (grain, date1, h)
"""
