"""Queries that run a job in a new scratch folder and return its output."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.jobs.arguments import FULL, CountJobArgs
from shoptally.jobs.count import run_count, read_user_activity
from shoptally.jobs.mart import ProductMart
from shoptally.jobs.replay import (
    REJECTED_RUN_SCHEMA,
    RUN_LABEL_SCHEMA,
    replay_counts,
    replay_loads,
)
from shoptally.jobs.summaries import ActiveUserHours
from shoptally.operators.ingest import valid_events
from shoptally.plans.ingest import ARRIVED_EVENTS
from shoptally.plans.sql import (
    EVENT_COLUMNS,
    STORED_EVENTS,
    TYPED_EVENTS,
    user_counts_sql,
)
from shoptally.schemas import WEEK
from shoptally.sources.collections import CountCollections
from shoptally.sources.event_store import EventStore
from shoptally.sources.inputs import count_runs, load_runs, raw_events, stored_events
from shoptally.sources.scratch import create_scratch_folder
from shoptally.sources.tables import Table

STORE_TABLE = "event_store.parquet"


def scan_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the two event store columns needed for a full count."""
    return read_user_activity(EventStore(spark, f"{data_dir}/{STORE_TABLE}"))


SCAN_PROJECTED_SQL = f"WITH {STORED_EVENTS} SELECT event_time, user_id FROM stored"


def count_users_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full count of the event store and return the hourly and daily collections."""
    return _full_count(spark, data_dir).read()


COUNT_USERS_FULL_SQL = f"WITH {STORED_EVENTS} {user_counts_sql('stored')}"


def count_documents_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full count of the event store and return each document as a JSON string."""
    return _full_count(spark, data_dir).read_lines()


COUNT_DOCUMENTS_JSON_SQL = f"""
SELECT CASE grain WHEN 'hour' THEN 'hourly' ELSE 'daily' END AS collection,
       concat('{{"date1":"', date1, '"', ',"hour":' || hour, ',"user_count":', user_count, '}}')
           AS document
FROM ({COUNT_USERS_FULL_SQL})
"""


def _full_count(spark: SparkSession, data_dir: str) -> CountCollections:
    job_args = CountJobArgs(
        store_space=data_dir,
        store_table=STORE_TABLE,
        result_db=create_scratch_folder(spark, "counts"),
        hourly_collection="hourly",
        daily_collection="daily",
        incremental_run=FULL,
    )
    return run_count(spark, job_args)


def load_runs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the load run history and return the resulting event store."""
    scratch_dir = create_scratch_folder(spark, "replay")
    store = EventStore(spark, f"{scratch_dir}/events")
    rejected_runs = Table(spark, f"{scratch_dir}/refused_runs", REJECTED_RUN_SCHEMA)
    replay_loads(
        store, load_runs(spark, data_dir), raw_events(spark, data_dir), rejected_runs
    )
    return store.read()


LOAD_RUNS_REPLAY_SQL = f"""
WITH {TYPED_EVENTS},
accepted AS (
    SELECT * FROM load_runs
    WHERE store_space <> '' AND store_table <> '' AND csv_file <> ''
      AND incremental_run IN ('0', '1')
)
SELECT {EVENT_COLUMNS}, year, week
FROM valid JOIN accepted run USING (load_id)
WHERE NOT EXISTS (FROM accepted WHERE incremental_run = '0' AND load_id > run.load_id)
QUALIFY row_number()
        OVER (PARTITION BY event_time, user_id ORDER BY load_id DESC, ingest_seq DESC) = 1
"""


def count_runs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the count run history and return the resulting documents with their run IDs."""
    scratch_dir = create_scratch_folder(spark, "replay")
    collections = CountCollections.in_folder(
        spark, scratch_dir, labels=RUN_LABEL_SCHEMA
    )
    replay_counts(
        collections,
        count_runs(spark, data_dir),
        load_runs(spark, data_dir),
        raw_events(spark, data_dir),
        refused=Table(spark, f"{scratch_dir}/refused_runs", REJECTED_RUN_SCHEMA),
    )
    return collections.read()


COUNT_RUNS_REPLAY_SQL = f"""
WITH {ARRIVED_EVENTS},
accepted AS (
    SELECT run_id, make_timestamp(epoch_us(started_at)) AS began, incremental_run = '0' AS is_full,
           row_number() OVER (ORDER BY started_at, run_id) AS turn
    FROM count_runs
    WHERE store_space <> '' AND store_table <> '' AND result_db <> '' AND hourly_collection <> ''
      AND daily_collection <> '' AND incremental_run IN ('0', '1')
),
seen AS (
    SELECT run_id, user_id, date1, hour
    FROM accepted run JOIN arrived ON arrived_at <= began AND (is_full OR date1 = began::DATE)
    WHERE NOT EXISTS (FROM accepted WHERE is_full AND turn > run.turn)
)
{user_counts_sql("seen", by="run_id")}
"""


def active_user_hours_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the active user-hours table from the event store and merge in the valid raw rows."""
    table = ActiveUserHours(spark, create_scratch_folder(spark, "user-hours"))
    table.build(stored_events(spark, data_dir))
    table.merge(valid_events(raw_events(spark, data_dir)))
    return table.read().drop(*WEEK)


ACTIVE_USER_HOURS_MERGE_SQL = f"""
WITH {STORED_EVENTS}, {TYPED_EVENTS}
SELECT user_id, date1, hour, bool_and(is_loaded) AS is_new
FROM (
    SELECT user_id, date1, hour, false AS is_loaded FROM stored
    UNION ALL SELECT user_id, date1, hour, true FROM valid)
GROUP BY ALL
"""


def product_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product mart from stored events and return daily facts with product attributes."""
    mart = ProductMart(spark, create_scratch_folder(spark, "mart"))
    mart.build(stored_events(spark, data_dir))
    return mart.read()


PRODUCT_MART_SQL = f"""
WITH {STORED_EVENTS},
products AS (
    SELECT product_id,
           any_value(category_id ORDER BY event_time DESC, user_id DESC) AS category_id,
           any_value(category_code ORDER BY event_time DESC, user_id DESC) AS category_code,
           any_value(brand ORDER BY event_time DESC, user_id DESC) AS brand
    FROM stored GROUP BY product_id
)
SELECT date1, product_id, p.category_id, p.category_code, p.brand,
       count(DISTINCT user_id) AS user_count, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM stored LEFT JOIN products p USING (product_id)
GROUP BY ALL
"""
