"""Ingestion queries: raw data contents, data quality checks and load previews."""

from pyspark.sql import DataFrame, SparkSession

from shoptally import schemas
from shoptally.operators.csv_exports import check_files, parse_export_rows
from shoptally.operators.ingest import (
    HAS_KEY,
    rejected_rows,
    prepare_for_upsert,
    typed_events,
    valid_events,
)
from shoptally.operators.repair import with_repaired_key
from shoptally.plans.sql import (
    EVENT_COLUMNS,
    STORED_EVENTS,
    TYPED_EVENTS,
    id_sql,
    price_sql,
    time_sql,
)
from shoptally.reports import quality
from shoptally.sources.inputs import csv_lines, load_runs, raw_events, stored_events
from shoptally.sources.records import Quarantine
from shoptally.sources.scratch import create_scratch_folder

# CTEs: ``split`` parses lines into unquoted fields; ``accepted`` holds each valid file header.
SPLIT_LINES = rf"""
split AS (
    SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END
               FOR f IN regexp_extract_all(',' || line_text, ',("(?:\\"|[^"])*"|[^,]*)', 1)]
           AS fields
    FROM csv_lines
),
accepted AS (
    SELECT file_name, fields AS names FROM split
    WHERE line_no = 1 AND list_sort(fields) = {sorted(schemas.EVENT)}
)"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of CSV exports into nine string columns, matched by header name."""
    return parse_export_rows(csv_lines(spark, data_dir).drop("line_id"))


CSV_SCAN_SQL = f"""
WITH {SPLIT_LINES}
SELECT file_name, line_no,
       {", ".join(f"nullif(fields[list_position(names, '{c}')], '') AS {c}" for c in schemas.EVENT)}
FROM split JOIN accepted USING (file_name)
WHERE line_no > 1 AND trim(line_text, ' ') <> ''
"""


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV header and count blank lines and lines with too few or too many fields."""
    return check_files(csv_lines(spark, data_dir))


CSV_FILE_CHECK_SQL = f"""
WITH {SPLIT_LINES}
SELECT file_name, header_ok,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (line_no > 1 AND NOT is_data) AS blank_lines,
       CASE WHEN header_ok THEN count(*) FILTER (is_data AND len(fields) < 9) END AS short_lines,
       CASE WHEN header_ok THEN count(*) FILTER (is_data AND len(fields) > 9) END AS long_lines
FROM (
    SELECT *, names IS NOT NULL AS header_ok, line_no > 1 AND trim(line_text, ' ') <> '' AS is_data
    FROM split LEFT JOIN accepted USING (file_name))
GROUP BY file_name, header_ok
"""


def ingest_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw row to the event store schema and add the year and week partition columns."""
    return typed_events(raw_events(spark, data_dir)).select(
        "ingest_seq", *schemas.STORED_EVENT
    )


INGEST_TYPED_SQL = (
    f"WITH {TYPED_EVENTS} SELECT ingest_seq, {EVENT_COLUMNS}, year, week FROM typed"
)


def partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (year, week) partitions a load would rewrite, with incoming row counts."""
    return quality.touched_weeks(raw_events(spark, data_dir))


PARTITION_KEYS_SQL = f"""
WITH {TYPED_EVENTS}
SELECT year, week, count(*) AS row_count, min(date1) AS first_day, max(date1) AS last_day
FROM valid GROUP BY ALL
"""


def store_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to upsert, deduplicated by key keeping the highest ``ingest_seq``."""
    schema = schemas.STORED_EVENT | {"ingest_seq": "bigint"}
    return prepare_for_upsert(
        valid_events(raw_events(spark, data_dir)), ["ingest_seq"], schema
    )


STORE_UPSERT_LATEST_SQL = f"""
WITH {TYPED_EVENTS}
SELECT {EVENT_COLUMNS}, year, week, ingest_seq FROM valid
QUALIFY row_number() OVER (PARTITION BY event_time, user_id ORDER BY ingest_seq DESC) = 1
"""


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows without a valid key in a scratch folder and read them back."""
    quarantine = Quarantine(spark, create_scratch_folder(spark, "quarantine"))
    quarantine.start_over(rejected_rows(raw_events(spark, data_dir)), delivery=data_dir)
    return quarantine.read().select("ingest_seq", "load_id", "reason", *schemas.EVENT)


INGEST_QUARANTINE_SQL = f"""
SELECT ingest_seq, load_id,
       CASE WHEN ({time_sql("event_time")}) IS NULL THEN 'event_time'
            WHEN ({id_sql("user_id")}) IS NULL THEN 'user_id' END AS reason,
       {EVENT_COLUMNS}
FROM raw_events WHERE reason IS NOT NULL
"""


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected row's key after repair, along with the fixes applied."""
    repaired_df = with_repaired_key(rejected_rows(raw_events(spark, data_dir)))
    return repaired_df.selectExpr(
        "ingest_seq",
        "reason",
        *schemas.EVENT_KEY,
        "time_fix",
        "user_fix",
        f"{HAS_KEY} AS loadable",
    )


QUARANTINE_REPAIR_SQL = rf"""
WITH rewritten AS (
    SELECT ingest_seq, reason, user_id AS user_text, regexp_replace(user_id, '^u(\d+)$', '\1') AS u,
           CASE WHEN regexp_full_match(event_time, '.{{10}}T.{{8}}(Z|[+-]..:..)') THEN 'iso_8601'
                WHEN regexp_full_match(event_time, '.{{19}}\.\d{{1,6}} .*') THEN 'fraction'
                WHEN regexp_full_match(event_time, '../../.*') THEN 'day_first'
                WHEN regexp_full_match(event_time, '\d{{10}}') THEN 'epoch_seconds' END AS layout,
           CASE layout
               WHEN 'iso_8601' THEN regexp_replace(event_time, 'T(.{{8}})Z?', ' \1 GMT')
               WHEN 'fraction' THEN regexp_replace(event_time, '\.\d+', '')
               WHEN 'day_first' THEN regexp_replace(event_time, '(..)/(..)/(....)', '\3-\2-\1')
               WHEN 'epoch_seconds' THEN make_timestamp(event_time::BIGINT * 1000000) || ' UTC'
               ELSE event_time END AS t
    FROM ({INGEST_QUARANTINE_SQL})
)
SELECT ingest_seq, reason, event_time, user_id,
       CASE WHEN event_time IS NOT NULL THEN layout END AS time_fix,
       CASE WHEN user_id IS NOT NULL AND u <> user_text THEN 'prefix' END AS user_fix,
       event_time IS NOT NULL AND user_id IS NOT NULL AS loadable
FROM (SELECT *, {time_sql("t")} AS event_time, {id_sql("u")} AS user_id FROM rewritten)
"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing, unparseable and distinct value counts, and max length."""
    return quality.column_profile(raw_events(spark, data_dir))


_CONVERSION_SQL = {
    "timestamp": time_sql,
    "bigint": id_sql,
    "double": price_sql,
    "string": str,
}
RAW_COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS missing,
           count(v) - count({_CONVERSION_SQL[dtype]("v")}) AS unreadable,
           count(DISTINCT v) AS distinct_values, coalesce(max(length(v)), 0)::INT AS max_length
    FROM (SELECT nullif({name}, '') AS v FROM raw_events)
    """ for name, dtype in schemas.EVENT.items())


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an incremental load, classifying each key as insert, update or unchanged."""
    return quality.change_feed(
        stored_events(spark, data_dir), raw_events(spark, data_dir)
    )


_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN n.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in quality.VALUE_COLUMNS
)
MERGE_CHANGE_FEED_SQL = f"""
WITH {STORED_EVENTS}, {TYPED_EVENTS},
compared AS (
    SELECT n.event_time, n.user_id, n.ingest_seq, s.user_id IS NOT NULL AS is_stored,
           nullif(concat_ws(',', {_DIFFERING_COLUMNS}), '') AS differing
    FROM valid n LEFT JOIN stored s ON n.event_time = s.event_time AND n.user_id = s.user_id
    QUALIFY row_number() OVER (PARTITION BY n.event_time, n.user_id ORDER BY n.ingest_seq DESC) = 1
)
SELECT event_time, user_id, ingest_seq,
       CASE WHEN NOT is_stored THEN 'insert' WHEN differing IS NULL THEN 'unchanged'
            ELSE 'update' END AS change,
       CASE WHEN is_stored THEN differing END AS changed_columns
FROM compared
"""


def overwritten_events_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows overwritten on key collision, separating duplicates from lost actions."""
    return quality.overwritten_events(raw_events(spark, data_dir))


OVERWRITTEN_EVENTS_AUDIT_SQL = f"""
WITH keyed AS (
    SELECT DISTINCT ingest_seq, {time_sql("event_time")} AS event_time,
           {id_sql("user_id")} AS user_id,
           [coalesce(event_type, ''), coalesce(product_id, '')] AS action
    FROM raw_events
)
SELECT ingest_seq, event_time, user_id, first(ingest_seq) OVER newest AS winning_seq,
       action = first(action) OVER newest AS same_action
FROM keyed WHERE event_time IS NOT NULL AND user_id IS NOT NULL
WINDOW newest AS (PARTITION BY event_time, user_id ORDER BY ingest_seq DESC)
QUALIFY ingest_seq < winning_seq
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's late-arriving events and the users a same-day count would miss."""
    return quality.late_arrivals(
        raw_events(spark, data_dir), load_runs(spark, data_dir)
    )


# CTE ``arrived``: valid rows with the start time of their load run.
ARRIVED_EVENTS = f"""{TYPED_EVENTS},
arrived AS (
    SELECT valid.*, make_timestamp(epoch_us(started_at)) AS arrived_at
    FROM valid JOIN load_runs USING (load_id)
)"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {ARRIVED_EVENTS}
SELECT date1, count(*) AS row_count, count(*) FILTER (arrived_at::DATE > date1) AS late_rows,
       count(DISTINCT user_id) AS user_count,
       user_count - count(DISTINCT user_id) FILTER (arrived_at::DATE <= date1) AS missed_users,
       max(date_diff('second', event_time, arrived_at)) AS max_delay_seconds
FROM arrived GROUP BY date1
"""


def double_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored IDs that would collide through precision loss if cast to double."""
    return quality.double_id_collisions(stored_events(spark, data_dir))


DOUBLE_ID_COLLISIONS_SQL = """
SELECT column_name, id, min(id) OVER alike AS lowest_id, count(*) AS event_count
FROM (SELECT product_id, category_id, user_id FROM event_store)
     UNPIVOT (id FOR column_name IN (product_id, category_id, user_id))
GROUP BY column_name, id
WINDOW alike AS (PARTITION BY column_name, id::DOUBLE)
QUALIFY count(*) OVER alike > 1
"""
