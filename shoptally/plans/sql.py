"""DuckDB SQL fragments shared by the ``*_SQL`` statements. Timestamps are timezone-naive UTC."""

# CTE ``stored``: the event store with each row's date, hour and week start (Sunday).
STORED_EVENTS = """
stored AS (
    SELECT *, event_time::DATE AS date1, hour(event_time)::INT AS hour,
           event_time::DATE - dayofweek(event_time)::INT AS sunday
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM event_store)
)"""

EVENT_COLUMNS = (
    "event_time, event_type, product_id, category_id, category_code, brand, user_id, price,"
    " user_session"
)


def time_sql(text: str) -> str:
    """Build SQL to parse a raw timestamp. Supports UTC and GMT, with an optional offset."""
    pattern = (
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d (UTC|GMT)([+-]\d\d:[0-5]\d)?"
    )
    offset = f"try_cast({text}[24:26] AS INT) * 60 + try_cast({text}[24] || {text}[28:29] AS INT)"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
        THEN try_strptime({text}[:19], '%Y-%m-%d %H:%M:%S') - to_minutes(coalesce({offset}, 0))
        END"""


def id_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *')"
        f" THEN try_cast(trim({text}) AS BIGINT) END"
    )


def price_sql(text: str) -> str:
    price_expr = f"try_cast(trim({text}) AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    is_valid = f"regexp_full_match({text}, '{pattern}') AND isfinite({price_expr})"
    return f"CASE WHEN {is_valid} THEN {price_expr} END"


def partition_sql(date_expr: str) -> str:
    """Build SQL to derive the ``year`` and ``week`` partition columns from a date."""
    saturday = f"{date_expr} + (6 - dayofweek({date_expr}))::INT"
    return f"year({date_expr})::INT AS year, ((dayofyear({saturday}) + 6) // 7)::INT AS week"


def typed_sql(raw_relation: str) -> str:
    """Build the CTEs ``typed`` (all raw rows after casting) and ``valid`` (non-null keys only)."""
    return f"""
typed AS (
    SELECT *, {partition_sql("event_time::DATE")}
    FROM (
        SELECT * REPLACE (
            {time_sql("event_time")} AS event_time,
            nullif(event_type, '') AS event_type,
            {id_sql("product_id")} AS product_id,
            {id_sql("category_id")} AS category_id,
            nullif(category_code, '') AS category_code,
            nullif(brand, '') AS brand,
            {id_sql("user_id")} AS user_id,
            {price_sql("price")} AS price,
            nullif(user_session, '') AS user_session)
        FROM {raw_relation})
),
valid AS (
    SELECT *, event_time::DATE AS date1, hour(event_time)::INT AS hour
    FROM typed WHERE event_time IS NOT NULL AND user_id IS NOT NULL
)"""


TYPED_EVENTS = typed_sql("raw_events")


def user_counts_sql(relation: str, by: str = "") -> str:
    """Build SQL to count hourly and daily users in a relation with ``user_id, date1, hour``."""
    group_cols = f"{by}, " if by else ""
    return f"""
SELECT {group_cols}CASE WHEN grouping(hour) = 1 THEN 'day' ELSE 'hour' END AS grain, date1, hour,
       count(DISTINCT user_id) AS user_count
FROM {relation} GROUP BY GROUPING SETS (({group_cols}date1, hour), ({group_cols}date1))"""


def visits_sql(relation: str) -> str:
    """Build SQL to sessionize a relation of distinct ``user_id, event_time`` rows into visits."""
    return f"""
SELECT user_id, visit_no, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS event_count
FROM (
    SELECT *, (sum(starts) OVER (PARTITION BY user_id ORDER BY event_time))::BIGINT AS visit_no
    FROM (
        SELECT user_id, event_time,
               CASE WHEN event_time <= lag(event_time)
                                       OVER (PARTITION BY user_id ORDER BY event_time)
                                       + INTERVAL 1800 SECOND THEN 0 ELSE 1 END AS starts
        FROM {relation}))
GROUP BY ALL"""
