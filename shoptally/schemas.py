"""Table schemas, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# The nine columns of a shop event. Ids are integers because adjacent ids above 2^53 can collide
# as doubles.
EVENT = {
    "event_time": "timestamp",
    "event_type": "string",
    "product_id": "bigint",
    "category_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "user_id": "bigint",
    "price": "double",
    "user_session": "string",
}
EVENT_TEXT = dict.fromkeys(EVENT, "string")
EVENT_KEY = ("event_time", "user_id")
SESSION_KEY = ("user_id", "user_session")

WEEK = {"year": "int", "week": "int"}
STORED_EVENT = EVENT | WEEK

# A raw event: its ingestion sequence number, its load id and the event columns as strings.
RAW_EVENT = {"ingest_seq": "bigint", "load_id": "bigint"} | EVENT_TEXT

CSV_LINE = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
LINE_KEY = ("file_name", "line_no")

_RUN = {
    "started_at": "timestamp",
    "incremental_run": "string",
    "store_space": "string",
    "store_table": "string",
}
LOAD_RUN = {"load_id": "bigint"} | _RUN | {"csv_file": "string"}
COUNT_RUN = (
    {"run_id": "bigint"}
    | _RUN
    | {
        "result_db": "string",
        "hourly_collection": "string",
        "daily_collection": "string",
    }
)

ERASURE_REQUEST = {
    "request_id": "bigint",
    "user_id": "bigint",
    "requested_at": "timestamp",
}

HOURLY_COUNT = {"date1": "date", "hour": "int", "user_count": "bigint"}
DAILY_COUNT = {"date1": "date", "user_count": "bigint"}


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
