"""Generate a small synthetic e-commerce dataset with many edge cases.

The data is skewed: one user and one product account for a third of the events. Timestamps fall on
hour, day, week and inactivity-gap boundaries, and most string fields contain dirty values.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptally import schemas
from shoptally.reports.sessions import PLACEHOLDER_SESSION
from tests.rows import arrow_table, at, make_event, make_raw_event

HOT_USER, HOT_PRODUCT = 7, 100
USERS = [*range(1, 40), 0, -5, 2**53, 2**53 + 1, 2**63 - 1, -(2**63)]
ERASED_USERS = [HOT_USER, HOT_USER, 2**53 + 1, 999, None]
FIRST_DAY = at("2019-11-01")
CLOCK_SKEW_TIMES = [at("2019-01-01"), at("2019-01-05 23:59:59"), at("2019-11-03 05:30")]
GAPS = [1, 1, 59, 299, 300, 301, 1799, 1800, 1801, 3600, 86_399, 86_400, 86_401]

TYPES = (
    ["view"] * 4
    + ["cart", "purchase"] * 3
    + ["remove_from_cart", "VIEW", " cart", None]
)
CODES = ["a", "a.b", "a.b.c", "a..b", ".a", "b.", "...", "A.b", None]
BRANDS = ["acme", "Acme ", "café", "café", 'say "hi", inc', "\U0001f600", None]
PRICES = [1.5, 1.5, 1.5, 2.25, 0.0, -3.0, None]

TIME_TEXTS = [
    "2019-12-29 05:00:00 GMT+05:30",
    "2019-12-28 20:00:00 GMT-04:00",
    "2019-12-29 00:00:00 GMT",
    "1969-12-31 23:59:59 UTC",
    "2020-12-31 12:00:00 UTC",
    "2019-02-29 10:00:00 UTC",
    "2019-12-29 24:00:00 UTC",
    "2019-12-29 10:00:00",
    "2019-12-29 10:00:00.250 UTC",
    "2019-12-29T10:00:01Z",
    "29/12/2019 10:00:02 UTC",
    "1577613603",
    "",
    None,
]
ID_TEXTS = [
    "007",
    "+7",
    " 7 ",
    "-0",
    "u7",
    "7.0",
    "1e3",
    "9223372036854775808",
    "guest",
    "",
    None,
]
PRICE_TEXTS = ["1.5", " 2.25 ", "-3", "12,50", "$3", "NaN", "Infinity", "", None]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(20)
    stored_events = _stored_events(rng)
    raw_events = _raw_events(rng, stored_events)
    tables = {
        "event_store": arrow_table(schemas.STORED_EVENT, stored_events),
        "raw_events": arrow_table(schemas.RAW_EVENT, raw_events),
        "csv_lines": arrow_table(schemas.CSV_LINE, _csv_lines(rng, raw_events)),
        "load_runs": arrow_table(schemas.LOAD_RUN, _load_runs()),
        "count_runs": arrow_table(schemas.COUNT_RUN, _count_runs()),
        "erasure_requests": arrow_table(
            schemas.ERASURE_REQUEST, enumerate(ERASED_USERS)
        ),
        "events": _feed(stored_events),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _stored_events(rng: random.Random) -> list[dict]:
    start_times = [
        FIRST_DAY + timedelta(hours=6 * n, seconds=rng.choice([0, -1]))
        for n in range(270)
    ]
    events_by_key = {}
    for start in start_times + CLOCK_SKEW_TIMES:
        for _ in range(rng.choice([0, 1, 1, 3])):
            events_by_key |= {
                (row["event_time"], row["user_id"]): row for row in _session(rng, start)
            }
    return rng.sample(list(events_by_key.values()), len(events_by_key))


def _session(rng: random.Random, event_time: datetime) -> list[dict]:
    user_id = HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)
    user_session_id = f"{user_id}-{rng.randrange(3)}"
    session_id = rng.choice(
        [user_session_id] * 8
        + [f"shared-{rng.randrange(20)}", PLACEHOLDER_SESSION, None]
    )
    rows = []
    for _ in range(rng.randint(1, 7)):
        product_id = rng.choice(
            [HOT_PRODUCT] * 3 + [101, 102, 103, -1, 2**53 + 1, None]
        )
        fields = {
            "event_type": rng.choice(TYPES),
            "product_id": product_id,
            "category_id": rng.choice([2**60, 2**60 + 1, 2**61, None]),
            "category_code": rng.choice(CODES),
            "brand": rng.choice(BRANDS),
            "price": rng.choice(PRICES),
            "user_session": session_id,
        }
        rows.append(make_event(event_time, user_id, **fields))
        event_time += timedelta(seconds=rng.choice(GAPS))
    return rows


def _raw_events(rng: random.Random, stored_events: list[dict]) -> list[dict]:
    """Generate raw events: duplicates and updates of stored events, new events, and a hot key."""
    recent_events = [
        row for row in stored_events if row["event_time"] >= at("2019-12-24")
    ]
    start_times = (at("2019-12-28") + timedelta(hours=3 * n) for n in range(60))
    source_events = recent_events + [
        row for start in start_times for row in _session(rng, start)
    ]
    source_events += [recent_events[0]] * (len(source_events) // 2)
    rows = []
    for seq, source in enumerate(rng.choices(source_events, k=900)):
        fields = {
            name: source[name]
            for name in schemas.EVENT
            if name not in schemas.EVENT_KEY
        }
        row = make_raw_event(
            3 * seq, source["event_time"], source["user_id"], rng.randint(1, 9)
        )
        row |= {
            name: None if value is None else str(value)
            for name, value in fields.items()
        }
        dirty_values = {
            "event_time": TIME_TEXTS,
            "user_id": ID_TEXTS,
            "product_id": ID_TEXTS,
        }
        dirty_values |= {"price": PRICE_TEXTS, "event_type": TYPES, "brand": [""]}
        rows.append(
            row
            | {k: rng.choice(v) for k, v in dirty_values.items() if rng.random() < 0.1}
        )
    rows.append({"ingest_seq": 10_000, "load_id": 9})
    return rows + rng.sample(rows, 50)


def _csv_lines(rng: random.Random, raw_events: list[dict]) -> list[tuple]:
    columns = list(schemas.EVENT)
    headers = {
        "plain.csv": columns,
        "reversed.csv": columns[::-1],
        "misnamed.csv": ["Event_Time", *columns[1:]],
        "doubled.csv": [*columns, "brand"],
    }
    rows = [
        ("header_only.csv", 1, _csv_line(columns)),
        ("headless.csv", 2, _csv_line(columns)),
    ]
    for file_name, header in headers.items():
        lines = [
            _csv_line([event.get(n) for n in header])
            for event in rng.sample(raw_events, 60)
        ]
        lines += [
            "",
            "   ",
            ",",
            "only one field",
            lines[0],
            lines[1] + ",more",
            ",".join(header),
        ]
        rows += [
            (file_name, line_no, line)
            for line_no, line in enumerate([",".join(header), *lines], 1)
        ]
    return [
        (2 * line_id, *row) for line_id, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _csv_line(fields: list[str | None]) -> str:
    escaped = [(field or "").replace('"', '\\"') for field in fields]
    return ",".join(
        f'"{field}"' if set(field) & set('",_') else field for field in escaped
    )


def _load_runs() -> list[tuple]:
    """Build the load run records. Load 9 has events but no run; load 10 has a run but no events."""
    modes = {1: "1", 2: "0", 3: "1", 4: "00", 5: "1", 6: None, 7: "0", 8: "1", 10: "1"}
    runs = []
    for load_id, mode in modes.items():
        started_at = at("2019-12-26") + timedelta(hours=25 * load_id)
        runs.append(
            (
                load_id,
                started_at,
                mode,
                "shop",
                "" if load_id == 7 else "events",
                "a.csv",
            )
        )
    return runs


def _count_runs() -> list[tuple]:
    runs = [
        (1, "2019-12-27 23:00", "1", "counts"),
        (5, "2019-12-29 03:00", "0", "counts"),
        (2, "2019-12-29 03:00", "1", "counts"),
        (6, "2019-12-29 23:00", "1", "counts"),
        (7, "2019-12-29 23:30", "1", "counts"),
        (8, "2019-12-31 23:00", "0", None),
        (9, "2020-01-01 23:00", "true", "counts"),
        (10, "2020-01-03 00:00", "1", "counts"),
    ]
    return [
        (run_id, at(ts), mode, "shop", "events", db, "h", "d")
        for run_id, ts, mode, db in runs
    ]


def _feed(stored_events: list[dict]) -> pa.Table:
    """Build a timezone-naive event feed with duplicates, null timestamps and null user ids."""
    pairs = [
        (row["event_time"].replace(tzinfo=None), row["user_id"])
        for row in stored_events[:300]
    ]
    pairs += (
        pairs[:20] + [(ts, None) for ts, _ in pairs[:20]] + [(None, 1), (None, None)]
    )
    timestamps, user_ids = zip(*pairs)
    return pa.table(
        {"ts": pa.array(timestamps, pa.timestamp("us")), "user_id": pa.array(user_ids)}
    )
