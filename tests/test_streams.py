"""Check streaming jobs against pure Python references, using synthetic valid and malformed rows."""

import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from shoptally import schemas
from shoptally.sources.tables import Table, WeeklyTable
from shoptally.streaming.counts import (
    LiveUserCounts,
    OnTimeUserCounts,
    SlidingUserCounts,
)
from shoptally.streaming.feed import FileFeed
from shoptally.streaming.ingest import StreamDeduplicator, StoreLoader
from shoptally.streaming.users import CartMatcher, LiveVisits, UserLifetimes
from tests.rows import (
    arrow_table,
    at,
    expected_user_counts,
    data_files,
    sort_rows,
    make_raw_event,
    make_raw_df,
    values,
    write_csv,
)
from tests.stops import stopped_after
from tests.work import make_large_rows, measure_shuffle_ratio

QUARTER, PAUSE, HOUR, DAY = (timedelta(minutes=n) for n in (15, 30, 60, 24 * 60))
LOAD_STARTS = {1: at("2019-12-28 12:00"), 2: at("2019-12-29 13:00")}


def random_actions():
    """Yield ``(time, user, row)`` around a week boundary, on quarter hours or one second later."""
    rng = random.Random(11)
    for seq in range(400):
        time = at("2019-12-27 12:00") + rng.randrange(250) * QUARTER
        time = time + timedelta(seconds=rng.randrange(2))
        user = rng.choice([1, 1, 2, 3, 4, 5])
        event_type = rng.choice(
            ["view", "view", "cart", "purchase", "purchase", "Cart"]
        )
        fields = {
            "event_type": event_type,
            "product_id": rng.choice(["1", "2", "3", None]),
        }
        yield time, user, make_raw_event(seq, time, user, rng.randint(1, 3), **fields)


ACTIONS = list(random_actions())
ACTIONS += ACTIONS[:40]
USER_EVENTS = sorted({(time, user) for time, user, _ in ACTIONS})
INVALID_ROWS = [
    make_raw_event(500, "2019-12-28", "guest"),
    make_raw_event(501, "2019-12-28", 1, event_time=None),
] * 2
ROWS = [row for _, _, row in ACTIONS] + INVALID_ROWS


@pytest.fixture
def stream(spark, tmp_path):
    """Stream all rows in random order in two batches, restarting before the second is committed."""

    def run_job(job_class, **job_kwargs):
        job = job_class(spark, str(tmp_path / "job"), **job_kwargs)
        feed = FileFeed(str(tmp_path / "inbox"), max_files_per_batch=1)
        shuffled_rows = random.Random(2).sample(ROWS, len(ROWS))
        for batch_id in (0, 1):
            write_csv(
                tmp_path / f"inbox/{batch_id}.csv",
                schemas.RAW_EVENT,
                shuffled_rows[batch_id::2],
            )
        with stopped_after(job_class, "apply", call=2):
            job.catch_up(feed)
        job.catch_up(feed)
        return job

    return run_job


def get_event_times_by_user():
    times_by_user = defaultdict(list)
    for time, user in USER_EVENTS:
        times_by_user[user].append(time)
    return times_by_user.items()


def test_stores_latest_version_regardless_of_arrival_order(stream):
    latest_by_key = {}
    for time, user, row in sorted(ACTIONS, key=lambda action: action[2]["ingest_seq"]):
        latest_by_key[time, user] = (time, user, row["event_type"], row["ingest_seq"])
    job = stream(StoreLoader)
    stored_rows = values(job.read(), *schemas.EVENT_KEY, "event_type", "ingest_seq")
    assert stored_rows == sorted(latest_by_key.values())
    assert job.store.records.quarantine.read().count() == len(INVALID_ROWS)


def test_deduplicator_emits_each_distinct_row_once(stream):
    distinct_rows = {tuple(row.get(name) for name in schemas.EVENT) for row in ROWS}
    assert values(stream(StreamDeduplicator).read()) == sort_rows(distinct_rows)


def test_deduplicator_shuffles_batch_and_affected_days_once(spark, tmp_path):
    job = StreamDeduplicator(spark, str(tmp_path))
    rows = make_large_rows()
    job.apply(job.prepare(make_raw_df(spark, *rows[:10])), 0)
    batch_df = job.prepare(make_raw_df(spark, *rows, *rows[-10:]))
    assert 0.5 < measure_shuffle_ratio(spark, lambda: job.apply(batch_df, 1)) < 1.5
    assert values(job.read(), "user_session") == sorted(
        (row["user_session"],) for row in rows
    )


def test_live_counts_match_full_recount(stream):
    assert values(stream(LiveUserCounts).read()) == expected_user_counts(USER_EVENTS)


def test_each_event_falls_in_four_sliding_windows(stream):
    window_users = {
        (t.replace(second=0) - n * QUARTER, user)
        for t, user in USER_EVENTS
        for n in range(4)
    }
    counts = Counter(start for start, _ in window_users)
    expected = sorted(
        (start, start + HOUR, user_count) for start, user_count in counts.items()
    )
    assert values(stream(SlidingUserCounts).read()) == expected


def test_hourly_counts_are_finalized_twelve_hours_after_window_end(stream, tmp_path):
    load_runs = [
        {"load_id": load_id, "started_at": start}
        for load_id, start in LOAD_STARTS.items()
    ]
    pq.write_table(arrow_table(schemas.LOAD_RUN, load_runs), tmp_path / "runs.parquet")
    users, late_counts = defaultdict(set), Counter()
    for time, user, row in ACTIONS:
        if arrival_time := LOAD_STARTS.get(row["load_id"]):
            hour = time.replace(minute=0, second=0)
            is_late = arrival_time > hour + 13 * HOUR
            late_counts[hour] += is_late
            users[hour] |= set() if is_late else {user}
    job = stream(OnTimeUserCounts, load_runs_path=str(tmp_path / "runs.parquet"))
    assert values(job.read()) == sorted(
        (h.date(), h.hour, len(users[h]), late_counts[h]) for h in users
    )
    assert job.late_rows.read().count() == late_counts.total()


def test_lifetimes_use_event_time(stream):
    expected = [
        (u, t[0], t[-1], len({time.date() for time in t}))
        for u, t in get_event_times_by_user()
    ]
    assert values(stream(UserLifetimes).read()) == sorted(expected)


def test_visits_are_extended_and_merged_across_batches(stream):
    expected = []
    for user, times in get_event_times_by_user():
        boundaries = [
            n for n in range(1, len(times)) if times[n] - times[n - 1] > PAUSE
        ]
        for start, end in zip([0, *boundaries], [*boundaries, len(times)]):
            expected.append((user, times[start], times[end - 1], end - start))
    assert values(stream(LiveVisits).read()) == sorted(expected)


@pytest.mark.parametrize("step", ["append_missing", "replace_partitions"])
def test_late_event_merges_visits_across_weeks_after_interruption(
    spark, tmp_path, step
):
    job = LiveVisits(spark, str(tmp_path))
    first_time = "2019-12-28 23:40"
    last_time = "2019-12-29 00:30"
    job.apply(
        job.prepare(
            make_raw_df(
                spark, make_raw_event(1, first_time, 1), make_raw_event(2, last_time, 1)
            )
        ),
        0,
    )
    late_df = job.prepare(
        make_raw_df(
            spark,
            make_raw_event(3, "2019-12-29 00:00", 1),
            make_raw_event(4, last_time, 1),
        )
    )
    with stopped_after(WeeklyTable, step):
        job.apply(late_df, 1)
    job.apply(late_df, 1)
    assert values(job.read()) == [(1, at(first_time), at(last_time), 3)]


def test_matches_purchases_to_carts_regardless_of_arrival_order(stream):
    def get_events_by_type(event_type):
        events = (
            (u, row["product_id"], t)
            for t, u, row in ACTIONS
            if row["event_type"] == event_type
        )
        return {(user, int(product), time) for user, product, time in events if product}

    expected = []
    for *key, time in get_events_by_type("purchase"):
        cart_times = [
            t
            for *cart_key, t in get_events_by_type("cart")
            if cart_key == key and time - DAY <= t <= time
        ]
        cart_time = max(cart_times, default=None)
        expected.append(
            (*key, time, cart_time, cart_time and (time - cart_time).total_seconds())
        )
    assert values(stream(CartMatcher).read()) == sort_rows(expected)


@pytest.mark.parametrize(
    "job_class",
    [
        StoreLoader,
        LiveUserCounts,
        SlidingUserCounts,
        UserLifetimes,
        LiveVisits,
        CartMatcher,
    ],
)
def test_results_are_empty_without_valid_rows(spark, tmp_path, job_class):
    job = job_class(spark, str(tmp_path))
    assert job.read().isEmpty()
    job.apply(job.prepare(make_raw_df(spark, *INVALID_ROWS)), 0)
    assert job.read().isEmpty()


def process_batch(job, batch_id, *rows):
    job.apply(job.prepare(make_raw_df(job.spark, *rows)), batch_id)


@contextmanager
def unreadable(folder):
    original_contents = {file: file.read_bytes() for file in data_files(folder)}
    assert original_contents
    for file in original_contents:
        file.write_text("corrupted on purpose for this test")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_batch_writes_only_affected_users_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UserLifetimes, "MERGE_EVERY", 3)
    job = UserLifetimes(spark, str(tmp_path))
    process_batch(
        job, 0, make_raw_event(1, "2019-12-28", 1), make_raw_event(2, "2019-12-28", 2)
    )
    with unreadable(job.users.path):
        process_batch(
            job,
            1,
            make_raw_event(2, "2019-12-28", 2),
            make_raw_event(3, "2019-12-29", 2),
        )
    with stopped_after(Table, "clear_partitions"):
        process_batch(job, 2, make_raw_event(4, "2019-12-29", 3))
    process_batch(job, 2, make_raw_event(4, "2019-12-29", 3))
    assert values(job.read(), "user_id", "active_days") == [(1, 1), (2, 2), (3, 1)]
    assert {file.parent.name for file in data_files(job.users.path)} == {"batch=2"}


def test_batch_extends_long_visit_without_reading_unrelated_weeks(spark, tmp_path):
    job = LiveVisits(spark, str(tmp_path))
    start = at("2019-12-10")
    long_visit_rows = [make_raw_event(n, start + n * PAUSE, 1) for n in range(900)]
    process_batch(job, 0, *long_visit_rows, make_raw_event(900, "2019-11-20", 1))
    with unreadable(f"{job.visits.path}/year=2019/week=47"):
        process_batch(job, 1, make_raw_event(901, start + 900 * PAUSE, 1))
    assert values(job.read(), "started_at", "event_count") == [
        (at("2019-11-20"), 1),
        (start, 901),
    ]


def test_batch_does_not_read_late_rows_from_other_weeks(spark, tmp_path):
    load_runs = arrow_table(
        schemas.LOAD_RUN, [{"load_id": 1, "started_at": at("2019-12-29")}]
    )
    pq.write_table(load_runs, tmp_path / "runs.parquet")
    job = OnTimeUserCounts(spark, str(tmp_path / "job"), str(tmp_path / "runs.parquet"))
    process_batch(
        job, 0, make_raw_event(1, "2019-11-20", 1), make_raw_event(2, "2019-12-20", 1)
    )
    with unreadable(f"{job.late_rows.path}/year=2019/week=47"):
        process_batch(job, 1, make_raw_event(3, "2019-12-20", 2))
    assert values(job.read(), "late_rows") == [(1,), (2,)]
