from datetime import date

import pytest

from shoptally.functions.days import DaySet
from shoptally.jobs import cycles
from shoptally.jobs.arguments import FULL, INCREMENTAL, CountJobArgs
from shoptally.jobs.count import backfill, count_all, recount, run_count
from shoptally.jobs.summaries import ActiveUserHours
from shoptally.operators.counts import user_counts, users_per_day
from shoptally.reports.audits import audit_counts
from shoptally.sources.deliveries import Delivery
from tests.rows import (
    at,
    expected_user_counts,
    data_files,
    make_event,
    make_events_df,
    make_raw_event,
    make_raw_df,
    values,
)
from tests.stops import stopped_after

SATURDAY = date(2019, 12, 28)
SUNDAY = date(2019, 12, 29)
NEW_YEAR = date(2020, 1, 1)
USER_EVENTS = [
    (at("2019-01-02 08:00"), 1),
    (at("2019-12-28 23:59:59"), 1),
    (at("2019-12-29 00:00"), 1),
    (at("2019-12-29 00:30"), 2**53),
    (at("2019-12-29 00:30"), 2**53 + 1),
    (at("2019-12-29 05:00"), 1),
    (at("2019-12-29 05:01"), 1),
    (at("2020-01-01 23:00"), 2),
]
EXPECTED_COUNTS = expected_user_counts(USER_EVENTS)
LATE_EVENTS = [
    (at("2019-12-28 10:00"), 5),
    (at("2019-12-29 05:30"), 5),
    (at("2020-01-09 01:00"), 5),
]


@pytest.fixture
def events(spark):
    return make_events_df(
        spark, *(make_event(event_time, user_id) for event_time, user_id in USER_EVENTS)
    )


@pytest.fixture
def store(store, events):
    store.overwrite(events)
    return store


@pytest.fixture
def late(spark):
    return Delivery(
        "late",
        make_raw_df(
            spark,
            *(make_raw_event(seq, *event) for seq, event in enumerate(LATE_EVENTS)),
        ),
    )


def make_count_run(base_dir, mode):
    table_names = {
        "store_table": "events",
        "hourly_collection": "hourly",
        "daily_collection": "daily",
    }
    return CountJobArgs(
        store_space=str(base_dir),
        result_db=str(base_dir),
        incremental_run=mode,
        **table_names,
    )


def filter_by_days(counts, *days):
    return [row for row in counts if row[1] in days]


def test_counts_distinct_users_per_hour_and_per_day(events):
    assert filter_by_days(values(user_counts(events)), SUNDAY) == [
        ("day", SUNDAY, None, 3),
        ("hour", SUNDAY, 0, 3),
        ("hour", SUNDAY, 5, 1),
    ]


def test_null_user_ids_count_as_one_user(spark):
    events = make_events_df(
        spark, *(make_event("2019-12-29", user_id) for user_id in (1, 1, 2, None, None))
    )
    assert values(users_per_day(events)) == [(SUNDAY, 3)]
    assert values(user_counts(events), "user_count") == [(3,), (3,)]


def test_full_run_overwrites_all_documents(spark, store, collections, tmp_path):
    collections.append(user_counts(make_events_df(spark, make_event("2018-05-05", 1))))
    assert (
        values(run_count(spark, make_count_run(tmp_path, FULL)).read())
        == EXPECTED_COUNTS
    )
    documents = values(collections.read_lines())
    assert ("hourly", '{"date1":"2019-12-29","hour":5,"user_count":1}') in documents
    assert ("daily", '{"date1":"2019-12-29","user_count":3}') in documents


def test_missing_store_raises_and_preserves_documents(
    spark, events, collections, tmp_path
):
    collections.append(user_counts(events))
    with pytest.raises(FileNotFoundError):
        run_count(spark, make_count_run(tmp_path, FULL))
    assert values(collections.read()) == EXPECTED_COUNTS


@pytest.mark.parametrize(("append", "copies"), [(False, 1), (True, 2)])
def test_incremental_run_overwrites_or_appends_run_date(
    spark, store, tmp_path, append, copies
):
    job_args = make_count_run(tmp_path, INCREMENTAL)
    for day in (SUNDAY, SUNDAY, date(2019, 12, 30)):
        collections = run_count(spark, job_args, run_date=day, append=append)
    assert values(collections.read()) == [
        row for row in filter_by_days(EXPECTED_COUNTS, SUNDAY) for _ in range(copies)
    ]


def test_backfill_is_idempotent_across_overlaps_and_retries(store, collections):
    backfill(store, collections, date(2019, 12, 20), SUNDAY)
    saturday_files = data_files(f"{collections.hourly.path}/year=2019/week=52")
    with stopped_after(collections.daily, "finish_interrupted_swap"):
        backfill(store, collections, SUNDAY, NEW_YEAR)
    backfill(store, collections, SUNDAY, NEW_YEAR)
    assert values(collections.read()) == filter_by_days(
        EXPECTED_COUNTS, SATURDAY, SUNDAY, NEW_YEAR
    )
    assert data_files(f"{collections.hourly.path}/year=2019/week=52") == saturday_files


def test_recount_deletes_documents_for_day_without_events(spark, store, collections):
    count_all(store, collections)
    store.overwrite(make_events_df(spark))
    recount(store, collections, DaySet.only(SUNDAY))
    assert values(collections.read()) == [
        row for row in EXPECTED_COUNTS if row[1] != SUNDAY
    ]


def test_daily_incremental_publishes_only_run_date(store, collections, late):
    count_all(store, collections)
    cycles.run_daily_incremental(store, collections, late, SUNDAY)
    assert values(collections.read()) == expected_user_counts(
        [*USER_EVENTS, LATE_EVENTS[1]]
    )


def test_late_events_are_counted_by_event_date(store, collections, late):
    count_all(store, collections)
    report = values(cycles.load_and_recount(store, collections, late))
    assert [row[:4] for row in report] == expected_user_counts(
        USER_EVENTS + LATE_EVENTS
    )
    assert [row[3:] for row in report if row[0] == "day"] == [
        (1, 1, False),
        (2, 1, True),
        (4, 3, True),
        (1, 1, False),
        (1, None, True),
    ]


def test_full_refresh_skips_counts_when_load_fails(store, collections, late):
    with stopped_after(store, "reload"):
        cycles.run_full_refresh(store, collections, late)
    assert collections.read().isEmpty()


def test_active_user_hours_merge_is_idempotent_and_matches_counts(
    spark, events, tmp_path
):
    table = ActiveUserHours(spark, str(tmp_path))
    table.build(events)
    for _ in range(2):
        table.merge(
            make_events_df(
                spark, *(make_event(*event) for event in [*LATE_EVENTS, USER_EVENTS[0]])
            )
        )
    assert table.read().filter("is_new").count() == len(LATE_EVENTS)
    assert values(table.user_counts()) == expected_user_counts(
        USER_EVENTS + LATE_EVENTS
    )


def test_audit_classifies_published_counts(spark):
    def make_daily_events(*daily_user_counts):
        days = enumerate(daily_user_counts, 1)
        return make_events_df(
            spark, *(make_event(f"2020-01-0{d}", u) for d, n in days for u in range(n))
        )

    published_df = user_counts(make_daily_events(1, 1, 2, 1, 0)).union(
        user_counts(make_daily_events(0, 0, 0, 1, 0))
    )
    audit_df = audit_counts(published_df, make_daily_events(1, 2, 1, 1, 1)).filter(
        "grain = 'day'"
    )
    verdicts = [verdict for _, verdict in values(audit_df, "date1", "verdict")]
    assert verdicts == ["current", "stale", "overstated", "repeated", "missing"]
