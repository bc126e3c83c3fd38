"""Tests for loading plain CSV exports from an inbox. All rows, including invalid ones, are synthetic."""

from pathlib import Path

import pytest

from shoptally import schemas
from shoptally.jobs.count import count_all
from shoptally.jobs.inbox import load_pending_files
from shoptally.streaming.feed import ExportFeed
from shoptally.streaming.inbox import watch_inbox
from tests.rows import (
    at,
    expected_user_counts,
    make_event,
    make_events_df,
    make_raw_event,
    values,
    write_csv,
)
from tests.stops import stopped_after

NOON = "2019-12-29 12:00"
LATE = "2019-12-01 08:00"


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    write_csv(
        inbox_dir / "a.csv",
        schemas.EVENT,
        [make_raw_event(0, NOON, 1, brand="a"), make_raw_event(0, NOON, "guest")],
    )
    write_csv(
        inbox_dir / "b [1].csv",
        list(schemas.EVENT)[::-1],
        [make_raw_event(0, NOON, 1, brand="b")],
    )
    write_csv(inbox_dir / "c.csv", ["when", "who"], [{"when": "now"}])
    return inbox_dir


def test_inbox_stream_resumes_loading_and_counting_after_failure(
    spark, store, collections, inbox
):
    def run_stream():
        watch_inbox(
            store, collections, ExportFeed(str(inbox)), f"{inbox}_job"
        ).awaitTermination()

    store.overwrite(make_events_df(spark, make_event(LATE, 9)))
    count_all(store, collections)
    run_stream()
    assert values(store.read(), "user_id", "brand") == [(1, "b"), (9, None)]
    next_batch = [
        make_raw_event(0, NOON, 1, brand="later batch"),
        make_raw_event(0, LATE, 2),
        make_raw_event(0, LATE, "nobody"),
    ]
    write_csv(inbox / "0.csv", schemas.EVENT, next_batch)
    with stopped_after(store.records.finished_files, "record"):
        run_stream()
    run_stream()

    assert values(store.read(), "user_id", "brand") == [
        (1, "later batch"),
        (2, None),
        (9, None),
    ]
    user_events = [(at(NOON), 1), (at(LATE), 2), (at(LATE), 9)]
    assert values(collections.read()) == expected_user_counts(user_events)
    assert values(store.records.quarantine.read(), "user_id") == [
        ("guest",),
        ("nobody",),
    ]
    assert values(store.records.refused_files.read(), "header") == [("when,who",)]
    processed_files = values(
        store.records.finished_files.read(), "file_name", "rows_read", "rows_rejected"
    )
    assert [
        (Path(file_name).name[0], *row_counts)
        for file_name, *row_counts in processed_files
    ] == [
        ("0", 3, 1),
        ("a", 2, 1),
        ("b", 1, 0),
        ("c", 0, 0),
    ]


def test_load_pending_files_resumes_after_failure(store, inbox):
    with stopped_after(store, "upsert", call=2):
        load_pending_files(store, str(inbox), files_per_commit=1)
    processed_files_df = load_pending_files(store, str(inbox), files_per_commit=1)
    assert values(processed_files_df, "rows_read", "rows_rejected") == [
        (0, 0),
        (1, 0),
        (2, 1),
    ]
    assert values(store.read(), "user_id", "brand") == [(1, "b")]
    assert store.records.quarantine.read().count() == 1
