"""Tests for the CLI. All rows, including the malformed ones, are synthetic test data."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptally import cli, schemas
from tests.rows import (
    arrow_table,
    at,
    make_event,
    make_events_df,
    make_raw_event,
    values,
    write_csv,
)

SATURDAY = date(2019, 12, 28)
SUNDAY = date(2019, 12, 29)
ROWS = [
    make_raw_event(1, "2019-12-28 10:00", 1),
    make_raw_event(2, "2019-12-29 10:00", 1),
    make_raw_event(3, "2019-12-29 10:00", 1, load_id=2),
    make_raw_event(4, "2019-12-29 11:00", "u2", load_id=2),
]


@pytest.fixture
def argv(tmp_path):
    """Return a function that splits a command line and expands its uppercase placeholders."""
    numbered_path = write_csv(tmp_path / "inbox/numbered.csv", schemas.RAW_EVENT, ROWS)
    export_path = write_csv(tmp_path / "export.csv", schemas.EVENT, ROWS)
    collection_args = ["--hourly_collection=hourly", "--daily_collection=daily"]
    placeholders = {
        "STORE": [f"--store_space={tmp_path}", "--store_table=events"],
        "RESULTS": [f"--result_db={tmp_path}", *collection_args],
        "NUMBERED": [f"--csv_file={numbered_path}"],
        "EXPORT": [f"--csv_file={export_path}"],
    }

    def build_argv(line):
        tokens = (token.replace("HERE", str(tmp_path)) for token in line.split())
        return [arg for token in tokens for arg in placeholders.get(token, [token])]

    return build_argv


@pytest.fixture
def run(spark, argv):
    return lambda line: cli.run(spark, argv(line))


@pytest.mark.parametrize(
    "line",
    [
        "load STORE EXPORT",
        "load STORE EXPORT --incremental_run 2",
        "load STORE --csv_file= --incremental_run 0",
        "count STORE --incremental_run 0",
        "backfill STORE RESULTS --first_date 2020-01-02 --last_date 2020-01-01",
    ],
)
def test_invalid_arguments_exit_with_status_2(argv, line):
    assert pytest.raises(SystemExit, cli.parse, argv(line)).value.code == 2


def test_failed_run_exits_with_status_1_and_logs_error(argv, tmp_path):
    line = "--log_file HERE/run.log count STORE RESULTS --incremental_run 0"
    command = [sys.executable, "-m", "shoptally", *argv(line)]
    repo_root = Path(__file__).parents[1]
    assert (
        subprocess.run(
            command, cwd=repo_root, capture_output=True, timeout=300
        ).returncode
        == 1
    )
    assert "no event store" in (tmp_path / "run.log").read_text()


def test_end_to_end_from_export_to_published_counts(run, collections):
    run("load STORE EXPORT --incremental_run 0")
    run("count STORE RESULTS --incremental_run 1 --run_date 2019-12-28")
    assert values(collections.daily.documents()) == [(SATURDAY, 1)]
    run("repair STORE RESULTS")
    assert values(collections.daily.documents()) == [(SATURDAY, 1), (SUNDAY, 2)]
    run("expire STORE --before 2019-12-29")
    run("backfill STORE RESULTS --first_date 2019-12-01 --last_date 2019-12-31")
    assert values(collections.daily.documents()) == [(SUNDAY, 2)]


def test_cycle_supports_non_default_formats(spark, run, tmp_path):
    format_args = "--store_format orc --result_format parquet"
    run(f"cycle STORE NUMBERED RESULTS --numbered --incremental_run 0 {format_args}")
    assert spark.read.orc(str(tmp_path / "events")).count() == 2
    assert spark.read.parquet(str(tmp_path / "daily")).count() == 2


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("inspect EXPORT", "data_lines", [4]),
        ("profile weeks EXPORT", "week", [1, 52]),
        ("preview STORE NUMBERED --numbered", "change", ["insert", "unchanged"]),
        (
            "preview STORE EXPORT",
            "outcome",
            ["insert", "overwritten", "rejected", "unchanged"],
        ),
        ("overwritten NUMBERED --numbered", "ingest_seq", [2]),
        ("overwritten EXPORT", "winning_line_no", [4]),
        ("backlog STORE EXPORT", "rows_rejected", [1]),
        (
            "cycle STORE EXPORT RESULTS --incremental_run 1",
            "grain",
            ["day", "day", "hour", "hour"],
        ),
        ("lateness NUMBERED --load_runs HERE/runs", "late_rows", [0, 1]),
        ("report peak_hours STORE", "peak_hour", [10]),
        ("local_counts STORE --zone Pacific/Kiritimati", "date1", [SUNDAY, SUNDAY]),
        ("audit STORE RESULTS", "verdict", ["missing", "missing"]),
    ],
)
def test_writes_result_to_output_directory(
    spark, run, store, tmp_path, line, column, expected
):
    store.overwrite(make_events_df(spark, make_event("2019-12-28 10:00", 1)))
    runs = arrow_table(
        schemas.LOAD_RUN, [{"load_id": 1, "started_at": at("2019-12-29 12:00")}]
    )
    pq.write_table(runs, tmp_path / "runs")
    run(f"{line} --output HERE/result")
    assert sorted(pq.read_table(tmp_path / "result")[column].to_pylist()) == expected


def test_stream_processes_available_data_and_terminates(run, collections):
    run("stream user_counts --inbox HERE/inbox --folder HERE")
    assert values(collections.daily.documents()) == [(SATURDAY, 1), (SUNDAY, 1)]


def test_stream_accepts_export_format(run, collections, tmp_path):
    write_csv(tmp_path / "exports/one.csv", list(schemas.EVENT)[::-1], ROWS)
    run("stream user_counts --inbox HERE/exports --inbox_format export --folder HERE")
    assert values(collections.daily.documents()) == [(SATURDAY, 1), (SUNDAY, 1)]


def test_rollback_reverts_load(spark, run, store, collections):
    store.overwrite(make_events_df(spark))
    run("keep_history STORE")
    run("cycle STORE NUMBERED RESULTS --numbered --incremental_run 1")
    run("rollback STORE RESULTS --load_id 1")
    assert values(collections.daily.documents()) == [(SUNDAY, 1)]
