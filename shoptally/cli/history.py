"""Commands that replay or analyze past runs using run history tables and all numbered files."""

from argparse import ArgumentParser, Namespace
from typing import Any

from pyspark.sql import SparkSession

from shoptally import schemas
from shoptally.cli import options
from shoptally.cli.options import (
    add_files,
    add_load_runs,
    add_output,
    add_store,
    command,
    filled,
)
from shoptally.jobs import replay
from shoptally.reports.quality import late_arrivals
from shoptally.sources.collections import CountCollections
from shoptally.sources.tables import Table


def add_commands(subparsers: Any) -> None:
    command(
        subparsers, replay_loads, add_store, add_files, add_load_runs, _add_refused_runs
    )

    parser = command(
        subparsers, replay_counts, add_files, add_load_runs, _add_refused_runs
    )
    parser.add_argument(
        "--count_runs", type=filled, required=True, help="Parquet table of runs"
    )
    parser.add_argument(
        "--result_db", type=filled, required=True, help="for both collections"
    )

    command(subparsers, lateness, add_files, add_load_runs, add_output)


def replay_loads(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the event store by replaying the submitted load runs."""
    replay.replay_loads(
        options.store(spark, args),
        options.load_runs(spark, args),
        options.read_numbered_rows(spark, args),
        Table(spark, args.refused_runs, replay.REJECTED_RUN_SCHEMA),
    )


def replay_counts(spark: SparkSession, args: Namespace) -> None:
    """Replay the submitted count runs, labeling each published document with its run."""
    replay.replay_counts(
        CountCollections.in_folder(spark, args.result_db, replay.RUN_LABEL_SCHEMA),
        spark.read.schema(schemas.ddl(schemas.COUNT_RUN)).parquet(args.count_runs),
        options.load_runs(spark, args),
        options.read_numbered_rows(spark, args),
        Table(spark, args.refused_runs, replay.REJECTED_RUN_SCHEMA),
    )


def lateness(spark: SparkSession, args: Namespace) -> None:
    """Report daily totals of events and users that arrived too late for a same-day count."""
    raw_df = options.read_numbered_rows(spark, args)
    runs_df = options.load_runs(spark, args)
    options.write_or_show(late_arrivals(raw_df, runs_df), args)


def _add_refused_runs(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--refused_runs", type=filled, required=True, help="folder for the report"
    )
