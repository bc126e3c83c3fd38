"""Commands that load events and publish counts."""

from argparse import ArgumentParser, Namespace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from shoptally.cli import options
from shoptally.cli.options import (
    add_file_kind,
    add_files,
    add_output,
    add_results,
    add_store,
    command,
)
from shoptally.jobs import count as counting
from shoptally.jobs import cycles
from shoptally.jobs.arguments import FULL, INCREMENTAL, CountJobArgs, LoadJobArgs
from shoptally.jobs.backlog import LOADS_PER_COMMIT, load_backlog
from shoptally.jobs.inbox import load_pending_files
from shoptally.jobs.load import load_repaired, run_load
from shoptally.jobs.rollback import roll_back_loads
from shoptally.sources.deliveries import open_delivery


def add_commands(subparsers: Any) -> None:
    command(subparsers, load, add_store, _add_mode, add_files, add_file_kind)

    parser = command(subparsers, count, add_store, _add_mode, add_results)
    parser.add_argument(
        "--run_date", type=date.fromisoformat, help="default: the current UTC day"
    )
    parser.add_argument(
        "--append", action="store_true", help="keep the day's earlier documents"
    )

    parser = command(
        subparsers, cycle, add_store, _add_mode, add_files, add_file_kind, add_results
    )
    parser.add_argument(
        "--run_date", type=date.fromisoformat, help="default: every day loaded"
    )
    add_output(parser)

    parser = command(subparsers, backfill, add_store, add_results)
    parser.add_argument("--first_date", type=date.fromisoformat, required=True)
    parser.add_argument(
        "--last_date", type=date.fromisoformat, required=True, help="included"
    )

    parser = command(
        subparsers, backlog, add_store, add_files, add_file_kind, add_output
    )
    parser.add_argument("--loads_per_commit", type=int, default=LOADS_PER_COMMIT)

    command(subparsers, repair, add_store, add_results)
    command(subparsers, keep_history, add_store)

    parser = command(subparsers, rollback, add_store, add_results, add_output)
    parser.add_argument(
        "--load_id", type=int, action="append", required=True, help="repeatable"
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into the event store."""
    job_args = LoadJobArgs(
        **{name: getattr(args, name) for name in LoadJobArgs.argument_names()}
    )
    csv_options = dict(args.csv_option)
    storage = options.build_storage(args)
    run_load(
        spark,
        job_args,
        numbered=args.numbered,
        csv_options=csv_options,
        storage=storage,
    )


def count(spark: SparkSession, args: Namespace) -> None:
    """Count active users per hour and day and publish the documents."""
    job_args = CountJobArgs(
        **{name: getattr(args, name) for name in CountJobArgs.argument_names()}
    )
    storage = options.build_storage(args)
    counting.run_count(
        spark, job_args, run_date=args.run_date, append=args.append, storage=storage
    )


def cycle(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files, then refresh the published counts."""
    store = options.store(spark, args)
    collections = options.collections(spark, args)
    with open_delivery(
        spark, args.csv_file, args.numbered, dict(args.csv_option)
    ) as delivery:
        if args.incremental_run == FULL:
            cycles.run_full_refresh(store, collections, delivery)
        elif args.run_date:
            cycles.run_daily_incremental(store, collections, delivery, args.run_date)
        else:
            counts_df = cycles.load_and_recount(store, collections, delivery)
            options.write_or_show(
                counts_df.filter("recounted").orderBy("grain", "date1", "hour"), args
            )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute counts for a date range and overwrite the published documents."""
    store = options.store(spark, args)
    collections = options.collections(spark, args)
    counting.backfill(store, collections, args.first_date, args.last_date)


def backlog(spark: SparkSession, args: Namespace) -> None:
    """Process pending loads from CSV files and output the ledger. Each export is one load."""
    store = options.open_file_store(spark, args)
    if args.numbered:
        ledger_df = load_backlog(
            store, options.read_numbered_rows(spark, args), args.loads_per_commit
        )
    else:
        ledger_df = load_pending_files(store, args.csv_file, args.loads_per_commit)
    options.write_or_show(ledger_df, args)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Load repairable rows from quarantine and recompute counts for the affected days."""
    store = options.open_file_store(spark, args)
    counting.recount(store, options.collections(spark, args), load_repaired(store))


def keep_history(spark: SparkSession, args: Namespace) -> None:
    """Retain rows overwritten by future loads of numbered files to enable rollback."""
    store = options.open_file_store(spark, args)
    store.require()
    store.records.history.begin()


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back loads: restore overwritten rows, delete inserted rows and recompute counts."""
    store = options.open_file_store(spark, args)
    collections = options.collections(spark, args)
    load_ids_df = spark.createDataFrame(zip(args.load_id), "load_id bigint")
    options.write_or_show(roll_back_loads(store, collections, load_ids_df), args)


def _add_mode(parser: ArgumentParser) -> None:
    help_text = f"{FULL} replaces everything, {INCREMENTAL} adds to what is there"
    parser.add_argument(
        "--incremental_run", choices=(FULL, INCREMENTAL), required=True, help=help_text
    )
