"""Maintenance and audit commands for the event store and the count collections."""

from argparse import Namespace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from shoptally.cli import options
from shoptally.cli.options import add_output, add_results, add_store, command
from shoptally.functions.days import DaySet
from shoptally.jobs import upkeep
from shoptally.jobs.erasure import erase_users
from shoptally.jobs.mart import ProductMart
from shoptally.jobs.summaries import ActiveUserHours, DailyUserSketches
from shoptally.reports.audits import audit_counts

SUMMARIES = {"user_hours": ActiveUserHours, "user_sketches": DailyUserSketches}


def add_commands(subparsers: Any) -> None:
    parser = command(subparsers, compact, add_store, add_output)
    parser.add_argument(
        "--target_file_bytes", type=int, default=upkeep.TARGET_FILE_BYTES
    )

    parser = command(subparsers, expire, add_store, add_output)
    parser.add_argument(
        "--before", type=date.fromisoformat, required=True, help="first day kept"
    )

    parser = command(subparsers, erase, add_store, add_results)
    parser.add_argument(
        "--users", type=options.filled, required=True, help="text, one id per line"
    )
    parser.add_argument(
        "--user_hours", action="append", default=[], help="a summary to erase from"
    )

    parser = command(subparsers, mart, add_store)
    parser.add_argument(
        "--folder", type=options.filled, required=True, help="for both tables"
    )

    parser = command(subparsers, sample, add_store)
    parser.add_argument("--sample_table", type=options.filled, required=True)
    parser.add_argument("--share", type=float, default=0.1)

    command(subparsers, audit, add_store, add_results, add_output)

    parser = command(subparsers, summarize, add_store)
    parser.add_argument("kind", choices=SUMMARIES)
    parser.add_argument(
        "--folder", type=options.filled, required=True, help="where it is kept"
    )
    parser.add_argument(
        "--dates",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="merge in only these days; without, it is built anew",
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact fragmented week partitions into fewer files."""
    store = options.open_file_store(spark, args)
    options.write_or_show(upkeep.compact(store, args.target_file_bytes), args)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Delete events older than the retention cutoff date."""
    options.write_or_show(
        upkeep.expire_events(options.open_file_store(spark, args), args.before), args
    )


def erase(spark: SparkSession, args: Namespace) -> None:
    """Permanently delete the given users' events and recompute counts for the affected days."""
    users_df = spark.read.csv(args.users, "user_id bigint", mode="FAILFAST")
    summaries = [ActiveUserHours(spark, path) for path in args.user_hours]
    erase_users(
        options.open_file_store(spark, args),
        options.collections(spark, args),
        users_df,
        summaries,
    )


def mart(spark: SparkSession, args: Namespace) -> None:
    """Build the product dimension and the daily product fact table."""
    ProductMart(spark, args.folder).build(options.store(spark, args).read())


def sample(spark: SparkSession, args: Namespace) -> None:
    """Sample users and write all their events to another store in the same directory."""
    target_store = options.build_storage(args).store(
        spark, args.store_space, args.sample_table
    )
    upkeep.write_sample(options.open_file_store(spark, args), target_store, args.share)


def audit(spark: SparkSession, args: Namespace) -> None:
    """List the hours and days whose published counts don't match the store."""
    published_df = options.collections(spark, args).read()
    events_df = options.store(spark, args).read()
    options.write_or_show(
        audit_counts(published_df, events_df).filter("verdict != 'current'"), args
    )


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Build or update a summary table for computing user counts without rescanning events."""
    store = options.store(spark, args)
    summary = SUMMARIES[args.kind](spark, args.folder)
    if args.dates:
        summary.merge(store.read_days(DaySet.between(*args.dates)))
    else:
        summary.build(store.read())
