"""Commands that run streaming jobs."""

from argparse import ArgumentParser, Namespace
from typing import Any

from pyspark.sql import SparkSession

from shoptally.cli import options
from shoptally.cli.options import add_results, add_store, command, filled
from shoptally.sources.deliveries import NUMBERED_CSV
from shoptally.sources.tables import JSON_LINES, PARQUET
from shoptally.streaming.counts import (
    LiveUserCounts,
    OnTimeUserCounts,
    SlidingUserCounts,
)
from shoptally.streaming.feed import ExportFeed, FileFeed, StreamJob
from shoptally.streaming.inbox import watch_inbox
from shoptally.streaming.ingest import StreamDeduplicator, StoreLoader
from shoptally.streaming.users import CartMatcher, LiveVisits, UserLifetimes

JOBS = {
    "load": StoreLoader,
    "drop_repeats": StreamDeduplicator,
    "user_counts": LiveUserCounts,
    "on_time_user_counts": OnTimeUserCounts,
    "sliding_user_counts": SlidingUserCounts,
    "user_lifetimes": UserLifetimes,
    "visits": LiveVisits,
    "cart_matches": CartMatcher,
}
FEED_FORMATS = {"csv": NUMBERED_CSV, "json": JSON_LINES, "parquet": PARQUET}


def add_commands(subparsers: Any) -> None:
    command(subparsers, watch, add_store, add_results, _add_inbox)

    parser = command(subparsers, stream, _add_inbox)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--inbox_format",
        choices=(*FEED_FORMATS, "export"),
        default="csv",
        help="that of numbered files, or export for plain CSV exports",
    )
    parser.add_argument(
        "--load_runs", help="the table of load runs, for on_time_user_counts"
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest exports as they arrive in a directory and keep the published counts up to date."""
    store = options.store(spark, args)
    collections = options.collections(spark, args)
    feed = ExportFeed(args.inbox, args.max_files_per_batch)
    watch_inbox(store, collections, feed, args.folder, args.interval).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from incoming files."""
    if args.inbox_format in FEED_FORMATS:
        feed = FileFeed(
            args.inbox, FEED_FORMATS[args.inbox_format], args.max_files_per_batch
        )
    else:
        feed = ExportFeed(args.inbox, args.max_files_per_batch)
    _job(spark, args).start(feed, args.interval).awaitTermination()


def _add_inbox(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inbox", type=filled, required=True, help="where files arrive"
    )
    parser.add_argument(
        "--folder", type=filled, required=True, help="for tables and progress"
    )
    parser.add_argument(
        "--interval", help="such as '10 minutes'; without, catch up and stop"
    )
    parser.add_argument("--max_files_per_batch", type=int)


def _job(spark: SparkSession, args: Namespace) -> StreamJob:
    if JOBS[args.job] is not OnTimeUserCounts:
        return JOBS[args.job](spark, args.folder)
    if not args.load_runs:
        raise ValueError(f"{args.job} needs --load_runs")
    return OnTimeUserCounts(spark, args.folder, args.load_runs)
