"""Read-only commands for inspecting input files before they are loaded."""

from argparse import Namespace
from typing import Any

from pyspark.sql import SparkSession

from shoptally.cli import options
from shoptally.cli.options import (
    add_file_kind,
    add_files,
    add_output,
    add_store,
    command,
)
from shoptally.jobs.preview import preview_exports
from shoptally.operators.csv_exports import check_files
from shoptally.operators.ingest import rejected_rows
from shoptally.reports import estimates, quality
from shoptally.sources.deliveries import export_lines, open_delivery

PROFILES = {
    "columns": quality.column_profile,
    "weeks": quality.touched_weeks,
    "heavy_keys": estimates.heavy_keys,
    "rejected_rows": rejected_rows,
}


def add_commands(subparsers: Any) -> None:
    parser = command(subparsers, inspect, add_output)
    parser.add_argument("--csv_file", type=options.filled, required=True)

    parser = command(subparsers, profile, add_files, add_file_kind, add_output)
    parser.add_argument("name", choices=PROFILES)

    command(subparsers, preview, add_store, add_files, add_file_kind, add_output)
    command(subparsers, overwritten, add_files, add_file_kind, add_output)


def inspect(spark: SparkSession, args: Namespace) -> None:
    """Validate the headers and row structure of CSV exports."""
    with export_lines(spark, args.csv_file) as lines_df:
        options.write_or_show(check_files(lines_df), args)


def profile(spark: SparkSession, args: Namespace) -> None:
    """Profile CSV files: column statistics, affected weeks, hot keys or rejected rows."""
    with open_delivery(
        spark, args.csv_file, args.numbered, dict(args.csv_option)
    ) as delivery:
        options.write_or_show(PROFILES[args.name](delivery.rows), args)


def preview(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a load, reporting the outcome per line for exports or per key for numbered files."""
    stored_df = options.store(spark, args).read()
    if args.numbered:
        options.write_or_show(
            quality.change_feed(stored_df, options.read_numbered_rows(spark, args)),
            args,
        )
    else:
        options.write_or_show(preview_exports(stored_df, args.csv_file), args)


def overwritten(spark: SparkSession, args: Namespace) -> None:
    """List CSV rows that are superseded by a later row with the same key."""
    report_fn = (
        quality.overwritten_events if args.numbered else quality.overwritten_lines
    )
    with open_delivery(
        spark, args.csv_file, args.numbered, dict(args.csv_option)
    ) as delivery:
        options.write_or_show(report_fn(delivery.rows), args)
