"""Command-line interface. Exits with status 2 on invalid arguments and 1 on job failure."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptally.cli import batch, deliveries, history, reports, streams, upkeep
from shoptally.session import build_session
from shoptally.sources.scratch import CHECKPOINT_SETTING, discard_scratch

log = logging.getLogger("shoptally")


def main(argv: Sequence[str] | None = None) -> None:
    args = parse(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", filename=args.log_file
    )
    log.setLevel(logging.INFO)
    spark_conf = (
        {CHECKPOINT_SETTING: args.scratch_folder} if args.scratch_folder else {}
    )
    with build_session(f"shoptally {args.command}", spark_conf) as spark:
        try:
            args.action(spark, args)
        except Exception:
            log.exception("%s failed", args.command)
            raise SystemExit(1) from None
        finally:
            discard_scratch(spark)


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run a command in an existing Spark session, for example from a notebook."""
    args = parse(argv)
    args.action(spark, args)


def parse(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate command-line arguments without starting Spark."""
    parser = argparse.ArgumentParser(
        prog="shoptally",
        description="Load web-shop events and count the users behind them.",
    )
    parser.add_argument("--log_file", help="log to this file instead of the terminal")
    parser.add_argument(
        "--scratch_folder", help=f"shared by executors; sets {CHECKPOINT_SETTING}"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (batch, deliveries, history, upkeep, streams, reports):
        module.add_commands(subparsers)
    args = parser.parse_args(argv)
    if args.command == "backfill" and args.first_date > args.last_date:
        parser.error("--first_date lies after --last_date")
    return args
