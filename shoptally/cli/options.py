"""Shared CLI options and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shoptally import schemas
from shoptally.jobs.storage import AnyStore, Storage
from shoptally.sources.collections import CountCollections
from shoptally.sources.deliveries import read_numbered_delivery
from shoptally.sources.event_store import EventStore
from shoptally.sources.external import Connector
from shoptally.sources.tables import FileFormat

FILE_FORMATS = ("parquet", "orc", "json")

CommandHandler = Callable[[SparkSession, Namespace], None]


def command(
    subparsers: Any,
    handler: CommandHandler,
    *option_groups: Callable[[ArgumentParser], None],
) -> ArgumentParser:
    """Register a subcommand named after ``handler``, using its docstring as the help text."""
    parser = subparsers.add_parser(
        handler.__name__, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(action=handler)
    for add_options in option_groups:
        add_options(parser)
    return parser


def filled(text: str) -> str:
    if not text:
        raise ArgumentTypeError("must not be empty")
    return text


def key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def add_store(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store_space", type=filled, required=True, help="folder or keyspace"
    )
    parser.add_argument(
        "--store_table", type=filled, required=True, help="the store inside it"
    )
    _add_format_arguments(parser, "store", default="parquet")
    parser.add_argument(
        "--records_folder", help="with a connector: shared folder for its records"
    )


def add_results(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--result_db", type=filled, required=True, help="folder or database"
    )
    parser.add_argument("--hourly_collection", type=filled, required=True)
    parser.add_argument("--daily_collection", type=filled, required=True)
    _add_format_arguments(parser, "result", default="json")


def add_files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--csv_file", type=filled, required=True, help="a file, folder or glob"
    )
    _add_key_value_argument(
        parser, "--csv_option", "of Spark's CSV reader, for numbered files"
    )


def add_file_kind(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--numbered",
        action="store_true",
        help="the files start with ingest_seq and load_id",
    )


def add_load_runs(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--load_runs", type=filled, required=True, help="Parquet table of runs"
    )


def add_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the result; without, its top is printed"
    )
    parser.add_argument("--output_format", choices=FILE_FORMATS, default="parquet")


def build_storage(args: Namespace) -> Storage:
    store_format = _format(args.store_format, args.store_option)
    if "result_format" not in args:
        return Storage(store_format, records=args.records_folder)
    return Storage(
        store_format,
        _format(args.result_format, args.result_option),
        args.records_folder,
    )


def store(spark: SparkSession, args: Namespace) -> AnyStore:
    return build_storage(args).store(spark, args.store_space, args.store_table)


def open_file_store(spark: SparkSession, args: Namespace) -> EventStore:
    if args.store_format not in FILE_FORMATS:
        raise ValueError(f"{args.command} needs a store that is kept in files")
    return store(spark, args)


def collections(spark: SparkSession, args: Namespace) -> CountCollections:
    names = (args.result_db, args.hourly_collection, args.daily_collection)
    return build_storage(args).collections(spark, *names)


def read_numbered_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_numbered_delivery(spark, args.csv_file, dict(args.csv_option)).rows


def load_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.ddl(schemas.LOAD_RUN)).parquet(args.load_runs)


def write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.output_format, mode="errorifexists")
    else:
        df.show(truncate=False)


def _add_format_arguments(parser: ArgumentParser, prefix: str, default: str) -> None:
    parser.add_argument(
        f"--{prefix}_format",
        default=default,
        help=f"{', '.join(FILE_FORMATS)} or the name of a database connector (default: {default})",
    )
    _add_key_value_argument(parser, f"--{prefix}_option", "of that format")


def _add_key_value_argument(
    parser: ArgumentParser, flag: str, help_context: str
) -> None:
    parser.add_argument(
        flag,
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=f"an option {help_context}; may be repeated",
    )


def _format(name: str, options: list[tuple[str, str]]) -> FileFormat | Connector:
    format_cls = FileFormat if name in FILE_FORMATS else Connector
    return format_cls(name, dict(options))
