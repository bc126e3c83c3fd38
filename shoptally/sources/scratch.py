"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoptally.sources.folders import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch directories created by this process. Cleanup never deletes anything else.
_scratch_folders: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single process may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory that is kept until ``discard_scratch`` is called."""
    path = f"{get_checkpoint_dir(spark)}/shoptally-{label}-{uuid.uuid4().hex}"
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)
    _scratch_folders.add(path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it on exit."""
    path = create_scratch_folder(spark, label)
    try:
        yield path
    finally:
        _delete_scratch_folder(spark, path)


def materialize(
    rows: DataFrame, parent_dir: str | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a scratch table with the given writer ``options`` and read them back.

    This truncates the lineage, decouples the rows from tables that are about to change, and gives
    Spark accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    path = f"{parent_dir or create_scratch_folder(spark, 'table')}/{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_table(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the ``with`` block."""
    with temporary_folder(rows.sparkSession, "table") as temp_dir:
        yield materialize(rows, temp_dir, **options)


def discard_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. Call only once no result depends on them."""
    for path in sorted(_scratch_folders):
        _delete_scratch_folder(spark, path)


def _delete_scratch_folder(spark: SparkSession, path: str) -> None:
    _scratch_folders.remove(path)
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.delete(jvm_path, True)
