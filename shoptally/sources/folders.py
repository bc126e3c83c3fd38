"""Hadoop FileSystem helpers that work on any file system Spark can read."""

from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def entries(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob, or ``[]`` if the directory is missing."""
    file_system, jvm_path = hadoop_path(spark, directory)
    if not file_system.exists(jvm_path):
        return []
    glob = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(jvm_path, glob)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.createNewFile(jvm_path)
