"""Helpers for measuring a job's shuffle volume on synthetic rows."""

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tests.rows import at, make_raw_event

_ROWS, _TOKEN_BYTES = 400, 4000


def make_large_rows() -> list[dict]:
    """Build rows spanning two days and 20 loads, with incompressible tokens dominating their size."""
    rng, start = random.Random(5), at("2019-12-28")
    tokens = (rng.randbytes(_TOKEN_BYTES // 2).hex() for _ in range(_ROWS))
    return [
        make_raw_event(
            n + 1, start + timedelta(minutes=7 * n), n, n % 20, user_session=token
        )
        for n, token in enumerate(tokens)
    ]


def measure_shuffle_ratio(spark: SparkSession, job: Callable[[], object]) -> float:
    """Run ``job`` and return the ratio of shuffle file size to ``make_large_rows`` payload size."""
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    file_sizes = {}
    is_done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        # Poll while the job runs, since Spark may delete a finished query's shuffle files at any time.
        while not is_done:
            is_done = bool(wait([future], timeout=0.05).done)
            for file in list_shuffle_files() - files_before - file_sizes.keys():
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size
    future.result()
    return sum(file_sizes.values()) / (_ROWS * _TOKEN_BYTES)
