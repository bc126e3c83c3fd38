from pathlib import Path
from types import SimpleNamespace

import pytest

from shoptally.session import run_concurrently
from shoptally.sources import scratch


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(scratch.CHECKPOINT_SETTING) in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_discard_scratch_removes_only_own_folders(spark):
    other_job_dir = Path(scratch.get_checkpoint_dir(spark), "of-another-job")
    other_job_dir.mkdir()
    scratch_dir = Path(scratch.create_scratch_folder(spark, "test"))
    scratch.discard_scratch(spark)
    assert other_job_dir.exists() and not scratch_dir.exists()


def test_temporary_folder_is_removed_on_error(spark):
    with pytest.raises(KeyError), scratch.temporary_folder(spark, "test") as temp_dir:
        raise KeyError
    assert not Path(temp_dir).exists()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
