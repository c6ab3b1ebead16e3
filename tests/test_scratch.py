"""Tests for the location and cleanup of checkpoints and staging folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles

from starstreak.filesystem import exists, qualify_path
from starstreak.scratch import (
    checkpoint_df,
    checkpoint_to_parquet,
    pins_result,
    release_checkpoints,
    scratch_scope,
    get_shared_dir,
    staging_folder,
)
from tests.support.compare import collect_tuples


def fake_cluster_session(settings: dict) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given config."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_shared_dir(fake_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_cluster_session({}))


def test_staging_cleanup_on_failure_preserves_existing_files(spark, tmp_path):
    (tmp_path / "earlier.fits").touch()
    with pytest.raises(InterruptedError), staging_folder(spark, str(tmp_path)):
        assert len(list(tmp_path.iterdir())) == 2
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["earlier.fits"]


def test_checkpoints_remain_in_shared_dir_until_released(spark):
    checkpointed_df = checkpoint_to_parquet(spark.range(2, numPartitions=1))
    (file,) = checkpointed_df.inputFiles()
    assert collect_tuples(checkpointed_df) == [(0,), (1,)]
    assert qualify_path(spark, file).startswith(
        qualify_path(spark, get_shared_dir(spark))
    )
    release_checkpoints()
    assert not exists(spark, file) and exists(spark, get_shared_dir(spark))


def list_scratch_files(spark) -> set[Path]:
    shared_dir = Path(qualify_path(spark, get_shared_dir(spark)).removeprefix("file:"))
    return set(shared_dir.rglob("part-*"))


def test_scratch_scope_removes_only_its_own_checkpoints_on_failure(spark):
    outer_df = checkpoint_to_parquet(spark.range(2))
    files_before = list_scratch_files(spark)
    with pytest.raises(InterruptedError), scratch_scope():
        checkpoint_df(checkpoint_to_parquet(spark.range(3)))
        assert list_scratch_files(spark) - files_before
        raise InterruptedError
    assert not list_scratch_files(spark) - files_before
    assert outer_df.count() == 2


def test_job_keeps_result_and_removes_intermediate_checkpoints(spark):
    @pins_result
    def double_ids(df):
        return (
            checkpoint_df(checkpoint_to_parquet(df))
            .selectExpr("2 * id AS id")
            .coalesce(1)
        )

    files_before = list_scratch_files(spark)
    with scratch_scope():
        assert sorted(collect_tuples(double_ids(spark.range(2)))) == [(0,), (2,)]
        assert len(list_scratch_files(spark) - files_before) == 1
    assert not list_scratch_files(spark) - files_before


def test_local_shared_dir_defaults_to_subdir_of_spark_files_root(spark):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    assert Path(shared_dir).parent == Path(SparkFiles.getRootDirectory())
