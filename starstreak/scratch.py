"""Working space on the shared storage that the cluster names in `spark.checkpoint.dir`.

Everything that is pinned belongs to the innermost `scratch_scope` and goes when that scope ends.
What is pinned outside any scope stays until `release_pinned` is called.
"""

import functools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from starstreak.filesystem import resolve_hadoop_path, qualify_path
from starstreak.session import session_settings
from starstreak.sources.parquet import read_parquet

CheckpointPaths = list[tuple[SparkSession, str]]

_unscoped_checkpoints: CheckpointPaths = []
_checkpoint_scope: ContextVar[CheckpointPaths] = ContextVar(
    "scratch_owner", default=_unscoped_checkpoints
)

_TABLE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, where it defaults to a path in the application's
    temporary directory, which Spark deletes on shutdown.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(f"{SparkFiles.getRootDirectory()}/checkpoints")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage."""
    return qualify_path(
        spark, f"{get_shared_dir(spark)}/starstreak-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging directory under `parent` and delete it on exit."""
    staging_dir = qualify_path(spark, f"{parent}/_staging-{uuid.uuid4().hex}")
    filesystem, path = resolve_hadoop_path(spark, staging_dir)
    filesystem.mkdirs(path)
    try:
        yield staging_dir
    finally:
        filesystem.delete(path, True)


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    checkpointed = rows.checkpoint()
    checkpoint_path = (
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_path.isDefined():
        _checkpoint_scope.get().append((spark, checkpoint_path.get()))
    return checkpointed


def _write_scratch_table(rows: DataFrame, checkpoints: CheckpointPaths) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    checkpoints.append((spark, path))
    with session_settings(spark, _TABLE_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return read_parquet(spark, path, rows.schema)


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as a Parquet table.

    This is slower to write than `checkpoint_df`, but smaller and much faster to scan. Upstream
    shuffle files are cleaned up immediately, since they are no longer needed. Skew join
    optimization is forced even if it adds a shuffle.
    """
    return _write_scratch_table(rows, _checkpoint_scope.get())


def _delete_checkpoints(checkpoints: CheckpointPaths) -> None:
    while checkpoints:
        filesystem, path = resolve_hadoop_path(*checkpoints.pop())
        filesystem.delete(path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all checkpoints created in a block or decorated function when it exits."""
    checkpoints: CheckpointPaths = []
    token = _checkpoint_scope.set(checkpoints)
    try:
        yield
    finally:
        _checkpoint_scope.reset(token)
        _delete_checkpoints(checkpoints)


@contextmanager
def inner_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope`, yielding a function to checkpoint to Parquet in the outer scope."""
    outer_checkpoints = _checkpoint_scope.get()
    with scratch_scope():
        yield lambda rows: _write_scratch_table(rows, outer_checkpoints)


def pins_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to run in its own scope and checkpoint its result in the caller's scope."""

    @functools.wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with inner_scope() as checkpoint_result:
            return checkpoint_result(job(*args, **kwargs))

    return wrapper


def release_checkpoints() -> None:
    """Delete this process's unscoped checkpoints. Call only when no result depends on them."""
    _delete_checkpoints(_unscoped_checkpoints)
