"""Intermediate results, written to the cluster's shared storage so that they survive executor loss.

A result in a `CheckpointChain` is deleted once the next one is written, and a result in a `scratch_scope` when the
block exits. All others are deleted at process exit.
"""

import atexit
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from matchlake.files import HadoopDirectory, NewFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[NewFolder]] = ContextVar("made_in_scope")
_made_outside_scopes: list[NewFolder] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="matchlake-"))
    return checkpoint_dir or sc.getCheckpointDir()


def _new_folder(spark: SparkSession, label: str) -> NewFolder:
    folder = HadoopDirectory(spark, get_checkpoint_dir(spark)).new_subfolder(
        f"matchlake/{label}"
    )
    _scoped_folders.get(_made_outside_scopes).append(folder)
    return folder


@atexit.register
def _cleanup_scratch_folders() -> None:
    """Delete unscoped folders. The JVM outlives a stopped session; if it has died, storage retention cleans them up."""
    with suppress(Py4JError, OSError):
        while _made_outside_scopes:
            _made_outside_scopes.pop().discard()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, deleted when the enclosing `scratch_scope` or else the process exits."""
    return _new_folder(spark, label).uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. DataFrames backed by them become unreadable."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like `materialize`, but write Parquet so that later steps get column pruning and accurate size statistics."""
    spark = rows.sparkSession
    staging_path = scratch_folder(spark, "stage")
    rows.write.partitionBy(*partition_by).parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path)


class CheckpointChain:
    """Checkpoints for steps that each depend only on the previous result. At most two results exist at a time."""

    def __init__(self, spark: SparkSession):
        self._spark, self._held = spark, None

    def advance(self, step_fn: Callable[..., DataFrame], *args) -> DataFrame:
        """Run a step and stage its output, then delete its intermediate data and the previous result.

        If the step fails, the previous result is retained.
        """
        folder = _new_folder(self._spark, "stage")
        with scratch_scope(), folder.discarded_on_error():
            rows = step_fn(*args)
            rows.write.parquet(folder.uri)
        if self._held:
            self._held.discard()
        self._held = folder
        return self._spark.read.schema(rows.schema).parquet(folder.uri)
