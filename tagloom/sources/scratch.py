"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tagloom.sources.folders import Folder, TemporaryFolder
from tagloom.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If unset, use a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return checkpoint_dir
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagloom-"))
    return sc.getCheckpointDir()


def temporary_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create an empty shared folder that is deleted when its ``with`` block exits."""
    return TemporaryFolder(
        Folder(spark, get_checkpoint_root(spark)), f"tagloom-{purpose}"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up the scratch folders and broadcasts that this thread created within the block.

    Outside a scope they may persist until the application exits, so a streaming job would leak them.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when the active ``scratch_scope`` or the application exits."""
    folder = temporary_folder(spark, purpose)
    scope = _scope.get()
    return scope.enter_context(folder) if scope else folder.path


def create_scratch_table_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused table path inside a new folder from ``create_scratch_folder``."""
    return f"{create_scratch_folder(spark, purpose)}/rows"


def create_scoped_broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Create a broadcast, destroyed when the active ``scratch_scope`` (if any) exits. Callers must limit its size."""
    broadcast = spark.sparkContext.broadcast(value)
    if scope := _scope.get():
        scope.callback(broadcast.destroy)
    return broadcast


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. Later reads benefit from column pruning.

    The data is written under ``folder``, or under a new scratch folder by default.
    """
    folder = folder or create_scratch_folder(df.sparkSession, "table")
    return write_table(df, f"{folder}/{uuid.uuid4().hex}")
