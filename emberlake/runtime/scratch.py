"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, is computed only once, and gives the optimizer accurate
size statistics. Each application uses its own subfolder, which is deleted on exit.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from emberlake.runtime import files
from emberlake.runtime.session import is_single_machine

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_NAME = f"emberlake-{uuid4().hex}"
_active_scope: ContextVar["Scope | None"] = ContextVar("scratch_scope", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Falls back to the temp folder in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder."""
    run_folder = f"{shared_root(spark)}/{_RUN_NAME}"
    file_system, path = files.resolve_path(spark, run_folder)
    if not file_system.exists(path):
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
    return f"{run_folder}/{prefix}-{uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back, truncating its lineage."""
    spark = df.sparkSession
    folder = scratch_folder(spark, prefix)
    scope = _active_scope.get()
    if scope is not None:
        scope.written[folder] = spark
    df.write.parquet(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _remove(df.sparkSession, _materialized_folders.pop(df))


class Scope:
    """Tracks the folders that ``materialize`` writes inside a ``scratch_scope``."""

    def __init__(self):
        self.written: dict[str, SparkSession] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a DataFrame returned by ``materialize`` from cleanup when the scope exits."""
        del self.written[_materialized_folders[df]]
        return df


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete the tables materialized inside this block when it exits.

    Also usable as a decorator. Intended for jobs and micro-batches, which write their results elsewhere.
    """
    scope = Scope()
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        for folder, spark in scope.written.items():
            _remove(spark, folder)


def _remove(spark: SparkSession, folder: str) -> None:
    file_system, path = files.resolve_path(spark, folder)
    file_system.delete(path, True)
