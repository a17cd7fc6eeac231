"""Intermediate tables, stored in the cluster's shared checkpoint folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from annalake.session import is_local
from annalake.storage.paths import ManagedFolder, SharedPath

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_application_folder(spark: SparkSession) -> ManagedFolder:
    """Return the application's root scratch folder, which is deleted when the application exits."""
    checkpoint_dir = _checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        root = ManagedFolder(SharedPath(spark, checkpoint_dir), "annalake")
        root.remove_on_exit()
        _application_folders[cache_key] = root
    return _application_folders[cache_key]


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new folder that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = ManagedFolder(get_application_folder(spark), prefix)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they do not accumulate in long-running jobs."""
    scoped_folders: list[ManagedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def observe(rows: DataFrame, **measures: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count ('rows') and `measures` during the next action."""
    observation = Observation()
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    return (
        rows.observe(observation, F.count(F.lit(1)).alias("rows"), *metric_cols),
        observation,
    )


def stage(rows: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Materialize the DataFrame as a scratch Parquet table and read it back to truncate its lineage."""
    folder = folder or create_scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def stage_and_measure(
    rows: DataFrame, folder: ManagedFolder | None = None, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage the DataFrame and return it with the row count and `measures` observed during the write."""
    observed_df, observation = observe(rows, **measures)
    return stage(observed_df, folder), observation.get


def _checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()
