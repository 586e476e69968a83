"""Scratch space in the cluster's shared checkpoint folder, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from mentionmill.sources.folder import TemporaryFolder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the enclosing ``scratch_scope`` exits or, without one, the session ends."""
    folder = _scope.get() or _get_session_folder(spark, get_shared_folder(spark))
    return f"{folder.url}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, in its own session or the given one.

    This truncates the lineage and gives Spark accurate size statistics for choosing between a broadcast
    join and a shuffle join whose skewed partitions it can split.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like ``materialize``, but also return an aggregate metric observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


def settled(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch space and immediately clean up its shuffle files.

    Spark otherwise keeps them until the next garbage collection, so a job with several corpus-sized
    shuffles would need enough disk for all of them at once.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation to scratch space, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the rows using ``settled``. The DataFrame from the previous call becomes unreadable."""
        folder = TemporaryFolder(
            rows.sparkSession, new_scratch_path(rows.sparkSession, "state")
        )
        token = _scope.set(folder)
        try:
            checkpointed_df = settled(rows)
        finally:
            _scope.reset(token)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return checkpointed_df
