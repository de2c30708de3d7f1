"""Materialize intermediate results in shared storage.

Results that are reused or need their lineage truncated are written as Parquet under
`spark.checkpoint.dir`, where they survive executor loss. Each process creates its own subdirectory
and deletes it on exit.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from mailwinnow.session import session_settings
from mailwinnow.sources.filesystem import hadoop_path

# Each job step is materialized, so its shuffle files can be cleaned up afterwards.
# Skew join optimization is forced even if it requires an extra shuffle.
_JOB_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, name: str = "table") -> str:
    """Return a unique path accessible to all executors, without creating it."""
    parent = _scope.get() or _get_process_dir(spark, _get_checkpoint_dir(spark))
    return f"{parent}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch files created in the block on exit, so they do not accumulate in loops."""
    scope_dir = scratch_path(spark, "scope")
    filesystem, path = hadoop_path(spark, scope_dir)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem.delete(path, True)


@contextmanager
def materialization_scope(spark: SparkSession) -> Iterator[None]:
    """Open a `scratch_scope` with shuffle cleanup and skew handling for materialized steps."""
    with scratch_scope(spark), session_settings(spark, _JOB_SETTINGS):
        yield


class RollingScratch:
    """Scratch storage that retains only the latest state of an iterative job."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._newest: str | None = None

    def replace(self, write: Callable[[str], object]) -> str:
        """Call `write` with a new path, delete the previous state and return the new path."""
        previous, self._newest = self._newest, scratch_path(self._spark, "state")
        write(self._newest)
        if previous:
            filesystem, path = hadoop_path(self._spark, previous)
            filesystem.delete(path, True)
        return self._newest


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the rows to scratch Parquet and read them back, by default in their own session."""
    spark = spark or rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_texts(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but use zstd, since text-heavy rows benefit from stronger compression."""
    path = scratch_path(rows.sparkSession)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_totals(
    rows: DataFrame, **aggs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also evaluate aggregates over the rows in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *[agg.alias(name) for name, agg in aggs.items()]
    )
    return materialize(observed), observation.get


def materialize_large_rows(rows: DataFrame) -> DataFrame:
    """Materialize multi-megabyte rows, using small row groups to keep read batches small."""
    path = scratch_path(rows.sparkSession)
    rows.write.options(**_SMALL_ROW_GROUPS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job, materialize its result and delete its intermediate files."""
    path = scratch_path(spark)
    with materialization_scope(spark):
        rows = job()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


@cache
def _get_process_dir(spark: SparkSession, checkpoint_dir: str) -> str:
    process_dir = f"{checkpoint_dir}/mailwinnow-{uuid.uuid4().hex}"
    filesystem, path = hadoop_path(spark, process_dir)
    atexit.register(filesystem.delete, path, True)
    return process_dir
