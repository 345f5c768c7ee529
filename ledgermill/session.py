"""Spark session utilities: shared scratch storage, materialization and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession

from ledgermill.functions import named_columns

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

T = TypeVar("T")

_scratch_paths: ContextVar[list[str] | None] = ContextVar("scratch_made", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    path = f"{shared_folder(spark)}/ledgermill/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _scratch_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this context.

    Results computed in the context must be written or collected before it exits.
    """
    tracked_paths: list[str] = []
    token = _scratch_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in tracked_paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def new_folder_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips the ``_SUCCESS`` marker, for output read only after the write."""
    return rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once.

    This truncates lineage, survives executor loss and gives accurate sizes for join planning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    new_folder_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_aggregate(rows: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """:func:`materialize` ``rows`` and compute an SQL aggregate over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *named_columns(value=agg_expr))
    )
    return materialized_df, observation.get["value"]


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build`` and delete its intermediate scratch tables."""
    path = scratch_path(spark, "result")
    with temporary_scratch(spark):
        result = build()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that long jobs do not block short ones.

    Waits for all actions to finish before returning or raising.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
