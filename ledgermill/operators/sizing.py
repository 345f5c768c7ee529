"""Estimate DataFrame sizes from Spark's plan statistics without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BROADCAST_SETTING = "spark.ledgermill.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` in bytes.

    For a table, or filters and aggregates over one, the estimate is based on file sizes. It
    overestimates joins and ignores ``explode``, so callers using those supply their own bound.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the source tables of ``df``."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the configured broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
