"""Payment graph edges and a reusable join for iterative traversal."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame

from ledgermill.operators.joins import Salting
from ledgermill.operators.sizing import estimate_size_bytes

# Measured in stored bytes. A task's hash table for its state partition is many times larger.
_PARTITION_BYTES = 8 * 1024 * 1024


def daily_payments(postings: DataFrame) -> DataFrame:
    """Return distinct daily ``source, target`` edges for positive payments, without self-loops."""
    return (
        postings.filter("debet_amount > 0 AND debet_account_rk != credit_account_rk")
        .selectExpr(
            "oper_date", "debet_account_rk AS source", "credit_account_rk AS target"
        )
        .distinct()
    )


@contextmanager
def following(
    links: DataFrame, state_size: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins node state (one row per ``source``) to its outgoing edges.

    Edges are repartitioned and cached once, with skewed keys salted across all partitions, so each
    join shuffles only the state. Even a small state is not broadcast, because that would collect it
    on the driver in every iteration. The partition count scales with the size of the edges and with
    ``state_size``, an upper bound on the state's size in bytes.
    """
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, max(estimate_size_bytes(links), state_size) // _PARTITION_BYTES
    )
    salting = replace(Salting.for_rows(links, ["source"]), salts=num_partitions)
    join_keys = ["source", "_salt"]
    cached_edges = (
        salting.scatter(links).repartition(num_partitions, *join_keys).persist()
    )
    try:
        # Spark only uses a cache's partitioning once the cache is materialized.
        cached_edges.count()
        yield lambda state: cached_edges.join(
            salting.replicate(state).hint("shuffle_hash"), join_keys
        )
    finally:
        cached_edges.unpersist()
