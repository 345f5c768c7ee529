"""Hilbert curve sharding, which lets a filter on any of several columns skip most shards.

Each column is quantised by rank. The resulting cells are sorted along the curve, which preserves
locality across all columns, and the sorted rows are split into equal-sized ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_first,
    count,
    expr,
    floor,
    get,
    greatest,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledgermill.llm.spreading import get_shuffle_partitions, with_total_before
from ledgermill.llm.texts import unique_column_name
from ledgermill.session import run_concurrently, temporary_scratch

_KEY_BITS = 63
_MAX_CURVE_BITS = 48

Boundaries = list[tuple[Any, int]]
"""Ascending boundary values, each paired with the number of rows whose value is smaller or null."""


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``cells``, which has one row per axis.

    Implements the transform from Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _compute_quantile_boundaries(
    docs: DataFrame, value: Column, parts: int, weight: Column, total: int
) -> Boundaries:
    """Return the lower boundaries of up to ``parts`` equal-weight buckets of ``value``."""
    counts = docs.groupBy(value.alias("value")).agg(
        count("*").alias("n"), F.sum(weight).alias("weight")
    )
    quantile = expr(
        f"IF(value IS NULL, -1, total_before div {-(-total // parts)}) AS quantile"
    )
    ranked = with_total_before(counts, [asc_nulls_first("value")], F.col("weight"))
    buckets = sorted(ranked.groupBy(quantile).agg(F.min("value"), F.sum("n")).collect())
    offsets = accumulate((n for _, _, n in buckets), initial=0)
    return [
        (lower, offset)
        for (bucket, lower, _), offset in zip(buckets, offsets)
        if bucket >= 0
    ]


def _bucket_index(value: Column, boundaries: Boundaries) -> Column:
    """Count the boundaries at or below ``value`` using binary search. Null maps to 0."""
    if not boundaries:
        return lit(0)
    values = lit([boundary for boundary, _ in boundaries])
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return index + when(get(values, index + step - 1) <= value, step).otherwise(0)

    return aggregate(steps, lit(0), advance)


def _bucket_row_offset(bucket: Column, boundaries: Boundaries) -> Column:
    return get(lit([0, *(offset for _, offset in boundaries)]), bucket).cast("bigint")


def _curve_index(
    docs: DataFrame, dimensions: Sequence[str], bits: int, total: int
) -> Column:
    """Build an expression for a row's Hilbert index from its global rank in each dimension."""
    columns = [F.col(name) for name in dimensions]
    jobs = [
        partial(_compute_quantile_boundaries, docs, axis, 1 << bits, lit(1), total)
        for axis in columns
    ]
    coordinates = [
        floor(
            _bucket_row_offset(_bucket_index(col, boundaries), boundaries)
            * (1 << bits)
            / total
        )
        for col, boundaries in zip(columns, run_concurrently(docs.sparkSession, jobs))
    ]

    @arrow_udf("bigint")
    def hilbert_index_udf(cells: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack(cells.flatten()), bits))

    return hilbert_index_udf(struct(*coordinates))


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 8,
    size: str | None = None,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the row's zero-based position in its shard).

    Shards are contiguous ranges of the curve whose row counts differ by at most one.
    ``dimensions`` are sortable columns, each quantised to ``bits`` bits; nulls sort first. The
    counting passes read only those columns and ``doc_id``, and full rows are shuffled once.
    ``size`` optionally names a row-length column, used to balance tasks by bytes instead of rows.

    Rows in the same cell are ordered by a hash of ``doc_id``, so a cell of any size can be split
    across tasks and shards. Duplicate rows get consecutive slots. If there are fewer rows than
    shards, some shards are empty. Text is passed through without being inspected.
    """
    tie_bits = _KEY_BITS - bits * len(dimensions)
    if n_shards < 1 or not 0 < bits * len(dimensions) <= _MAX_CURVE_BITS:
        raise ValueError(
            f"need a shard or more, and 1 to {_MAX_CURVE_BITS} bits in all"
        )
    weight = greatest(F.col(size).cast("bigint"), lit(1)) if size else lit(1)
    total, total_weight = (
        n or 1 for n in docs.select(count("*"), F.sum(weight)).first()
    )
    n_partitions = get_shuffle_partitions(docs)
    tiebreaker = shiftrightunsigned(xxhash64("doc_id"), 64 - tie_bits)
    sort_key = shiftleft("curve_index", tie_bits).bitwiseOR(tiebreaker)
    with temporary_scratch(docs.sparkSession):
        indexed = docs.withColumn(
            "curve_index", _curve_index(docs, dimensions, bits, total)
        )
        boundaries = _compute_quantile_boundaries(
            indexed, sort_key, n_partitions, weight, total_weight
        )

    partition_col = unique_column_name(docs, "run")
    rank_col = unique_column_name(docs, "rank")
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(sort_key, "doc_id")
    )
    return (
        indexed.withColumn(partition_col, _bucket_index(sort_key, boundaries))
        .repartitionById(n_partitions, partition_col)
        .withColumn(
            rank_col,
            _bucket_row_offset(F.col(partition_col), boundaries) + row_number - 1,
        )
        .withColumn("shard", expr(f"int({rank_col} * {n_shards} div {total})"))
        .withColumn(
            "slot",
            expr(f"{rank_col} - (shard * {total}L + {n_shards - 1}) div {n_shards}"),
        )
        .drop(partition_col, rank_col)
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 8,
    size: str | None = None,
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory and return a DataFrame over it.

    ``<folder>/rows/shard=<n>`` contains a shard's Parquet files, each a contiguous curve range.
    ``<folder>/bounds`` is written last and contains each shard's min and max for every dimension.
    """
    sharded_df = assign_shards(docs, dimensions, n_shards, bits, size)
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(f"{folder}/rows")
    written_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(
        f"{folder}/rows"
    )
    ranges = [
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    written_df.groupBy("shard").agg(*ranges).write.parquet(f"{folder}/bounds")
    return written_df


def find_shards_in_ranges(
    spark: SparkSession, folder: str, **ranges: tuple[Any, Any]
) -> list[int]:
    """Return the shards in ``folder`` that overlap every inclusive ``dimension=(low, high)``."""
    bounds = spark.read.parquet(f"{folder}/bounds")
    for name, (low, high) in ranges.items():
        bounds = bounds.filter(
            (F.col(name)["high"] >= low) & (F.col(name)["low"] <= high)
        )
    return sorted(shard for (shard,) in bounds.select("shard").collect())
