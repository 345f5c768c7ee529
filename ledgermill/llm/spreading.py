"""Skew-resistant joins, group aggregates and running totals.

No single task has to hold an entire group or table.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)

from ledgermill.functions import named_columns
from ledgermill.llm.texts import unique_column_name
from ledgermill.session import materialize

# Every task emits the set of salts it sees for each group, so the salt count needs its own cap.
_MAX_SALTS = 1024


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _add_salt(df: DataFrame, spread_by: str) -> tuple[DataFrame, str]:
    """Add a deterministic salt column, so that retried tasks partition their rows identically."""
    salt_col = unique_column_name(df, "salt")
    n_salts = min(get_shuffle_partitions(df), _MAX_SALTS)
    return df.withColumn(salt_col, pmod(xxhash64(spread_by), n_salts)), salt_col


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be arbitrarily skewed, to a lookup table with few rows per key.

    Rows are salted by ``spread_by``, and lookup rows are replicated only for the salts that occur
    with their join key. ``df`` is scanned twice.
    """
    salted, salt_col = _add_salt(df, spread_by)
    replicated = lookup_df.join(
        salted.select(key, salt_col).distinct().hint("shuffle_hash"), key
    )
    return salted.join(replicated.hint("merge"), [key, salt_col], how).drop(salt_col)


def with_group_totals(
    df: DataFrame, key: str, spread_by: str, having: str = "true", **aggregates: str
) -> DataFrame:
    """Add per-group SQL aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this partially aggregates each group before the shuffle and salts its
    rows by ``spread_by``. ``df`` is scanned twice.
    """
    salted, salt_col = _add_salt(df, spread_by)
    totals = salted.groupBy(key).agg(
        *named_columns(**aggregates), collect_set(salt_col).alias(salt_col)
    )
    replicated = totals.filter(having).withColumn(salt_col, explode(salt_col))
    return salted.join(replicated.hint("merge"), [key, salt_col]).drop(salt_col)


def with_total_before(
    df: DataFrame, order_by: list[Column], weight: Column
) -> DataFrame:
    """Add ``total_before``, the exclusive running total of ``weight`` ordered by ``order_by``.

    Rows are range-partitioned and materialised; only partition totals are collected to the driver.
    """
    partition_col = unique_column_name(df, "part")
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(partition_col, spark_partition_id())
    )
    totals = dict(partitioned.groupBy(partition_col).agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    offset = expr(
        f"array({', '.join(f'{total}L' for total in offsets)})[{partition_col}]"
    )
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        "total_before", offset + F.sum(weight).over(window) - weight
    ).drop(partition_col)
