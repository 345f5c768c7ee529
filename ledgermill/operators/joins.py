"""Skew-aware lookup joins.

The bank's own accounts appear in a large share of postings and most accounts are in roubles, so a
plain shuffle on account or currency would send all of those rows to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgermill.operators.sizing import fits_broadcast, estimate_size_bytes

_HOT_KEY_SAMPLE_FRACTION = 0.01
_HOT_KEY_SHARE = 0.001

_hot_key_hash_cache: WeakKeyDictionary[DataFrame, dict[str, list[int]]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class Salting:
    """Spreads the rows of hot keys across partitions using an extra join key, ``_salt``."""

    is_hot: str
    salts: int

    @classmethod
    def for_rows(cls, df: DataFrame, join_keys: Sequence[str]) -> Salting:
        """Detect up to 1,000 hot keys with a frequent-items sketch.

        Sampling affects only the partitioning, never the join result. Hot keys are cached per
        DataFrame and join keys, so repeated joins detect them once.
        """
        key_hash = f"xxhash64({', '.join(join_keys)})"
        cached_hashes = _hot_key_hash_cache.setdefault(df, {})
        if key_hash not in cached_hashes:
            sample_df = df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).selectExpr(
                f"{key_hash} AS key"
            )
            cached_hashes[key_hash] = sample_df.freqItems(
                ["key"], _HOT_KEY_SHARE
            ).first()[0]
        hash_literals = (
            ", ".join(f"{value}L" for value in cached_hashes[key_hash]) or "NULL"
        )
        num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(f"{key_hash} IN ({hash_literals})", num_salts)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt hot rows by partition ID, which spreads even duplicates and is stable on retry."""
        salt_expr = f"IF({self.is_hot}, spark_partition_id() % {self.salts}, 0)"
        return df.selectExpr("*", f"{salt_expr} AS _salt")

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot-key row of the lookup table once per salt value."""
        salt_values = f"sequence(0, IF({self.is_hot}, {self.salts - 1}, 0))"
        return lookup_df.selectExpr("*", f"explode({salt_values}) AS _salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    condition: str = "true",
    table_size: int | None = None,
    skewed: bool = True,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    The lookup table is broadcast if it fits the size threshold. Otherwise it is shuffled, with the
    hot keys salted.

    Args:
        join_keys: Columns with the same name and type on both sides. Each appears once in the result.
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        condition: An additional SQL join predicate over the columns of both sides.
        table_size: Upper bound on the size of ``lookup_df`` in bytes, for cases where
            :func:`estimate_size_bytes` cannot provide one.
        skewed: False to skip salting when ``df`` is already reduced to a few rows per key.
        key_source: A DataFrame with the same hot keys that is cheaper to scan than ``df``.
    """
    join_keys = list(join_keys)
    if fits_broadcast(
        df.sparkSession,
        estimate_size_bytes(lookup_df) if table_size is None else table_size,
    ):
        lookup_df = broadcast(lookup_df)
    elif skewed:
        salting = Salting.for_rows(df if key_source is None else key_source, join_keys)
        df, lookup_df, join_keys = (
            salting.scatter(df),
            salting.replicate(lookup_df),
            [*join_keys, "_salt"],
        )
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    key_condition = " AND ".join(
        f"{key} = {alias}" for key, alias in key_aliases.items()
    )
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    joined_df = df.join(lookup_df, expr(f"{key_condition} AND ({condition})"), how)
    return joined_df.drop(*key_aliases.values(), "_salt")
