"""Upserts, row-level comparisons and latest-record selection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns


def upsert(stored: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``stored`` with ``rows`` upserted on ``key``. No rows are deleted.

    Only columns present in ``rows`` are overwritten, including with nulls. Other columns keep their
    value on update and are null on insert. The key must be unique on both sides.
    """
    aliases = {column: f"_new_{column}" for column in rows.columns if column not in key}
    incoming_df = rows.withColumnsRenamed(aliases).selectExpr("*", "true AS _supplied")
    return stored.join(incoming_df, list(key), "full").selectExpr(
        *(
            (
                f"IF(_supplied, {aliases[name]}, {name}) AS {name}"
                if name in aliases
                else name
            )
            for name in stored.columns
        )
    )


def count_occurrences(
    stored: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count each distinct row's occurrences per side as ``stored_copies`` and ``new_copies``."""
    combined_df = stored.selectExpr(*columns, "false AS is_new").union(
        new_df.selectExpr(*columns, "true")
    )
    count_cols = named_columns(
        stored_copies="count_if(NOT is_new)", new_copies="count_if(is_new)"
    )
    return combined_df.groupBy(*columns).agg(*count_cols)


def get_latest_records(
    rows: DataFrame, key: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the greatest ``order_col`` for each key, preserving its null values.

    ``order_col`` must be unique within a key. Uses an aggregate rather than a window so that each
    task reduces its rows before the shuffle.
    """
    agg_exprs = {
        column: f"max_by({column}, {order_col})"
        for column in rows.columns
        if column not in key
    }
    return rows.groupBy(*key).agg(*named_columns(**agg_exprs))


def get_latest_balances_before(balances: DataFrame, day: date) -> DataFrame:
    """Return each account's latest balance strictly before ``day``, with no lookback limit."""
    return get_latest_records(
        balances.filter(f"on_date < DATE'{day}'"), ["account_rk"], "on_date"
    )
