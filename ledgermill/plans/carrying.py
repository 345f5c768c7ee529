"""Snapshots of carried-forward balances, which avoid scanning the balance mart's full history.

A snapshot holds each account's latest balance before a date, and each roll-forward stores one for
its start date. Snapshots are retained for the latest roll-forward (used by the daily job) and for
the first of each month (used by the monthly reports).
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgermill.operators.merge import get_latest_balances_before, upsert
from ledgermill.schema import BALANCES, CARRIED_BALANCES
from ledgermill.sources.warehouse import ChangeSet, Warehouse


def carried_to(warehouse: Warehouse, day: date) -> DataFrame:
    """Return each account's latest balance mart row before ``day``, with no lookback limit."""
    snapshot_date = max(
        (d for d in warehouse.days(CARRIED_BALANCES) if d <= day), default=date.min
    )
    snapshot_df = warehouse.read_if_any(CARRIED_BALANCES, [snapshot_date]).drop(
        "carried_to"
    )
    newer_dates = [d for d in warehouse.days(BALANCES) if snapshot_date <= d < day]
    if not newer_dates:
        return snapshot_df
    return get_latest_balances_before(
        snapshot_df.unionByName(warehouse.read(BALANCES, newer_dates)), day
    )


def start_carried(mart_df: DataFrame, day: date, changes: ChangeSet) -> None:
    """Write the initial snapshot for ``day`` from a newly created balance mart."""
    changes.replace(
        CARRIED_BALANCES,
        get_latest_balances_before(mart_df, day).withColumn("carried_to", lit(day)),
    )


def store_carried(warehouse: Warehouse, day: date) -> None:
    """Write the :func:`carried_to` snapshot, if missing, before a roll-forward from ``day``."""
    snapshot_dates = warehouse.days(CARRIED_BALANCES)
    if day not in snapshot_dates:
        with warehouse.changes() as changes:
            snapshot_df = carried_to(warehouse, day).withColumn("carried_to", lit(day))
            changes.replace_days(
                CARRIED_BALANCES, snapshot_df, [d for d in snapshot_dates if d.day != 1]
            )


def forget_carried(warehouse: Warehouse, start_date: date, changes: ChangeSet) -> None:
    """Drop the snapshots invalidated by a roll-forward from ``start_date``."""
    changes.drop_days(
        CARRIED_BALANCES,
        [d for d in warehouse.days(CARRIED_BALANCES) if d > start_date],
    )


def correct_carried(
    warehouse: Warehouse, updates_df: DataFrame, start_date: date, changes: ChangeSet
) -> None:
    """Refresh snapshots with the rows being upserted into the mart, dated ``start_date`` or later."""
    affected_dates = [
        day for day in warehouse.days(CARRIED_BALANCES) if day > start_date
    ]
    updated_snapshots = [
        get_latest_balances_before(
            upsert(carried_to(warehouse, day), updates_df, BALANCES.key), day
        ).withColumn("carried_to", lit(day))
        for day in affected_dates
    ]
    if updated_snapshots:
        changes.replace_days(
            CARRIED_BALANCES, reduce(DataFrame.union, updated_snapshots), affected_dates
        )
