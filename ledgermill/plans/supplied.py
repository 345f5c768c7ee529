"""Incrementally upsert supplied balances into an already seeded balance mart.

A load records new and changed balances as pending in the same change set that writes them. The next
mart run applies them, leaving only those that are not yet eligible, such as balances of an unknown
account. Interrupted runs therefore lose no balances, and nightly runs avoid a full scan.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from ledgermill.functions import named_columns
from ledgermill.functions.dates import is_in_days
from ledgermill.operators.balances import BalanceDimensions, opening_balances
from ledgermill.operators.merge import upsert
from ledgermill.operators.sizing import fits_broadcast
from ledgermill.plans.carrying import correct_carried
from ledgermill.plans.run_log import logged_step
from ledgermill.schema import BALANCES, PENDING_BALANCES, SUPPLIED_BALANCES
from ledgermill.session import materialize_and_aggregate
from ledgermill.sources.warehouse import ChangeSet, Warehouse, distinct_days

# The account comes before the date because sorting is faster with a high-cardinality first column.
_KEY = ["account_rk", "on_date"]
_KEY_BYTES = 24


def _to_pending_rows(balances: DataFrame, is_new: bool) -> DataFrame:
    return balances.selectExpr(*_KEY, "balance_out", f"{is_new} AS is_new")


def _pending(warehouse: Warehouse) -> DataFrame:
    """Read the pending balances, falling back to all supplied balances.

    Seeding does not create the pending table, and it may have skipped any supplied balance.
    """
    if warehouse.has(PENDING_BALANCES):
        return warehouse.read(PENDING_BALANCES)
    return _to_pending_rows(warehouse.read(SUPPLIED_BALANCES), is_new=False)


def record_pending_balances(
    warehouse: Warehouse, updates: DataFrame, changes: ChangeSet
) -> None:
    """Record new or changed rows of ``updates`` as pending during a supplied balance upsert."""
    if warehouse.has(BALANCES):
        stored = warehouse.read(SUPPLIED_BALANCES, distinct_days(updates, "on_date"))
        before = stored.selectExpr(*_KEY, "struct(balance_out) AS before")
        changed = updates.join(before, _KEY, "left").filter(
            "NOT before <=> struct(balance_out)"
        )
        new_pending = _to_pending_rows(changed, is_new=True)
        changes.replace(
            PENDING_BALANCES, upsert(_pending(warehouse), new_pending, _KEY)
        )


def _get_eligible_balances(
    pending: DataFrame, standing: BalanceDimensions
) -> DataFrame:
    """Return the pending balances eligible for the mart, with rouble values and ``is_new``."""
    new, deferred = (
        opening_balances(pending.filter(f"is_new = {is_new}"), standing).selectExpr(
            "*", f"{is_new} AS is_new"
        )
        for is_new in (True, False)
    )
    return new.unionByName(deferred)


def _select_broadcast_days(updates: DataFrame) -> set[date]:
    """Select days with the fewest ``updates`` first, while their combined keys fit a broadcast.

    Days with duplicate keys are excluded, as filtering by key would lose the stored duplicates.
    """
    aggregations = named_columns(
        copies="count(*)", accounts="count(DISTINCT account_rk)"
    )
    daily_stats = updates.groupBy("on_date").agg(*aggregations).collect()
    counts = sorted(
        (n_keys, day) for day, n_rows, n_keys in daily_stats if n_rows == n_keys
    )
    sizes = accumulate(count * _KEY_BYTES for count, _ in counts)
    return {
        day
        for (_, day), size in zip(counts, sizes)
        if fits_broadcast(updates.sparkSession, size)
    }


def _split_mart(
    warehouse: Warehouse,
    updates: DataFrame,
    days: set[date],
    broadcast_days: set[date],
    how: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the mart's ``days`` as (unfiltered partitions, key-filtered ``broadcast_days``).

    Corrections are sparse across many days, while each partition holds every account, so the keys
    of ``updates`` are broadcast to filter partitions without a shuffle. ``how`` is 'left_semi' to
    keep those keys or 'left_anti' to drop them.
    """
    keys = updates.filter(is_in_days("on_date", days & broadcast_days)).select(_KEY)
    filtered = warehouse.read(BALANCES, days & broadcast_days).join(
        broadcast(keys), _KEY, how
    )
    return warehouse.read(BALANCES, days - broadcast_days), filtered


def upsert_supplied_balances(warehouse: Warehouse, standing: BalanceDimensions) -> None:
    """Upsert the supplied balances that are new, changed or missing from the mart.

    The seeding rules apply regardless of date, and no day is rolled forward again. New or changed
    balances always overwrite stored values, so only the others are looked up in the mart.
    """
    with logged_step(
        warehouse, BALANCES.layer, BALANCES.name
    ), warehouse.changes() as changes:
        pending = _pending(warehouse)
        eligible, lookup_days = materialize_and_aggregate(
            _get_eligible_balances(pending, standing),
            "collect_set(IF(is_new, NULL, on_date))",
        )
        broadcast_days = _select_broadcast_days(eligible)
        unfiltered, matched = _split_mart(
            warehouse, eligible, set(lookup_days), broadcast_days, "left_semi"
        )
        existing_keys = unfiltered.unionByName(matched).selectExpr(
            *_KEY, "false AS is_new"
        )
        to_upsert = eligible.join(
            existing_keys, existing_keys.columns, "left_anti"
        ).drop("is_new")
        updates, days = materialize_and_aggregate(to_upsert, "collect_set(on_date)")
        changes.replace(
            PENDING_BALANCES,
            _to_pending_rows(pending.join(eligible, _KEY, "left_anti"), False),
        )
        if days:
            unfiltered, unmatched = _split_mart(
                warehouse, updates, set(days), broadcast_days, "left_anti"
            )
            upserted = upsert(unfiltered, updates, _KEY).hint(
                "rebalance", col("on_date")
            )
            changes.replace_days(
                BALANCES, upserted.unionByName(unmatched), days, in_bulk=True
            )
            correct_carried(warehouse, updates, min(days), changes)
