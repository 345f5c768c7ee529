"""Populate the turnover and balance marts. Any day can be safely rerun."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgermill.operators.balances import (
    BalanceDimensions,
    opening_balances,
    roll_balances,
)
from ledgermill.operators.history import Dimensions
from ledgermill.operators.merge import upsert
from ledgermill.operators.turnover import daily_turnover
from ledgermill.period import Period
from ledgermill.plans.carrying import (
    carried_to,
    forget_carried,
    start_carried,
    store_carried,
)
from ledgermill.plans.run_log import logged_days, logged_step, get_remaining_period
from ledgermill.plans.supplied import upsert_supplied_balances
from ledgermill.schema import (
    AMBIGUOUS_ACCOUNTS,
    BALANCES,
    CARRIED_BALANCES,
    FLAGGED_TURNOVER,
    PENDING_BALANCES,
    POSTINGS,
    SUPPLIED_BALANCES,
    TURNOVER,
)
from ledgermill.session import run_concurrently, temporary_scratch
from ledgermill.sources.warehouse import ChangeSet, Warehouse


def fill_turnover(warehouse: Warehouse, period: Period) -> None:
    """Compute the period's turnover and upsert it on date and account.

    Only the period's partitions are read and written. Rows whose postings have since been removed
    are marked ``stale`` rather than deleted. If an error occurs, no partitions are written.
    """

    def merge_turnover(existing: DataFrame, updates: DataFrame) -> DataFrame:
        flagged = existing.withColumn(
            "stale", expr(f"{period.holds('on_date')} OR stale")
        )
        return upsert(flagged, updates.withColumn("stale", lit(False)), TURNOVER.key)

    if period.days:
        with logged_days(warehouse, TURNOVER, period), warehouse.changes() as changes:
            postings = warehouse.read(POSTINGS, period.days)
            turnover = daily_turnover(postings, Dimensions.read_from(warehouse), period)
            changes.merge(FLAGGED_TURNOVER, turnover, merge_turnover, period.days)


def _read_standing(warehouse: Warehouse) -> BalanceDimensions:
    return BalanceDimensions.of(Dimensions.read_from(warehouse))


def _seed_balance_mart(
    warehouse: Warehouse, standing: BalanceDimensions, changes: ChangeSet
) -> None:
    changes.create(
        BALANCES, opening_balances(warehouse.read(SUPPLIED_BALANCES), standing)
    )
    changes.drop(CARRIED_BALANCES)
    changes.drop(PENDING_BALANCES)


def seed_balances(warehouse: Warehouse) -> None:
    """Create the balance mart from the supplied balances. Fails if it already exists.

    Accounts excluded as ambiguous are reported in ``dm.ambiguous_accounts``.
    """
    with logged_step(
        warehouse, BALANCES.layer, BALANCES.name
    ), warehouse.changes() as changes:
        standing = _read_standing(warehouse)
        _seed_balance_mart(warehouse, standing, changes)
        changes.replace(AMBIGUOUS_ACCOUNTS, standing.ambiguous_accounts)


def compute_period_balances(
    warehouse: Warehouse,
    period: Period,
    standing: BalanceDimensions | None = None,
    restate: bool = False,
) -> DataFrame:
    """Return the period's balance mart rows, rolled forward from the stored marts.

    See :func:`fill_balances` for ``restate``.
    """
    if restate:
        supplied = warehouse.read(SUPPLIED_BALANCES, period.days).drop("currency_rk")
        period_balances = supplied.selectExpr("*", "double(NULL) AS balance_out_rub")
    else:
        period_balances = warehouse.read(BALANCES, period.days)
    stored = period_balances.unionByName(carried_to(warehouse, period.first))
    turnover = warehouse.read(TURNOVER, period.days)
    standing = standing or _read_standing(warehouse)
    rolled = roll_balances(stored, turnover, standing, period, as_seeds=restate)
    return rolled.filter(period.holds("on_date"))


def write_balances(
    warehouse: Warehouse,
    period: Period,
    standing: BalanceDimensions | None = None,
    restate: bool = False,
) -> None:
    """Roll balances forward through the period and upsert them without updating the run log.

    Also refreshes ``dm.ambiguous_accounts`` with the accounts that could not be rolled forward.
    """
    standing = standing or _read_standing(warehouse)
    if period.days:
        store_carried(warehouse, period.first)
    with warehouse.changes() as changes:
        changes.replace(AMBIGUOUS_ACCOUNTS, standing.ambiguous_accounts)
        if period.days:
            rolled = compute_period_balances(warehouse, period, standing, restate)
            changes.replace_days(BALANCES, rolled, period.days, in_bulk=True)
            forget_carried(warehouse, period.first, changes)


def fill_balances(
    warehouse: Warehouse,
    period: Period,
    standing: BalanceDimensions | None = None,
    restate: bool = False,
) -> None:
    """Roll balances forward through the period and log each day. Later days are not recomputed.

    Balances supplied since the last run are upserted first. A caller that has already upserted
    them should pass the dimensions it used as ``standing``.

    Set ``restate`` only if nothing but turnover has changed since the mart was seeded and rolled
    through this period. The run then overwrites every row it previously produced, so it starts
    from the supplied and carried-forward balances instead of reading those rows back.
    """
    with temporary_scratch(warehouse.spark):
        if standing is None and warehouse.has(PENDING_BALANCES):
            standing = _prepare_roll_forward(warehouse, period)
        with logged_days(warehouse, BALANCES, period):
            if restate:
                standing = standing or _read_standing(warehouse).stored()
            write_balances(warehouse, period, standing, restate)


def _prepare_roll_forward(warehouse: Warehouse, period: Period) -> BalanceDimensions:
    """Prepare all roll-forward inputs except turnover, resolving accounts and currencies once."""
    standing = _read_standing(warehouse).stored()
    if warehouse.has(BALANCES):
        upsert_supplied_balances(warehouse, standing)
    else:
        with logged_step(warehouse, BALANCES.layer, BALANCES.name):
            with warehouse.changes() as changes:
                _seed_balance_mart(warehouse, standing, changes)
            with warehouse.changes() as changes:
                start_carried(warehouse.read(BALANCES), period.first, changes)
    if period.days:
        store_carried(warehouse, period.first)
    return standing


def fill_marts(warehouse: Warehouse, period: Period) -> None:
    """Populate turnover and apply supplied balances concurrently, then roll balances forward."""
    tasks = [
        partial(step, warehouse, period)
        for step in (fill_turnover, _prepare_roll_forward)
    ]
    with temporary_scratch(warehouse.spark):
        _, standing = run_concurrently(warehouse.spark, tasks)
        fill_balances(warehouse, period, standing)


def resume_balances(warehouse: Warehouse, period: Period) -> None:
    """Resume a backfill from the first day with no success entry in the run log.

    A day that was written but not logged is recomputed from the previous day's balances, never
    from its own, so no turnover is applied twice.
    """
    if not warehouse.has(BALANCES):
        seed_balances(warehouse)
    if remaining := get_remaining_period(warehouse, BALANCES, period):
        fill_balances(warehouse, remaining)
