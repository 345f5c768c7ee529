"""Entry points for running the warehouse jobs on an extract.

Each function builds a scratch warehouse from the tables in ``data_dir``, runs the production job
against it and returns the job's output. The extract itself is never modified.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermill.functions import named_columns
from ledgermill.operators.history import Dimensions, History
from ledgermill.operators.joins import lookup_join
from ledgermill.period import JANUARY, MID_JANUARY, Period
from ledgermill.plans import loading, marts, restatement
from ledgermill.plans.run_log import FAILURE, SUCCESS
from ledgermill.schema import (
    ACCOUNTS,
    BALANCES,
    CARRIED_BALANCES,
    CHART,
    CURRENCIES,
    DELIVERIES,
    DETAIL_TABLES,
    FEED_LINES,
    FEED_NIGHTS,
    FLAGGED_TURNOVER,
    POSTINGS,
    RATES,
    RUN_LOG,
    STAGED_FEEDS,
    SUPPLIED_BALANCES,
    TURNOVER,
    Table,
)
from ledgermill.session import materialize, scratch_path
from ledgermill.sources.extract import Extract
from ledgermill.sources.warehouse import Warehouse, distinct_days


def _iter_nightly_feeds(extract: Extract) -> Iterator[tuple[DataFrame, date]]:
    lines = extract.read(FEED_NIGHTS)
    for night in sorted(distinct_days(lines, "night")):
        yield lines.filter(col("night") == night).drop("night"), night


def load_staged_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog of all five staging tables and report on each delivery and table."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse(*DELIVERIES, *DELIVERIES.values())
    return loading.load_deliveries(warehouse).counts(before=extract)


def _load_and_read_table(extract: Extract, table: Table) -> DataFrame:
    warehouse = extract.warehouse(table, DELIVERIES[table])
    loading.load_deliveries(warehouse, [table])
    return warehouse.read(table)


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings after overwriting them with the latest valid staged extract."""
    return _load_and_read_table(Extract(spark, data_dir), POSTINGS)


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplied balances after upserting the valid deliveries."""
    return _load_and_read_table(Extract(spark, data_dir), SUPPLIED_BALANCES)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account versions after upserting the valid deliveries."""
    return _load_and_read_table(Extract(spark, data_dir), ACCOUNTS)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rates after upserting the valid deliveries."""
    return _load_and_read_table(Extract(spark, data_dir), RATES)


def load_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart of accounts after upserting the valid deliveries into its loaded columns."""
    return _load_and_read_table(Extract(spark, data_dir), CHART)


def _build_warehouse_with_turnover(extract: Extract, period: Period) -> Warehouse:
    warehouse = extract.warehouse(*DETAIL_TABLES, DELIVERIES[POSTINGS])
    marts.fill_turnover(warehouse, period)
    return warehouse


def _build_warehouse_with_marts(extract: Extract, period: Period) -> Warehouse:
    warehouse = extract.warehouse(*DETAIL_TABLES, DELIVERIES[POSTINGS])
    marts.fill_marts(warehouse, period)
    return warehouse


def _reload_postings(warehouse: Warehouse, period: Period) -> None:
    loading.load_deliveries(warehouse, [POSTINGS])
    marts.fill_turnover(warehouse, period)


def turnover_day(
    spark: SparkSession, data_dir: str, day: date = MID_JANUARY
) -> DataFrame:
    """Run the daily turnover job and return each account's debits and credits for ``day``."""
    return _build_warehouse_with_turnover(
        Extract(spark, data_dir), Period.of_day(day)
    ).read(TURNOVER)


def turnover_backfill(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return the turnover mart after backfilling every day of the period."""
    return _build_warehouse_with_turnover(Extract(spark, data_dir), period).read(
        TURNOVER
    )


def turnover_rerun(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return the turnover mart after a posting reload and a rerun, with stale rows flagged."""
    warehouse = _build_warehouse_with_turnover(Extract(spark, data_dir), period)
    _reload_postings(warehouse, period)
    return warehouse.read(FLAGGED_TURNOVER)


def opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance mart after seeding it from the supplied balances."""
    warehouse = Extract(spark, data_dir).warehouse(*DETAIL_TABLES)
    marts.seed_balances(warehouse)
    return warehouse.read(BALANCES)


def balance_day(
    spark: SparkSession, data_dir: str, day: date = MID_JANUARY
) -> DataFrame:
    """Run the daily balance job on a newly seeded mart and return the rows rolled to ``day``."""
    warehouse = _build_warehouse_with_marts(
        Extract(spark, data_dir), Period.of_day(day)
    )
    # A seeded row's currency is in effect, so every account with a carried balance was rolled.
    carried = warehouse.read(CARRIED_BALANCES)
    rolled = warehouse.read(BALANCES, [day]).join(carried, "account_rk", "left_semi")
    return rolled.select(BALANCES.columns)


def balance_backfill(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return the full balance mart after seeding it and backfilling every day of the period."""
    return _build_warehouse_with_marts(Extract(spark, data_dir), period).read(BALANCES)


def balance_day_rerun(
    spark: SparkSession,
    data_dir: str,
    period: Period = JANUARY,
    day: date = MID_JANUARY,
) -> DataFrame:
    """Return the backfilled balance mart after reloading postings and rerunning one day."""
    warehouse = _build_warehouse_with_marts(Extract(spark, data_dir), period)
    _reload_postings(warehouse, period)
    marts.fill_balances(warehouse, Period.of_day(day))
    return warehouse.read(BALANCES)


def balance_restatement(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Restate the whole period after a posting reload and return the balances that changed."""
    warehouse = _build_warehouse_with_marts(Extract(spark, data_dir), period)
    old_balances = warehouse.read(BALANCES, period.days)
    _reload_postings(warehouse, period)
    marts.fill_balances(warehouse, period, restate=True)
    return restatement.changed_balances(
        old_balances, warehouse.read(BALANCES, period.days)
    )


def balance_resume(
    spark: SparkSession,
    data_dir: str,
    period: Period = JANUARY,
    last_logged: date = MID_JANUARY,
) -> DataFrame:
    """Simulate an interrupted backfill, resume it from the run log and return the balance mart.

    The first attempt writes the day after ``last_logged`` but stops before logging it.
    """
    first_attempt = _build_warehouse_with_turnover(Extract(spark, data_dir), period)
    marts.seed_balances(first_attempt)
    marts.fill_balances(first_attempt, Period(period.first, last_logged))
    marts.write_balances(first_attempt, Period.of_day(last_logged + timedelta(days=1)))

    second_attempt = first_attempt.reopen()
    marts.resume_balances(second_attempt, period)
    return second_attempt.read(BALANCES)


def _preview_load(extract: Extract, table: Table) -> DataFrame:
    return loading.validate_deliveries(extract, [table]).preview(
        table, extract.read(table)
    )


def posting_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that loading the staged extracts would add or remove."""
    extract = Extract(spark, data_dir)
    return restatement.changed_postings(
        extract.read(POSTINGS), _preview_load(extract, POSTINGS)
    )


def rate_correction_impact(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return the account-days whose rouble turnover would change after loading the staged rates."""
    extract = Extract(spark, data_dir)
    corrected_rates = History.of_rates(materialize(_preview_load(extract, RATES)))
    dimensions = Dimensions.read_from(extract)
    return restatement.rate_change_impact(
        extract.read(POSTINGS), dimensions, corrected_rates, period
    )
