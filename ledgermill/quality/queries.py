"""Entry points for running the data quality checks on the tables in ``data_dir``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import balances
from ledgermill.period import JANUARY, Period
from ledgermill.quality import feeds, postings, reconciliation
from ledgermill.schema import ACCOUNTS, DELIVERIES, FEED_LINES
from ledgermill.sources.ledger import Ledger


def infer_feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed file's column types from its values to catch schema drift early."""
    return feeds.infer_column_types(
        Ledger.open(spark, data_dir).source.read(FEED_LINES)
    )


def staged_cell_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged cells that would get their delivery rejected or be silently truncated."""
    source = Ledger.open(spark, data_dir).source
    violations = (
        feeds.cell_violations(source.read(staging), t)
        for t, staging in DELIVERIES.items()
    )
    return reduce(DataFrame.union, violations)


def staged_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary keys that have more than one distinct row within a delivery."""
    source = Ledger.open(spark, data_dir).source
    conflicts = (
        feeds.key_conflicts(source.read(DELIVERIES[t]), t) for t in DELIVERIES if t.key
    )
    return reduce(DataFrame.union, conflicts)


def classify_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the account upsert by classifying staged rows as insert, update or unchanged."""
    source = Ledger.open(spark, data_dir).source
    staged = source.read(DELIVERIES[ACCOUNTS])
    stored = source.read(ACCOUNTS)
    return feeds.classify_changes(staged, stored, ACCOUNTS)


def ambiguous_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts excluded from the balance mart, each with the history to correct."""
    return balances.BalanceDimensions.of(
        Ledger.open(spark, data_dir).dimensions
    ).ambiguous_accounts


def repeated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate postings, which inflate turnover."""
    return postings.find_duplicate_postings(Ledger.open(spark, data_dir).postings)


def dropped_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting legs excluded from turnover, with the reason for each."""
    ledger = Ledger.open(spark, data_dir)
    return postings.dropped_legs(ledger.postings, ledger.accounts, ledger.currencies)


def default_rate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign currency amounts converted at 1 because their rate is missing."""
    ledger = Ledger.open(spark, data_dir)
    return postings.default_rate_exposure(ledger.postings, ledger.dimensions)


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile consecutive supplied balances with the postings between them and return breaks."""
    ledger = Ledger.open(spark, data_dir)
    return reconciliation.balance_breaks(
        ledger.supplied_balances, ledger.postings, ledger.accounts
    )


def daily_double_entry_check(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return daily control totals that show whether rouble debits equal rouble credits."""
    ledger = Ledger.open(spark, data_dir)
    return reconciliation.double_entry_totals(
        ledger.postings, ledger.turnover(period), period
    )


def balance_coverage_gaps(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return the accounts that have turnover on days with no balance, with the reason."""
    ledger = Ledger.open(spark, data_dir)
    marts = ledger.marts(period, with_last_before=period.first)
    return reconciliation.balance_coverage_gaps(*marts, ledger.dimensions)


def overwritten_balances(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return the supplied balances that the balance mart silently overwrites with another value."""
    ledger = Ledger.open(spark, data_dir)
    rolled = ledger.balances(period)
    return reconciliation.overwritten_balances(ledger.supplied_balances, rolled, period)
