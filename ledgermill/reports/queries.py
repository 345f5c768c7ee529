"""Report entry points. ``data_dir`` is an extract or the root of a populated warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators.balances import versioned_balances
from ledgermill.operators.legs import legs_in_roubles
from ledgermill.operators.merge import get_latest_balances_before
from ledgermill.period import JANUARY, MID_JANUARY, Period
from ledgermill.reports import activity, balances, payments, snapshots
from ledgermill.reports.trial_balance import save_form, trial_balance
from ledgermill.schema import FORM_101_FIGURES, FORM_101_PARTS
from ledgermill.sources.ledger import Ledger

_FORM_HEADER_COLUMNS = (
    "from_date",
    "to_date",
    "chapter",
    "ledger_account",
    "charasteristic",
)
_FORM_MEASURES = [
    f"{measure}_{suffix}" for measure in FORM_101_FIGURES for suffix in FORM_101_PARTS
]


def posting_legs_in_roubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting leg included in turnover, with its account, rate and rouble value."""
    ledger = Ledger.open(spark, data_dir)
    return legs_in_roubles(ledger.postings, ledger.dimensions)


def latest_balance_before(
    spark: SparkSession, data_dir: str, day: date = date(2018, 1, 22)
) -> DataFrame:
    """Return each account's latest supplied balance before ``day``, with its age in days."""
    latest_balances = get_latest_balances_before(
        Ledger.open(spark, data_dir).supplied_balances, day
    )
    return latest_balances.selectExpr(
        "*", f"datediff(DATE'{day}', on_date) AS age_days"
    )


def daily_rate_calendar(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return one row per currency and day, showing validity gaps, missing rates and overlaps."""
    ledger = Ledger.open(spark, data_dir)
    return snapshots.rate_calendar(ledger.currencies, ledger.rates, period)


def accounts_in_force(
    spark: SparkSession, data_dir: str, day: date = MID_JANUARY
) -> DataFrame:
    """Return the accounts open on ``day``, with their currency and chart of accounts entry."""
    ledger = Ledger.open(spark, data_dir)
    return snapshots.accounts_in_force(
        ledger.accounts, ledger.currencies, ledger.chart, day
    )


def _build_and_save_form(ledger: Ledger, period: Period) -> DataFrame:
    # The form must include every account in the mart, and the latest row is the cheapest to fetch.
    marts = ledger.marts(period, [period.eve, period.last], with_last_before=date.max)
    form = trial_balance(
        *marts, ledger.accounts, ledger.currencies, ledger.chart, period
    )
    return save_form(ledger.writable(), form, period)


def form_101(spark: SparkSession, data_dir: str, period: Period = JANUARY) -> DataFrame:
    """Build and save the period's trial balance, and return its unrounded measures."""
    measures = (f"double({measure}) AS {measure}" for measure in _FORM_MEASURES)
    return _build_and_save_form(Ledger.open(spark, data_dir), period).selectExpr(
        *_FORM_HEADER_COLUMNS, *measures
    )


def form_101_rounded(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Build, save and return the trial balance, with measures unrounded and in whole thousands."""
    return _build_and_save_form(Ledger.open(spark, data_dir), period)


def balance_versioned_accounts(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return daily balances for all open accounts, including new and multi-version accounts."""
    ledger = Ledger.open(spark, data_dir)
    return versioned_balances(
        ledger.supplied_balances, ledger.postings, ledger.accounts, ledger.rates, period
    )


def currency_position_daily(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return the bank's daily open position in each currency."""
    ledger = Ledger.open(spark, data_dir)
    return balances.currency_positions(ledger.balances(period), ledger.accounts, period)


def average_daily_balance(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return each account's average, minimum and maximum balance, used for interest and fees."""
    return balances.average_balances(
        Ledger.open(spark, data_dir).balances(period), period
    )


def currency_revaluation(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return each account's change in rouble balance, split into turnover and FX revaluation."""
    ledger = Ledger.open(spark, data_dir)
    marts = ledger.marts(period, [period.eve, period.last])
    return balances.revaluation(*marts, ledger.accounts, period)


def account_statements(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return each account's statement for the period."""
    ledger = Ledger.open(spark, data_dir)
    marts = ledger.marts(period, with_last_before=period.first)
    return balances.statements(*marts, ledger.accounts)


def negative_balance_spells(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return each account's streaks of consecutive days with a negative balance."""
    return balances.negative_spells(
        Ledger.open(spark, data_dir).balances(period), period
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, day: date = JANUARY.last
) -> DataFrame:
    """Return open accounts with no postings for 30 days, with their last activity and balance."""
    ledger = Ledger.open(spark, data_dir)
    return activity.dormant_accounts(
        ledger.accounts, ledger.postings, ledger.supplied_balances, day
    )


def top_accounts_by_turnover(
    spark: SparkSession, data_dir: str, period: Period = JANUARY
) -> DataFrame:
    """Return the top 20 accounts by rouble turnover for each day."""
    return activity.top_accounts(Ledger.open(spark, data_dir).turnover(period))


def weekly_turnover_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's weekly debits and credits, with the week-over-week turnover change."""
    return activity.weekly_change(Ledger.open(spark, data_dir).postings)


def turnover_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which an account's debits far exceed their trailing average."""
    return activity.debit_spikes(Ledger.open(spark, data_dir).postings)


def bilateral_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net each day's opposing flows between two accounts into one settlement amount."""
    return payments.bilateral_netting(Ledger.open(spark, data_dir).postings)


def counterparty_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counterparty concentration of each account's debits."""
    return payments.counterparty_concentration(Ledger.open(spark, data_dir).postings)


def reversed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings that are reversed within a week."""
    return payments.reversed_postings(Ledger.open(spark, data_dir).postings)


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standing orders: weekly payments of the same amount between the same two accounts."""
    return payments.recurring_payments(Ledger.open(spark, data_dir).postings)
