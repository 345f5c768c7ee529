"""Reconciliation checks across postings, supplied balances and the turnover and balance marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.functions.accounts import debit_sign, signed_amount
from ledgermill.functions.dates import date_range
from ledgermill.functions.money import to_exact_decimal, total
from ledgermill.operators.balances import BalanceDimensions
from ledgermill.operators.history import Dimensions, History
from ledgermill.operators.legs import net_debits
from ledgermill.period import Period
from ledgermill.schema import TOTAL


def balance_breaks(
    supplied: DataFrame, postings: DataFrame, accounts: History
) -> DataFrame:
    """Return consecutive supplied balances that do not reconcile with the postings between them.

    Balances and daily movements are unioned into one timeline per account. The movement between
    two balances is then a difference of running totals, which avoids a range join.
    """
    balances = supplied.filter("balance_out IS NOT NULL").selectExpr(
        "account_rk", "on_date", f"{to_exact_decimal('balance_out')} AS balance"
    )
    window = "PARTITION BY account_rk ORDER BY on_date"
    balance_pairs = (
        balances.unionByName(net_debits(postings), allowMissingColumns=True)
        .selectExpr(
            "*",
            f"CAST(coalesce(sum(net_debit) OVER ({window}), 0) AS {TOTAL}) AS to_day",
        )
        .filter("balance IS NOT NULL")
        .selectExpr(
            "*",
            f"lag(on_date) OVER ({window}) AS from_date",
            f"lag(balance) OVER ({window}) AS opening",
            f"to_day - lag(to_day) OVER ({window}) AS movement",
        )
    )
    signs = accounts.newest().selectExpr(
        "account_rk", f"{debit_sign('char_type')} AS sign"
    )
    expected = f"(opening + {signed_amount('movement', 'sign')})"
    return (
        balance_pairs.join(signs, "account_rk")
        .selectExpr(
            "account_rk",
            "from_date",
            "on_date AS to_date",
            "CAST(balance AS decimal(23,2)) AS supplied",
            f"CAST({expected} AS decimal(23,2)) AS expected",
            f"CAST(balance - {expected} AS decimal(23,2)) AS difference",
        )
        .filter("difference != 0")
    )


def double_entry_totals(
    postings: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Return the mart's rouble debits, credits and imbalance for every day of the period."""
    posting_counts = (
        postings.filter(period.holds("oper_date"))
        .groupBy(*named_columns(day="oper_date"))
        .agg(*named_columns(postings="count(*)"))
    )
    turnover_totals = turnover.groupBy(*named_columns(day="on_date")).agg(
        *named_columns(
            accounts="count(*)",
            debet=total("debet_amount_rub"),
            credit=total("credit_amount_rub"),
        )
    )
    first_day = postings.sparkSession.sql(f"SELECT DATE'{period.first}' AS day")
    # Explode each day's totals over that day and all later ones, which also fills date gaps.
    remaining_days = date_range("day", f"DATE'{period.last}'")
    exploded = (
        posting_counts.unionByName(turnover_totals, allowMissingColumns=True)
        .unionByName(first_day, allowMissingColumns=True)
        .selectExpr("*", f"explode({remaining_days}) AS on_date")
    )

    def same_day_expr(measure: str) -> str:
        return f"IF(day = on_date, {measure}, NULL)"

    return exploded.groupBy("on_date").agg(
        *named_columns(
            postings=f"coalesce(sum({same_day_expr('postings')}), 0)",
            accounts=f"coalesce(sum({same_day_expr('accounts')}), 0)",
            debet_rub=total(same_day_expr("debet")),
            credit_rub=total(same_day_expr("credit")),
            imbalance_rub=total(same_day_expr("debet - credit")),
            imbalance_to_date=total("debet - credit"),
        )
    )


def balance_coverage_gaps(
    balances: DataFrame, turnover: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Count the days with turnover but no balance mart row, per account and ``reason``."""
    timeline = balances.selectExpr(
        "account_rk", "on_date", "on_date AS balanced_on"
    ).union(turnover.selectExpr("account_rk", "on_date", "NULL"))
    last_balance_date = (
        "max(balanced_on) OVER (PARTITION BY account_rk ORDER BY on_date)"
    )
    missing_days = timeline.selectExpr(
        "*", f"{last_balance_date} AS last_balance"
    ).filter("NOT last_balance <=> on_date")
    ambiguous_accounts = BalanceDimensions.of(dimensions).ambiguous_accounts.selectExpr(
        "account_rk", "true AS is_ambiguous"
    )
    reason = """CASE
        WHEN is_ambiguous THEN 'ambiguous_account'
        WHEN last_balance IS NULL THEN 'no_earlier_balance'
        ELSE 'currency_lapsed'
    END"""
    return (
        missing_days.join(ambiguous_accounts, "account_rk", "left")
        .groupBy("account_rk", *named_columns(reason=reason))
        .agg(
            *named_columns(
                missing_days="count(*)",
                first_day="min(on_date)",
                last_day="max(on_date)",
            )
        )
    )


def overwritten_balances(
    supplied: DataFrame, balances: DataFrame, period: Period
) -> DataFrame:
    """Return the period's supplied balances that the roll-forward overwrote with another value.

    ``difference`` is supplied minus rolled, or null if exactly one of them is null.
    """
    supplied_in_period = supplied.filter(period.holds("on_date")).selectExpr(
        "on_date", "account_rk", "balance_out AS supplied"
    )
    rolled = balances.selectExpr("on_date", "account_rk", "balance_out AS rolled")
    return (
        supplied_in_period.join(rolled, ["on_date", "account_rk"])
        .filter("NOT supplied <=> rolled")
        .selectExpr(
            "*",
            f"CAST({to_exact_decimal('supplied')} - {to_exact_decimal('rolled')} AS {TOTAL}) AS difference",
        )
    )
