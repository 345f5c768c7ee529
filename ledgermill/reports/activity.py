"""Account activity reports.

Postings are aggregated by account and day or week before any window function is applied, so
high-volume accounts do not skew the window partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.functions.dates import covers_day, week_start
from ledgermill.functions.money import exact_sum_or_zero, total
from ledgermill.operators.history import History
from ledgermill.operators.legs import posting_legs
from ledgermill.operators.merge import get_latest_records
from ledgermill.operators.ranking import top_n_per_group
from ledgermill.period import Period
from ledgermill.schema import TOTAL


def dormant_accounts(
    accounts: History,
    postings: DataFrame,
    supplied_balances: DataFrame,
    day: date,
    inactive_days: int = 30,
) -> DataFrame:
    """Return accounts open on ``day`` with no postings in the ``inactive_days`` ending on it."""
    as_of_date = f"DATE'{day}'"
    open_accounts = (
        accounts.versions.filter(covers_day(as_of_date)).select("account_rk").distinct()
    )
    last_postings = (
        posting_legs(postings.filter(f"oper_date <= {as_of_date}"))
        .groupBy("account_rk")
        .agg(*named_columns(last_posting_date="max(oper_date)"))
    )
    last_balances = get_latest_records(
        supplied_balances.filter(f"on_date <= {as_of_date}"), ["account_rk"], "on_date"
    )
    is_recent = Period.ending_on(day, inactive_days).holds("last_posting_date")
    return (
        open_accounts.join(last_postings, "account_rk", "left")
        .filter(f"{is_recent} IS NOT TRUE")
        .join(last_balances, "account_rk", "left")
        .selectExpr(
            "account_rk",
            "last_posting_date",
            f"datediff({as_of_date}, last_posting_date) AS idle_days",
            "balance_out AS last_balance",
        )
    )


def top_accounts(turnover: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's top accounts by rouble turnover, with their share of the daily total."""
    turnover_expr = "coalesce(debet_amount_rub, 0) + coalesce(credit_amount_rub, 0)"
    turnover_columns = named_columns(turnover_rub=f"CAST({turnover_expr} AS {TOTAL})")
    account_totals = turnover.select("on_date", "account_rk", *turnover_columns)
    daily_totals = account_totals.groupBy("on_date").agg(
        *named_columns(day_total=total("turnover_rub"))
    )
    return (
        top_n_per_group(
            account_totals, "on_date", "turnover_rub DESC, account_rk", top_n
        )
        .join(daily_totals, "on_date")
        .selectExpr(
            "on_date",
            "place",
            "account_rk",
            "turnover_rub",
            "try_divide(double(turnover_rub), double(day_total)) AS share",
        )
    )


def weekly_change(postings: DataFrame) -> DataFrame:
    """Return weekly debits and credits per account, compared with the previous calendar week."""
    weekly_totals = (
        posting_legs(postings)
        .groupBy("account_rk", *named_columns(week_start=week_start("oper_date")))
        .agg(
            *named_columns(
                legs="count(*)",
                debet_amount=exact_sum_or_zero("debet"),
                credit_amount=exact_sum_or_zero("credit"),
            )
        )
    )
    account_window = "PARTITION BY account_rk ORDER BY week_start"
    previous_turnover_expr = f"""IF(
        lag(week_start) OVER ({account_window}) = week_start - 7,
        lag(debet_amount + credit_amount) OVER ({account_window}),
        0
    )"""
    return weekly_totals.selectExpr(
        "*", f"CAST({previous_turnover_expr} AS {TOTAL}) AS previous_turnover"
    ).selectExpr(
        "*",
        f"CAST(debet_amount + credit_amount - previous_turnover AS {TOTAL}) AS turnover_change",
    )


def debit_spikes(
    postings: DataFrame,
    factor: int = 5,
    lookback_days: int = 28,
    min_history_days: int = 5,
) -> DataFrame:
    """Return days on which an account's debits exceed ``factor`` times their trailing average."""
    daily_debits = postings.groupBy(
        *named_columns(account_rk="debet_account_rk"), "oper_date"
    ).agg(*named_columns(debet_amount=exact_sum_or_zero("debet_amount")))
    lookback_window = f"""PARTITION BY account_rk ORDER BY unix_date(oper_date)
        RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"""
    return (
        daily_debits.selectExpr(
            "*",
            f"count(*) OVER ({lookback_window}) AS history_days",
            f"CAST(sum(debet_amount) OVER ({lookback_window}) AS {TOTAL}) AS history",
        )
        .filter(f"history_days >= {min_history_days} AND history > 0")
        .filter(f"debet_amount * CAST(history_days AS decimal(7)) > history * {factor}")
        .selectExpr(
            *daily_debits.columns,
            "history_days",
            "double(history) / history_days AS history_mean",
        )
    )
