"""Reports over the balance mart.

The mart contains only single-version accounts, with one row per account and day. Joins on the
account key therefore do not fan out, and window partitions are bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.functions.accounts import debit_sign, signed_amount
from ledgermill.functions.money import to_exact_decimal, exact_sum_or_zero, total
from ledgermill.operators.history import History
from ledgermill.period import Period

# Materiality threshold: a revaluation must exceed half a kopeck to be booked.
REVALUATION_THRESHOLD = "0.005"


def period_figures(
    balances: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Return the period's four rouble measures for each account in the mart, null where missing.

    The measures are exact decimals: ``balance_in`` (the day before the period), ``turn_deb``,
    ``turn_cre`` and ``balance_out`` (its last day). ``opening_rub`` and ``closing_rub`` are the
    two balances as stored.
    """
    boundary_balances = balances.groupBy("account_rk").agg(
        *named_columns(
            opening_rub=f"max(balance_out_rub) FILTER (WHERE on_date = DATE'{period.eve}')",
            closing_rub=f"max(balance_out_rub) FILTER (WHERE on_date = DATE'{period.last}')",
        )
    )
    turnover_totals = turnover.groupBy("account_rk").agg(
        *named_columns(
            turn_deb=total("debet_amount_rub"), turn_cre=total("credit_amount_rub")
        )
    )
    return boundary_balances.join(turnover_totals, "account_rk", "left").selectExpr(
        "*",
        f"{to_exact_decimal('opening_rub')} AS balance_in",
        f"{to_exact_decimal('closing_rub')} AS balance_out",
    )


def revaluation(
    balances: DataFrame, turnover: DataFrame, accounts: History, period: Period
) -> DataFrame:
    """Return the change in each account's rouble balance that is not explained by turnover."""
    net_debit = "coalesce(turn_deb, 0) - coalesce(turn_cre, 0)"
    return (
        period_figures(balances, turnover, period)
        .join(accounts.versions, "account_rk")
        .selectExpr(
            "*", f"{signed_amount(net_debit, debit_sign('char_type'))} AS net_turnover"
        )
        .selectExpr("*", "balance_out - balance_in - net_turnover AS revaluation")
        .filter(f"abs(revaluation) > {REVALUATION_THRESHOLD}")
        .selectExpr(
            "account_rk",
            "currency_rk",
            "opening_rub",
            "double(net_turnover) AS net_turnover_rub",
            "closing_rub",
            "double(revaluation) AS revaluation_rub",
        )
    )


def currency_positions(
    balances: DataFrame, accounts: History, period: Period
) -> DataFrame:
    """Return the bank's open position (active minus passive balances) per day and currency."""
    account_signs = accounts.versions.selectExpr(
        "account_rk", "currency_rk", f"{debit_sign('char_type')} AS sign"
    )

    def sum_as_double(balance_expr: str) -> str:
        return f"double({exact_sum_or_zero(balance_expr)})"

    return (
        balances.filter(period.holds("on_date"))
        .join(account_signs, "account_rk")
        .groupBy("on_date", "currency_rk")
        .agg(
            *named_columns(
                accounts="count(*)",
                active_balance=sum_as_double("IF(sign > 0, balance_out, 0D)"),
                passive_balance=sum_as_double("IF(sign > 0, 0D, balance_out)"),
                net_position=sum_as_double("sign * balance_out"),
                net_position_rub=sum_as_double("sign * balance_out_rub"),
            )
        )
    )


def average_balances(balances: DataFrame, period: Period) -> DataFrame:
    """Return each account's average, minimum and maximum balance in the period, ignoring nulls."""
    min_balance_expr = "min(balance_out) OVER (PARTITION BY account_rk)"
    is_min_balance = """balance_out = lowest
        OR (balance_out - lowest < 1e-8 AND round(balance_out, 8) = round(lowest, 8))"""
    return (
        balances.filter(f"{period.holds('on_date')} AND balance_out IS NOT NULL")
        .selectExpr("*", f"{min_balance_expr} AS lowest")
        .groupBy("account_rk")
        .agg(
            *named_columns(
                balance_days="count(*)",
                avg_balance="avg(balance_out)",
                avg_balance_rub="avg(balance_out_rub)",
                min_balance="min(balance_out)",
                max_balance="max(balance_out)",
                min_date=f"min(on_date) FILTER (WHERE {is_min_balance})",
            )
        )
    )


def statements(
    balances: DataFrame, turnover: DataFrame, accounts: History
) -> DataFrame:
    """Return a numbered line per account and day with turnover, with opening and closing balances."""
    account_window = "PARTITION BY account_rk ORDER BY on_date"
    daily_turnover = turnover.selectExpr(
        "account_rk", "on_date", "debet_amount", "credit_amount"
    )
    return (
        balances.selectExpr(
            "*", f"lag(balance_out) OVER ({account_window}) AS opening_balance"
        )
        .join(daily_turnover, ["account_rk", "on_date"])
        .join(accounts.versions, "account_rk")
        .selectExpr(
            "account_rk",
            "account_number",
            f"row_number() OVER ({account_window}) AS line_no",
            "on_date",
            "opening_balance",
            "coalesce(debet_amount, 0) AS debet_amount",
            "coalesce(credit_amount, 0) AS credit_amount",
            "balance_out AS closing_balance",
        )
    )


def negative_spells(balances: DataFrame, period: Period) -> DataFrame:
    """Return each account's streaks of consecutive negative-balance days within the period."""
    # The threshold is the largest value that is still negative when rounded to eight decimals.
    negative_balances = balances.filter(
        f"{period.holds('on_date')} AND balance_out <= -5e-9"
    )
    streak_key = (
        "on_date - row_number() OVER (PARTITION BY account_rk ORDER BY on_date)"
    )
    return (
        negative_balances.selectExpr("*", f"{streak_key} AS spell")
        .groupBy("account_rk", "spell")
        .agg(
            *named_columns(
                from_date="min(on_date)",
                to_date="max(on_date)",
                spell_days="int(count(*))",
                lowest_balance="min(balance_out)",
                still_open=f"max(on_date) = DATE'{period.last}'",
            )
        )
        .drop("spell")
    )
