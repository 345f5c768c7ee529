"""Reports on payments between pairs of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.functions.money import exact_sum_or_zero, total
from ledgermill.operators.legs import deduplicate_with_counts
from ledgermill.schema import POSTINGS, TOTAL

_DIFFERENT_ACCOUNTS = "debet_account_rk != credit_account_rk"
_IS_LOW_ACCOUNT_DEBITED = "(debet_account_rk < credit_account_rk)"
_ACCOUNT_PAIR_EXPRS = {
    "low_account_rk": "least(debet_account_rk, credit_account_rk)",
    "high_account_rk": "greatest(debet_account_rk, credit_account_rk)",
}


def bilateral_netting(postings: DataFrame) -> DataFrame:
    """Return the daily net amount for each account pair with payments in both directions.

    ``net`` is debits minus credits for the account with the lower key.
    """
    return (
        postings.filter(_DIFFERENT_ACCOUNTS)
        .groupBy("oper_date", *named_columns(**_ACCOUNT_PAIR_EXPRS))
        .agg(
            *named_columns(
                postings="count(*)",
                debits=f"count_if({_IS_LOW_ACCOUNT_DEBITED})",
                debited=exact_sum_or_zero(
                    f"IF({_IS_LOW_ACCOUNT_DEBITED}, debet_amount, 0D)"
                ),
                credited=exact_sum_or_zero(
                    f"IF({_IS_LOW_ACCOUNT_DEBITED}, 0D, credit_amount)"
                ),
            )
        )
        .filter("debits > 0 AND debits < postings")
        .selectExpr("*", f"CAST(debited - credited AS {TOTAL}) AS net")
        .drop("debits")
    )


def counterparty_concentration(postings: DataFrame) -> DataFrame:
    """Return each debited account's largest counterparty and the Herfindahl index of its debits."""
    flows = (
        postings.filter(f"debet_amount > 0 AND {_DIFFERENT_ACCOUNTS}")
        .groupBy(*named_columns(account_rk="debet_account_rk"), "credit_account_rk")
        .agg(*named_columns(flow=exact_sum_or_zero("debet_amount")))
    )
    return (
        flows.groupBy("account_rk")
        .agg(
            *named_columns(
                counterparties="count(*)",
                debet_amount=total("flow"),
                top_counterparty_rk="min_by(credit_account_rk, struct(-flow, credit_account_rk))",
                top_flow="double(max(flow))",
                squares="sum(pow(flow, 2))",
            )
        )
        .selectExpr(
            "*",
            "try_divide(top_flow, debet_amount) AS top_share",
            "try_divide(squares, pow(debet_amount, 2)) AS concentration",
        )
        .drop("top_flow", "squares")
    )


def reversed_postings(postings: DataFrame, within_days: int = 7) -> DataFrame:
    """Return postings that are reversed on the same day or up to ``within_days`` later.

    A posting and its reversal share a partition key once their legs are ordered by account. After
    deduplication, each partition has at most two rows per day, so a window function can find the
    reversal without a self-join.
    """
    candidates = postings.filter(
        f"debet_amount > 0 AND credit_amount > 0 AND {_DIFFERENT_ACCOUNTS}"
    )
    partition_keys = ", ".join(
        [
            *_ACCOUNT_PAIR_EXPRS.values(),
            f"IF({_IS_LOW_ACCOUNT_DEBITED}, debet_amount, credit_amount)",
            f"IF({_IS_LOW_ACCOUNT_DEBITED}, credit_amount, debet_amount)",
        ]
    )
    lookahead_window = f"""PARTITION BY {partition_keys} ORDER BY unix_date(oper_date)
        RANGE BETWEEN CURRENT ROW AND {within_days} FOLLOWING"""
    reversal_date = f"""IF(
        {_IS_LOW_ACCOUNT_DEBITED},
        min(IF({_IS_LOW_ACCOUNT_DEBITED}, NULL, oper_date)) OVER ({lookahead_window}),
        min(IF({_IS_LOW_ACCOUNT_DEBITED}, oper_date, NULL)) OVER ({lookahead_window})
    )"""
    return (
        deduplicate_with_counts(candidates)
        .selectExpr(*POSTINGS.columns, "copies", f"{reversal_date} AS reversal_date")
        .filter("reversal_date IS NOT NULL")
    )


def recurring_payments(
    postings: DataFrame, interval_days: int = 7, min_payments: int = 3
) -> DataFrame:
    """Return streaks of equal payments between the same two accounts, ``interval_days`` apart.

    All dates in a streak share a phase (the date modulo the interval), so the window is partitioned
    by it. After dropping isolated and mid-streak dates, start and end rows alternate.
    """
    series_keys = ["debet_account_rk", "credit_account_rk", "debet_amount"]
    payment_dates = (
        postings.filter("debet_amount > 0").select(*series_keys, "oper_date").distinct()
    )
    phase = f"pmod(unix_date(oper_date), {interval_days})"
    phase_window = f"PARTITION BY {', '.join(series_keys)}, {phase} ORDER BY oper_date"
    return (
        payment_dates.selectExpr(
            "*",
            f"NOT lag(oper_date) OVER ({phase_window}) <=> oper_date - {interval_days} AS begins",
            f"NOT lead(oper_date) OVER ({phase_window}) <=> oper_date + {interval_days} AS ends",
        )
        .filter("begins != ends")
        .selectExpr("*", f"lag(oper_date) OVER ({phase_window}) AS first_date")
        .filter("ends")
        .selectExpr(
            *series_keys,
            "first_date",
            "oper_date AS last_date",
            f"datediff(oper_date, first_date) DIV {interval_days} + 1 AS payments",
            f"oper_date + {interval_days} AS next_date",
        )
        .filter(f"payments >= {min_payments}")
    )
