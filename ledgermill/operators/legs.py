"""Split postings into debit and credit legs and convert their amounts to roubles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.functions.money import (
    exact_sum_or_zero,
    in_roubles,
    rate_factor,
    rate_or_one,
)
from ledgermill.operators.history import Dimensions, History
from ledgermill.schema import MONEY, POSTINGS, TOTAL


def deduplicate_with_counts(postings: DataFrame) -> DataFrame:
    """Deduplicate postings, counting occurrences in ``copies``. Nulls compare as equal."""
    return postings.groupBy(POSTINGS.columns).agg(*named_columns(copies="count(*)"))


def posting_legs(postings: DataFrame) -> DataFrame:
    """Explode each posting into a 'credit' and a 'debet' leg in a single scan.

    ``amount`` is the leg's amount. It is repeated in ``credit`` or ``debet``, with 0 in the other.
    """
    return postings.selectExpr(
        "*", "explode(array(false, true)) AS is_debit"
    ).selectExpr(
        "oper_date",
        "is_debit",
        "IF(is_debit, 'debet', 'credit') AS side",
        "IF(is_debit, debet_account_rk, credit_account_rk) AS account_rk",
        "IF(is_debit, credit_account_rk, debet_account_rk) AS counterparty_rk",
        "IF(is_debit, debet_amount, credit_amount) AS amount",
        "IF(is_debit, 0D, credit_amount) AS credit",
        "IF(is_debit, debet_amount, 0D) AS debet",
    )


def net_debits(postings: DataFrame) -> DataFrame:
    """Sum debits minus credits over all legs per account and day as ``net_debit``, nulls as 0."""
    return (
        posting_legs(postings)
        .groupBy("account_rk", *named_columns(on_date="oper_date"))
        .agg(*named_columns(net_debit=exact_sum_or_zero("debet - credit")))
    )


def attach_rate(
    df: DataFrame,
    rates: History,
    date_expr: str,
    currency_col: str = "currency_rk",
    rate_col: str = "rate",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left join the exchange rate valid on ``date_expr``. Overlapping rates duplicate the row."""
    columns = (
        f"reduced_cource AS {rate_col}",
        f"{rate_factor('reduced_cource')} AS {rate_col}_factor",
    )
    return rates.attach(
        df, date_expr, *columns, how="left", key=currency_col, key_source=key_source
    )


def rouble_amount_expr(
    amount_expr: str, rate_col: str = "rate", result_type: str = TOTAL
) -> str:
    """Return SQL that converts an amount to roubles at a rate added by :func:`attach_rate`."""
    return in_roubles(amount_expr, rate_col, f"{rate_col}_factor", result_type)


def attach_dimensions(
    legs: DataFrame, dimensions: Dimensions, skewed: bool = True
) -> DataFrame:
    """Join each leg to every account, currency and rate version valid on its date.

    Legs without an account or currency version are dropped; legs without a rate are kept.
    ``skewed`` indicates that one account may have a large share of the legs. Otherwise the hot
    currencies are those with the most accounts, and can be detected without scanning the legs.
    """
    accounts = dimensions.accounts.indexed() if skewed else dimensions.accounts
    with_accounts = accounts.attach(
        legs, "oper_date", "account_number", "currency_rk", skewed=skewed
    )
    key_source = None if skewed else accounts.versions
    with_currencies = dimensions.currencies.attach(
        with_accounts, "oper_date", key_source=key_source
    )
    return attach_rate(
        with_currencies, dimensions.rates, "oper_date", key_source=key_source
    )


def legs_in_roubles(postings: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each leg included in turnover with its account, exchange rate and rouble amount."""
    return attach_dimensions(posting_legs(postings), dimensions).selectExpr(
        "oper_date",
        "side",
        "account_rk",
        "account_number",
        "currency_rk",
        "amount",
        f"{rate_or_one('rate')} AS rate",
        f"{rouble_amount_expr('amount', result_type=MONEY)} AS amount_rub",
    )
