"""Data quality checks on postings: duplicates, dropped legs and missing exchange rates."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.functions.accounts import ROUBLE_CODE
from ledgermill.functions.money import exact_sum_or_zero, total
from ledgermill.operators import intervals
from ledgermill.operators.history import Dimensions, History
from ledgermill.operators.intervals import END, START
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.legs import deduplicate_with_counts, posting_legs
from ledgermill.operators.sizing import estimate_size_bytes
from ledgermill.session import materialize


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that are stored more than once."""
    return deduplicate_with_counts(postings).filter("copies > 1")


def _valid_account_intervals(accounts: History, currencies: History) -> History:
    """Return the intervals in which an account version and its currency are both in effect."""
    currency_intervals = currencies.coverage().versions.selectExpr(
        "currency_rk", f"{START} AS currency_start", f"{END} AS currency_end"
    )
    joined = lookup_join(
        accounts.versions,
        currency_intervals,
        ["currency_rk"],
        table_size=currencies.size,
    )
    intersections = joined.selectExpr(
        "account_rk",
        f"greatest({START}, currency_start) AS {START}",
        f"least({END}, currency_end) AS {END}",
    )
    materialized = materialize(intervals.drop_empty_intervals(intersections))
    return replace(
        accounts, versions=materialized, size=estimate_size_bytes(materialized)
    )


def dropped_legs(
    postings: DataFrame, accounts: History, currencies: History
) -> DataFrame:
    """Return the legs excluded from turnover, each with the first ``reason`` that applies.

    An anti join removes the valid legs, so only the few remaining are joined to find the reason.
    """
    legs = posting_legs(postings).select("oper_date", "side", "account_rk", "amount")
    accounts = accounts.indexed()
    dropped = _valid_account_intervals(accounts, currencies).attach(
        legs, "oper_date", how="left_anti"
    )
    dropped = accounts.coverage().attach(
        dropped, "oper_date", "true AS is_open", how="left", key_source=legs
    )
    known_accounts = accounts.versions.selectExpr(
        "account_rk", "true AS is_known"
    ).distinct()
    dropped = lookup_join(
        dropped,
        known_accounts,
        ["account_rk"],
        "left",
        table_size=accounts.size,
        key_source=legs,
    )
    return dropped.selectExpr(
        *legs.columns,
        """CASE
            WHEN is_known IS NULL THEN 'unknown_account'
            WHEN is_open IS NULL THEN 'account_not_in_force'
            ELSE 'currency_not_in_force'
        END AS reason""",
    )


def default_rate_exposure(postings: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate the legs whose missing exchange rate defaults to 1, per day and foreign currency.

    ``reason`` is 'no_rate' or 'null_rate', and ``amount`` sums the legs' absolute amounts.
    """
    account_days = (
        posting_legs(postings)
        .groupBy("oper_date", "account_rk")
        .agg(*named_columns(legs="count(*)", amount=exact_sum_or_zero("abs(amount)")))
    )
    currency_days = (
        dimensions.accounts.without_overlaps()
        .attach(account_days, "oper_date", "currency_rk", skewed=False)
        .groupBy("oper_date", "currency_rk")
        .agg(
            *named_columns(
                legs="sum(legs)", accounts="count(*)", amount=total("amount")
            )
        )
    )
    foreign_currency_days = (
        dimensions.currencies.without_overlaps()
        .attach(currency_days, "oper_date", "currency_code")
        .filter(f"NOT currency_code <=> '{ROUBLE_CODE}'")
    )
    return (
        dimensions.rates.attach(
            foreign_currency_days,
            "oper_date",
            "reduced_cource",
            "true AS rated",
            how="left",
        )
        .filter("reduced_cource IS NULL")
        .selectExpr(
            "oper_date",
            "currency_rk",
            "IF(rated, 'null_rate', 'no_rate') AS reason",
            "legs",
            "accounts",
            "amount",
        )
        .distinct()
    )
