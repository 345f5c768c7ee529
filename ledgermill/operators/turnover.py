"""Daily debit and credit turnover per account.

Rouble amounts are rounded per leg. However, whole kopecks multiplied by a rate with up to six
decimal places need no rounding, so converting their sum equals summing their conversions. These
exact legs are pre-aggregated as integers in one scan, giving the joins one row per account and day
regardless of volume. Only legs that may need rounding keep their own amount until the rate join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.functions.money import (
    to_exact_decimal,
    fits_scale,
    rate_or_one,
    to_scaled_integer,
)
from ledgermill.operators import intervals
from ledgermill.operators.history import Dimensions, History
from ledgermill.operators.intervals import END, START
from ledgermill.operators.legs import (
    rouble_amount_expr,
    attach_dimensions,
    posting_legs,
)
from ledgermill.period import Period
from ledgermill.schema import MONEY, TOTAL

_SIDES = ("credit", "debet")
_AMOUNT_PLACES, _RATE_PLACES = 2, 6


def _high_precision_rate_periods(
    rate_histories: Sequence[History], period: Period
) -> list[Period]:
    """Return the date ranges in which any rate has more than six decimal places.

    At most one row per start date is collected to the driver.
    """
    versions = intervals.clip(
        reduce(DataFrame.union, (h.versions for h in rate_histories)), period
    )
    high_precision_df = versions.filter(
        f"NOT {fits_scale('reduced_cource', _RATE_PLACES)}"
    )
    merged: list[Period] = []
    for start, end in sorted(
        high_precision_df.groupBy(START)
        .agg(*named_columns(last=f"max({END})"))
        .collect()
    ):
        if merged and (start - merged[-1].last).days <= 1:
            merged[-1] = Period(merged[-1].first, max(merged[-1].last, end))
        else:
            merged.append(Period(start, end))
    return merged


def aggregate_legs(
    postings: DataFrame, rate_histories: Sequence[History], period: Period
) -> DataFrame:
    """Pre-aggregate the period's legs without affecting rounding under any of ``rate_histories``.

    Per account and day, one row holds the kopeck totals of the exact legs in ``credit`` and
    ``debet``. Each distinct amount that may need rounding gets a separate row, with the amount in
    ``one_credit`` and ``one_debet``.
    """
    rounding_conditions = [
        span.holds("oper_date")
        for span in _high_precision_rate_periods(rate_histories, period)
    ]
    rounding_conditions.append(f"NOT {fits_scale('amount', _AMOUNT_PLACES)}")
    per_leg_amounts = {f"one_{side}": f"IF(rounds, {side}, NULL)" for side in _SIDES}
    kopeck_sums = {
        side: f"sum(IF(rounds, NULL, {to_scaled_integer(side, _AMOUNT_PLACES)}))"
        for side in _SIDES
    }
    return (
        posting_legs(postings.filter(period.holds("oper_date")))
        .selectExpr(
            "*",
            f"amount IS NOT NULL AND ({' OR '.join(rounding_conditions)}) AS rounds",
        )
        .groupBy("oper_date", "account_rk", *named_columns(**per_leg_amounts))
        .agg(*named_columns(legs="count(*)", **kopeck_sums))
    )


def convert_turnover(aggregated_legs: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Convert the output of :func:`aggregate_legs` into turnover mart rows."""
    # Overlapping versions duplicate the row of exact totals; each copy counts at its own rate.
    is_exact = "one_credit IS NULL"
    agg_exprs = {
        "times": f"count_if({is_exact})",
        "rates": f"sum(IF({is_exact}, {to_scaled_integer(rate_or_one('rate'), _RATE_PLACES)}, 0))",
    }
    measures = {}
    for side in _SIDES:
        leg_col = f"one_{side}"
        rouble_total = (
            f"CAST({side} AS decimal(17)) * CAST(rates * 0.00000001 AS decimal(18,8))"
        )
        for measure, exact_total, leg_amount in (
            (
                f"{side}_amount",
                f"{side} * times * 0.01",
                f"CAST({to_exact_decimal(leg_col)} AS {MONEY})",
            ),
            (
                f"{side}_amount_rub",
                rouble_total,
                rouble_amount_expr(leg_col, result_type=MONEY),
            ),
        ):
            agg_exprs[side] = f"max({side})"
            agg_exprs[measure] = (
                f"CAST(sum({leg_amount} * CAST(legs AS decimal(14))) AS {TOTAL})"
            )
            combined_total = (
                f"coalesce({measure} + {exact_total}, {exact_total}, {measure})"
            )
            measures[measure] = f"CAST({combined_total} AS {MONEY})"
    return (
        attach_dimensions(aggregated_legs, dimensions, skewed=False)
        .groupBy(*named_columns(on_date="oper_date"), "account_rk")
        .agg(*named_columns(**agg_exprs))
        .select("on_date", "account_rk", *named_columns(**measures))
    )


def daily_turnover(
    postings: DataFrame,
    dimensions: Dimensions,
    period: Period = Period(date.min, date.max),
) -> DataFrame:
    """Compute turnover per account and day, in the account's currency and in roubles.

    A leg counts once per combination of valid account, currency and rate versions, and is excluded
    if it has no account or currency version. Only accounts and days with an included leg get a row.
    A missing rate defaults to 1. Sums ignore nulls and are null only if all their inputs are.
    If ``period`` is omitted, all dates are computed.
    """
    return convert_turnover(
        aggregate_legs(postings, [dimensions.rates], period), dimensions
    )
