"""Daily debit turnover forecasts for each ledger account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.functions.accounts import ledger_code
from ledgermill.functions.dates import date_range
from ledgermill.functions.money import total
from ledgermill.operators.history import Dimensions
from ledgermill.operators.legs import (
    rouble_amount_expr,
    attach_dimensions,
    posting_legs,
)
from ledgermill.period import Period
from ledgermill.session import materialize


def _daily_ledger_debits(
    postings: DataFrame, dimensions: Dimensions, period: Period
) -> DataFrame:
    """Count debit ``legs`` and sum their rouble ``amount`` per ledger account and posting date."""
    debits = posting_legs(postings.filter(period.holds("oper_date"))).filter("is_debit")
    return (
        attach_dimensions(debits, dimensions)
        .groupBy(
            *named_columns(
                ledger_account=ledger_code("account_number"), on_date="oper_date"
            )
        )
        .agg(
            *named_columns(legs="count(*)", amount=total(rouble_amount_expr("amount")))
        )
    )


def _explode_days(ledger_accounts: DataFrame, period: Period) -> DataFrame:
    days = date_range(f"DATE'{period.first}'", f"DATE'{period.last}'")
    return ledger_accounts.selectExpr("*", f"explode({days}) AS on_date").selectExpr(
        "*", "weekday(on_date) AS weekday"
    )


def forecast_turnover(
    postings: DataFrame,
    dimensions: Dimensions,
    cutoff: date,
    history_days: int = 28,
    horizon_days: int = 7,
) -> DataFrame:
    """Return ``forecast_rub`` and ``actual_rub`` per ledger account and day after the cutoff.

    The forecast is the ledger account's baseline level times a weekday seasonality weight. Weights
    come from bank-wide leg counts, so outlier amounts do not affect them. The level is the weighted
    median of the deseasonalised daily amounts (amount / weight), which minimises absolute error.
    """
    lookback = Period.ending_on(cutoff, history_days)
    horizon = Period.after(cutoff, horizon_days)
    actuals = materialize(
        _daily_ledger_debits(postings, dimensions, Period(lookback.first, horizon.last))
    )
    history = actuals.filter(lookback.holds("on_date"))
    weights = history.groupBy(*named_columns(weekday="weekday(on_date)")).agg(
        *named_columns(weight="sum(legs)")
    )

    ledger_window = "PARTITION BY ledger_account"
    levels = (
        _explode_days(history.select("ledger_account").distinct(), lookback)
        .join(history, ["ledger_account", "on_date"], "left")
        .join(weights, "weekday")
        .selectExpr(
            "ledger_account", "weight", "double(coalesce(amount, 0)) / weight AS level"
        )
        .selectExpr(
            "*",
            f"sum(weight) OVER ({ledger_window} ORDER BY level) AS weight_up_to",
            f"sum(weight) OVER ({ledger_window}) AS whole_weight",
        )
        .filter("2 * weight_up_to >= whole_weight")
        .groupBy("ledger_account")
        .agg(*named_columns(level="min(level)"))
    )
    return (
        _explode_days(levels, horizon)
        .join(weights, "weekday", "left")
        .join(actuals, ["ledger_account", "on_date"], "left")
        .selectExpr(
            "ledger_account",
            "on_date",
            "coalesce(amount, 0) AS actual_rub",
            "level * coalesce(weight, 0) AS forecast_rub",
        )
    )
