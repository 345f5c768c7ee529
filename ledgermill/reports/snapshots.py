"""Point-in-time dimension snapshots for a single day or each day of a period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.functions.accounts import ledger_code
from ledgermill.functions.dates import date_range
from ledgermill.functions.money import rate_or_one
from ledgermill.operators.history import History
from ledgermill.operators.intervals import START
from ledgermill.operators.joins import lookup_join
from ledgermill.period import Period


def accounts_in_force(
    accounts: History, currencies: History, chart: History, day: date
) -> DataFrame:
    """Return accounts open on ``day``, with their ISO currency code and chart of accounts entry."""
    iso_codes = currencies.as_of(day).select("currency_rk", "code_iso_char")
    chart_entries = chart.as_of(day).select(
        "ledger_code", "ledger_account", "ledger_account_name"
    )
    open_accounts = accounts.as_of(day).selectExpr(
        "account_rk",
        START,
        "account_number",
        "char_type",
        "currency_rk",
        f"{ledger_code('account_number')} AS ledger_code",
    )
    open_accounts = lookup_join(
        open_accounts, iso_codes, ["currency_rk"], "left", table_size=currencies.size
    )
    return lookup_join(
        open_accounts, chart_entries, ["ledger_code"], "left", table_size=chart.size
    ).drop("ledger_code")


def rate_calendar(currencies: History, rates: History, period: Period) -> DataFrame:
    """Return the rate and the counts of effective versions and rate rows per currency and day.

    The rate comes from the row with the latest start date. If it is missing or null, it defaults
    to 1 and ``defaulted`` is true.
    """
    dates_expr = date_range(f"DATE'{period.first}'", f"DATE'{period.last}'")
    calendar = (
        currencies.versions.select("currency_rk")
        .distinct()
        .selectExpr(f"explode({dates_expr}) AS on_date", "currency_rk")
    )
    version_counts = (
        currencies.attach(calendar, "on_date", f"{START} AS version_start", how="left")
        .groupBy("on_date", "currency_rk")
        .agg(*named_columns(currency_versions="count(version_start)"))
    )
    return (
        rates.attach(
            version_counts,
            "on_date",
            f"{START} AS rate_start",
            "reduced_cource",
            how="left",
        )
        .groupBy(version_counts.columns)
        .agg(
            *named_columns(
                rate_rows="count(rate_start)",
                quoted="max_by(reduced_cource, rate_start)",
            )
        )
        .selectExpr(
            "*", f"{rate_or_one('quoted')} AS rate", "quoted IS NULL AS defaulted"
        )
        .drop("quoted")
    )
