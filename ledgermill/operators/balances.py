"""Daily closing balances per account.

Each balance depends on the previous day's, but periods are not computed iteratively. One running
sum per account covers the days with movements, and the remaining days are then forward-filled
without a shuffle. Each account has at most one row per day, so skew is bounded by the number of
days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgermill.functions import named_columns
from ledgermill.functions.accounts import debit_sign, signed_amount
from ledgermill.functions.dates import date_range
from ledgermill.functions.money import to_exact_decimal, rate_or_one
from ledgermill.operators import intervals
from ledgermill.operators.history import Dimensions, History
from ledgermill.operators.intervals import END, START
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.legs import net_debits
from ledgermill.operators.merge import get_latest_balances_before
from ledgermill.period import Period
from ledgermill.schema import TOTAL
from ledgermill.session import materialize, run_concurrently

_ROUBLE_VALUE = f"balance_out * {rate_or_one('reduced_cource')}"


def _build_currency_timelines(dimensions: Dimensions) -> History:
    """Union currency versions and rate rows (``is_rate``), flagging overlaps within each type."""
    currencies = dimensions.currencies
    rates = dimensions.rates
    combined = currencies.versions.selectExpr(
        "currency_rk", "false AS is_rate", START, END
    ).union(rates.versions.selectExpr("currency_rk", "true", START, END))
    flagged = intervals.mark_overlaps(
        combined.repartition("currency_rk"), ["currency_rk", "is_rate"]
    )
    return History(flagged, "currency_rk", currencies.size + rates.size)


def _valid_currency_intervals(dimensions: Dimensions) -> History:
    """Return the contiguous validity intervals of each currency that has no overlaps."""
    timelines = _build_currency_timelines(dimensions)
    versions = timelines.versions.selectExpr(
        "*", "bool_or(overlaps_earlier) OVER (PARTITION BY currency_rk) AS is_ambiguous"
    ).filter("NOT (is_ambiguous OR is_rate)")
    return replace(timelines, versions=versions).coverage()


def _summarise_accounts(accounts: History) -> DataFrame:
    """Return one row per account. ``currency_rk`` and ``sign`` apply only if it has one version."""
    return accounts.versions.groupBy("account_rk").agg(
        *named_columns(
            versions="count(*)",
            currency_rk="min(currency_rk)",
            sign=f"min({debit_sign('char_type')})",
        )
    )


def _flag_ambiguous_accounts(dimensions: Dimensions) -> DataFrame:
    """Return :func:`_summarise_accounts` with an ambiguity ``reason``, null if unambiguous."""
    timelines = _build_currency_timelines(dimensions)
    overlaps = (
        timelines.versions.filter("overlaps_earlier")
        .groupBy("currency_rk")
        .agg(*named_columns(only_in_rates="bool_and(is_rate)"))
    )
    accounts = _summarise_accounts(dimensions.accounts)
    reason_expr = """CASE
        WHEN versions > 1 THEN 'several_versions'
        WHEN NOT only_in_rates THEN 'overlapping_currency_versions'
        WHEN only_in_rates THEN 'overlapping_rates'
    END"""
    joined = lookup_join(
        accounts, overlaps, ["currency_rk"], "left", table_size=timelines.size
    )
    return joined.selectExpr(*accounts.columns, f"{reason_expr} AS reason")


@dataclass(frozen=True)
class BalanceDimensions:
    """Dimension data required to compute balances.

    Attributes:
        accounts: One row per account, with an ambiguity ``reason`` that is null if unambiguous.
        currencies: The contiguous validity intervals of each currency that has no overlaps.
    """

    accounts: DataFrame
    currencies: History
    rates: History

    @classmethod
    def of(cls, dimensions: Dimensions) -> BalanceDimensions:
        """Build the balance dimensions lazily, so they are recomputed on each use."""
        return cls(
            _flag_ambiguous_accounts(dimensions),
            _valid_currency_intervals(dimensions),
            dimensions.rates,
        )

    def stored(self) -> BalanceDimensions:
        """Return a copy with accounts and currencies materialized for reuse across job steps."""
        writes = [
            partial(materialize, df) for df in (self.accounts, self.currencies.versions)
        ]
        accounts, currency_intervals = run_concurrently(
            self.accounts.sparkSession, writes
        )
        return BalanceDimensions(
            accounts, replace(self.currencies, versions=currency_intervals), self.rates
        )

    @property
    def single_version_accounts(self) -> DataFrame:
        """Accounts with exactly one version, and so a constant ``currency_rk`` and ``sign``."""
        return self.accounts.filter("versions = 1").drop("versions", "reason")

    @property
    def ambiguous_accounts(self) -> DataFrame:
        """Accounts excluded from the balance mart because they would get multiple balances per day.

        ``reason`` is 'several_versions', 'overlapping_currency_versions' or 'overlapping_rates'.
        """
        return self.accounts.filter("reason IS NOT NULL").select("account_rk", "reason")


def _select_seed_balances(
    supplied_balances: DataFrame, balance_dims: BalanceDimensions
) -> DataFrame:
    """Select the supplied balances eligible for the mart, with the account's currency and sign."""
    matched = supplied_balances.drop("currency_rk").join(
        balance_dims.single_version_accounts, "account_rk"
    )
    return balance_dims.currencies.attach(matched, "on_date", "true AS in_force")


def _with_rouble_value(
    df: DataFrame, rates: History, date_col: str, value_expr: str = _ROUBLE_VALUE
) -> DataFrame:
    """Select the mart columns, converting the balance to roubles at the rate as of ``date_col``."""
    return rates.attach(df, date_col, "reduced_cource", how="left").selectExpr(
        "on_date", "account_rk", "balance_out", f"{value_expr} AS balance_out_rub"
    )


def opening_balances(
    supplied_balances: DataFrame, balance_dims: BalanceDimensions
) -> DataFrame:
    """Return the supplied balances that seed the mart, valued in roubles as of the balance date.

    The currency comes from the account and must be valid on that date. The account's own validity
    dates are ignored. Unknown and ambiguous accounts are excluded.
    """
    return _with_rouble_value(
        _select_seed_balances(supplied_balances, balance_dims),
        balance_dims.rates,
        "on_date",
    )


def running_balances(
    date_intervals: DataFrame,
    movements: DataFrame,
    partition_cols: Sequence[str],
    from_eve: bool = False,
) -> DataFrame:
    """Expand date intervals into one row per ``day`` with the exact running ``balance_out``.

    Args:
        date_intervals: ``account_rk``, ``first_day``, ``last_day``, ``opening`` and ``sign``, plus
            any pass-through columns. An account's intervals must not overlap.
        movements: ``net_debit`` per ``account_rk`` and ``on_date``. Ignored outside the intervals.
        partition_cols: Window partition columns. Intervals in the same partition share one running
            sum and opening balance.
        from_eve: Also emit a row for the day before each interval starts.
    """
    daily_movements = movements.selectExpr(
        "account_rk AS moved_rk", "on_date AS moved_on", "net_debit"
    )
    join_condition = expr(
        "account_rk = moved_rk AND moved_on BETWEEN first_day AND last_day"
    )
    window_spec = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY first_day, moved_on"
    )
    # Use a sort-merge join. Broadcasting the movements would limit the explode's parallelism to
    # the few partitions that hold the intervals.
    balance_changes = (
        date_intervals.join(daily_movements.hint("merge"), join_condition, "left")
        .selectExpr("*", f"coalesce({signed_amount('net_debit', 'sign')}, 0) AS change")
        .selectExpr(
            "*",
            f"opening + CAST(sum(change) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {TOTAL})"
            " AS balance",
            f"coalesce(lag(moved_on) OVER ({window_spec}) < first_day, true) AS starts_run",
            f"least(lead(moved_on) OVER ({window_spec}) - 1, last_day) AS holds_until",
        )
        .selectExpr(
            "*",
            f"IF(starts_run, first_day - {int(from_eve)}, moved_on) AS holds_from",
            "IF(starts_run, double(balance - change), NULL) AS before",
            "double(balance) AS after",
        )
    )
    exploded = balance_changes.selectExpr(
        "*", f"explode({date_range('holds_from', 'holds_until')}) AS day"
    )
    balance_expr = "IF(day >= moved_on, after, before)"
    return exploded.selectExpr(
        *date_intervals.columns, "day", f"{balance_expr} AS balance_out"
    )


def _build_roll_intervals(
    stored_balances: DataFrame, currencies: History, period: Period
) -> DataFrame:
    """Return the stored rows that will not be overwritten, each with its roll-forward interval.

    An interval starts from a row whose currency is valid (``in_force``) and extends through the
    first day on which it is no longer valid. All other rows get an empty interval.
    """
    period_start = f"DATE'{period.first}'"
    period_end = f"DATE'{period.last}'"
    window_spec = "PARTITION BY account_rk ORDER BY on_date"
    is_superseded = (
        f"coalesce(lead(on_date) OVER ({window_spec}) < {period_start}, false)"
    )
    roll_end = f"""CASE
        WHEN in_force AND first_day <= {period_end} AND NOT {is_superseded}
        THEN least(coalesce(lapses_on, first_day), {period_end})
    END"""
    max_prior_end = f"max(rolls_until) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    interval_starts = stored_balances.selectExpr(
        "*", f"greatest(on_date + 1, {period_start}) AS first_day"
    )
    return (
        currencies.attach(
            interval_starts, "first_day", f"{END} + 1 AS lapses_on", how="left"
        )
        .selectExpr("*", f"{roll_end} AS rolls_until")
        .selectExpr(
            "*", f"coalesce(on_date <= {max_prior_end}, false) AS is_overwritten"
        )
        .filter("NOT is_overwritten")
        .selectExpr(
            "account_rk",
            "currency_rk",
            "sign",
            "first_day",
            "coalesce(rolls_until, first_day - 1) AS last_day",
            f"IF(rolls_until IS NULL, NULL, {to_exact_decimal('balance_out')}) AS opening",
            "on_date AS stored_on",
            "balance_out AS stored",
            "balance_out_rub AS stored_rub",
        )
    )


def _roll_forward(
    date_intervals: DataFrame, turnover: DataFrame, rates: History
) -> DataFrame:
    """Expand roll-forward intervals into daily mart rows.

    The row for the day before an interval represents the stored balance it starts from. That row
    keeps its rouble value, or is converted at its own date's rate if the value is missing.
    """
    net_debit = "coalesce(debet_amount, 0) - coalesce(credit_amount, 0)"
    movements = turnover.selectExpr(
        "account_rk", "on_date", f"{net_debit} AS net_debit"
    )
    balances = running_balances(
        date_intervals, movements, ["account_rk", "stored_on"], from_eve=True
    ).selectExpr(
        "account_rk",
        "currency_rk",
        "IF(day < first_day, stored_on, day) AS on_date",
        "IF(day < first_day, stored, balance_out) AS balance_out",
        "IF(day < first_day, stored_rub, NULL) AS stored_rub",
        """CASE
            WHEN day > first_day THEN day - 1
            WHEN day = first_day OR (stored IS NOT NULL AND stored_rub IS NULL) THEN stored_on
        END AS rate_day""",
    )
    return _with_rouble_value(
        balances, rates, "rate_day", f"coalesce(stored_rub, {_ROUBLE_VALUE})"
    )


def roll_balances(
    stored_balances: DataFrame,
    turnover: DataFrame,
    balance_dims: BalanceDimensions,
    period: Period,
    as_seeds: bool = False,
) -> DataFrame:
    """Roll balances forward over the period and return them upserted into ``stored_balances``.

    Day D is computed from P, the account's latest balance date before D, if its currency is valid
    on P. The balance is P's balance plus D's turnover, converted at P's rate, and replaces any
    stored row for D. Debits increase active accounts and credits increase all others. As a result:

    * an account with no earlier balance gets none, and closed accounts keep rolling forward;
    * a gap in currency validity stops the roll-forward until a later stored row;
    * turnover between an older balance and the start of the period is not applied;
    * a null balance stays null.

    If ``as_seeds`` is true, rows that :func:`opening_balances` would exclude are dropped.
    """
    join_type = "inner" if as_seeds else "left"
    joined = stored_balances.join(
        balance_dims.single_version_accounts, "account_rk", join_type
    )
    joined = balance_dims.currencies.attach(
        joined, "on_date", "true AS in_force", how=join_type
    )
    return _roll_forward(
        _build_roll_intervals(joined, balance_dims.currencies, period),
        turnover,
        balance_dims.rates,
    )


def seed_and_roll(
    supplied_balances: DataFrame,
    turnover: DataFrame,
    balance_dims: BalanceDimensions,
    period: Period,
) -> DataFrame:
    """Combine :func:`opening_balances` and :func:`roll_balances`, joining the dimensions once."""
    seeds = _select_seed_balances(supplied_balances, balance_dims).selectExpr(
        "*", "double(NULL) AS balance_out_rub"
    )
    return _roll_forward(
        _build_roll_intervals(seeds, balance_dims.currencies, period),
        turnover,
        balance_dims.rates,
    )


def versioned_balances(
    supplied_balances: DataFrame,
    postings: DataFrame,
    accounts: History,
    rates: History,
    period: Period,
) -> DataFrame:
    """Compute each account's balance for every day in the period on which it is open.

    Unlike :func:`roll_balances`, this takes the type and currency from the account version valid on
    each day, opens new accounts at 0, ignores balances supplied within the period, and converts
    each balance at the same day's rate.
    """
    openings = get_latest_balances_before(supplied_balances, period.first).selectExpr(
        "account_rk", "on_date AS supplied_on", "balance_out AS supplied"
    )
    date_intervals = (
        intervals.clip(accounts.without_overlaps().versions, period)
        .join(openings, "account_rk", "left")
        .selectExpr(
            "account_rk",
            "currency_rk",
            f"{START} AS first_day",
            f"{END} AS last_day",
            f"IF(supplied_on IS NULL, 0, {to_exact_decimal('supplied')}) AS opening",
            f"{debit_sign('char_type')} AS sign",
        )
    )
    movements = net_debits(postings.filter(period.holds("oper_date")))
    balances = running_balances(
        date_intervals, movements, ["account_rk"]
    ).withColumnRenamed("day", "on_date")
    return _with_rouble_value(balances, rates.without_overlaps(), "on_date")
