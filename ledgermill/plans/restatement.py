"""Impact analysis for posting and rate corrections, before or after they are applied."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgermill.functions.money import to_exact_decimal
from ledgermill.operators.history import Dimensions, History
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.merge import count_occurrences
from ledgermill.operators.turnover import aggregate_legs, convert_turnover
from ledgermill.period import Period
from ledgermill.schema import BALANCES, POSTINGS, RATES, TURNOVER, Table
from ledgermill.session import materialize


def _diff_row_counts(stored: DataFrame, new: DataFrame, table: Table) -> DataFrame:
    return count_occurrences(stored, new, table.columns).filter(
        "stored_copies != new_copies"
    )


def changed_postings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return the postings added or removed between ``stored`` and ``new``, with both row counts."""
    return _diff_row_counts(stored, new, POSTINGS)


def changed_balances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the account-days whose balance differs between two snapshots, to eight decimals."""
    before = old.selectExpr(*BALANCES.key, "balance_out AS old_balance")
    after = new.selectExpr(
        *BALANCES.key,
        "balance_out AS new_balance",
        "balance_out_rub AS new_balance_rub",
    )
    return (
        before.join(after, list(BALANCES.key))
        .filter("NOT old_balance <=> new_balance")
        .selectExpr(
            "*",
            f"double({to_exact_decimal('new_balance')} - {to_exact_decimal('old_balance')}) AS difference",
        )
        .filter("NOT difference <=> 0")
    )


def rate_change_impact(
    postings: DataFrame, dimensions: Dimensions, new_rates: History, period: Period
) -> DataFrame:
    """Return the account-days whose rouble turnover differs under ``new_rates``.

    The legs are aggregated once. Totals are then converted at both the old and new rates, but only
    for accounts that have ever been denominated in a currency whose rate changed.
    """
    old_rates = dimensions.rates
    accounts = dimensions.accounts
    changed_rates = _diff_row_counts(old_rates.versions, new_rates.versions, RATES)
    exposed_accounts = lookup_join(
        accounts.versions,
        changed_rates.select("currency_rk").distinct(),
        ["currency_rk"],
        "left_semi",
        table_size=old_rates.size + new_rates.size,
    )
    versions = accounts.versions.join(exposed_accounts, "account_rk", "left_semi")
    affected_history = replace(accounts, versions=versions)
    leg_totals = materialize(aggregate_legs(postings, [old_rates, new_rates], period))

    def convert_to_roubles(prefix: str, rates: History) -> DataFrame:
        conversion_dimensions = Dimensions(
            affected_history, dimensions.currencies, rates
        )
        return convert_turnover(leg_totals, conversion_dimensions).selectExpr(
            *TURNOVER.key,
            f"credit_amount_rub AS {prefix}_credit_rub",
            f"debet_amount_rub AS {prefix}_debet_rub",
        )

    old = convert_to_roubles("old", old_rates)
    new = convert_to_roubles("new", new_rates)
    return (
        old.join(new, list(TURNOVER.key))
        .filter(
            "NOT (old_credit_rub <=> new_credit_rub AND old_debet_rub <=> new_debet_rub)"
        )
        .select(
            *TURNOVER.key,
            "old_credit_rub",
            "new_credit_rub",
            "old_debet_rub",
            "new_debet_rub",
        )
    )
