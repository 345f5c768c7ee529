"""Form 101: the trial balance by ledger account, in roubles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.functions.accounts import ROUBLE_CODE, ledger_code
from ledgermill.functions.money import total
from ledgermill.operators.history import History
from ledgermill.operators.joins import lookup_join
from ledgermill.period import Period
from ledgermill.plans.run_log import LogEntry, logged_step
from ledgermill.reports.balances import period_figures
from ledgermill.schema import FORM_101, FORM_101_FIGURES
from ledgermill.sources.warehouse import Warehouse

# The form is filed in whole thousands of roubles.
FILING_UNIT = 1000


def trial_balance(
    balances: DataFrame,
    turnover: DataFrame,
    accounts: History,
    currencies: History,
    chart: History,
    period: Period,
) -> DataFrame:
    """Return opening balance, turnover and closing balance per ledger account and account type.

    Each measure is reported for rouble accounts (``_rub``), all other accounts (``_val``) and both
    (``_total``). The matching ``r_`` column is in whole thousands, rounded half away from zero. A
    rounded total is the sum of its rounded parts, so that every filed line reconciles.
    """
    rouble_currencies = (
        currencies.versions.filter(f"currency_code = '{ROUBLE_CODE}'")
        .selectExpr("currency_rk", "true AS in_roubles")
        .distinct()
    )
    account_measures = period_figures(balances, turnover, period).join(
        accounts.versions, "account_rk"
    )
    account_measures = lookup_join(
        account_measures,
        rouble_currencies,
        ["currency_rk"],
        "left",
        table_size=currencies.size,
    )

    sum_exprs, derived_exprs = {}, {}
    for measure in FORM_101_FIGURES:
        rub_col = f"{measure}_rub"
        val_col = f"{measure}_val"
        sum_exprs[rub_col] = total(f"IF(in_roubles, {measure}, NULL)")
        sum_exprs[val_col] = total(f"IF(in_roubles, NULL, {measure})")
        derived_exprs[f"{measure}_total"] = f"{rub_col} + {val_col}"
        derived_exprs[f"r_{rub_col}"] = f"round({rub_col} / {FILING_UNIT})"
        derived_exprs[f"r_{val_col}"] = f"round({val_col} / {FILING_UNIT})"
        derived_exprs[f"r_{measure}_total"] = (
            f"{derived_exprs[f'r_{rub_col}']} + {derived_exprs[f'r_{val_col}']}"
        )

    group_keys = named_columns(
        ledger_code=ledger_code("account_number"), charasteristic="char_type"
    )
    ledger_totals = account_measures.groupBy(*group_keys).agg(
        *named_columns(**sum_exprs)
    )
    chapters = chart.as_of(period.last).select("ledger_code", "chapter")
    header_columns = named_columns(
        from_date=f"DATE'{period.first}'",
        to_date=f"DATE'{period.last}'",
        ledger_account="ledger_code",
    )
    return (
        lookup_join(
            ledger_totals, chapters, ["ledger_code"], "left", table_size=chart.size
        )
        .select("*", *header_columns, *named_columns(**derived_exprs))
        .select(FORM_101.columns)
    )


def _period_predicate(period: Period) -> str:
    return f"(from_date = DATE'{period.first}' AND to_date = DATE'{period.last}')"


def save_form(warehouse: Warehouse, form: DataFrame, period: Period) -> DataFrame:
    """Save the form, overwriting any existing rows for the same period, and read it back."""

    def replace_period(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return existing_df.filter(f"NOT {_period_predicate(period)}").unionByName(
            new_df
        )

    with logged_step(warehouse, FORM_101.layer, FORM_101.name) as log_entries:
        with warehouse.changes() as changes:
            changes.merge(FORM_101, form, replace_period, [period.first])
        log_entries.append(LogEntry(FORM_101.layer, FORM_101.name, message=str(period)))
    return warehouse.read(FORM_101).filter(_period_predicate(period))
