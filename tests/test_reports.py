"""Tests for reports on a materialized warehouse and for the Form 101 filing."""

from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from ledgermill.definitions import build_definition_sql
from ledgermill.period import JANUARY, Period
from ledgermill.plans.marts import fill_marts, fill_turnover
from ledgermill.quality.queries import (
    balance_coverage_gaps,
    infer_feed_types,
    overwritten_balances,
)
from ledgermill.reports import queries
from ledgermill.schema import BALANCES, DETAIL_TABLES, FORM_101_FIGURES
from ledgermill.sources.extract import Extract
from tests.support import assert_matches_sql, jan


@pytest.fixture(scope="module")
def awkward_warehouse(spark, awkward_dir):
    warehouse = Extract(spark, awkward_dir).warehouse(*DETAIL_TABLES)
    fill_marts(warehouse, JANUARY)
    return warehouse.root.path


@pytest.mark.parametrize(
    ("query", "name", "days"),
    [
        (queries.account_statements, "statements", JANUARY.days),
        (queries.form_101, "trial_balance", []),
        (balance_coverage_gaps, "missing_balances", JANUARY.days),
        (queries.average_daily_balance, "average_balances", JANUARY.days),
        (queries.currency_position_daily, "currency_positions", JANUARY.days),
        (queries.negative_balance_spells, "negative_spells", JANUARY.days),
        (queries.currency_revaluation, "revaluations", [JANUARY.eve, JANUARY.last]),
        (overwritten_balances, "overwritten_balances", JANUARY.days),
    ],
)
def test_report_on_materialized_marts_matches_sql_and_reads_only_required_partitions(
    spark, awkward_dir, awkward_warehouse, query, name, days
):
    report_df = query(spark, awkward_warehouse)
    assert_matches_sql(report_df, build_definition_sql(name), awkward_dir)
    partitions = {
        Path(file).parent.name
        for file in report_df.inputFiles()
        if BALANCES.name in file
    }
    assert partitions == {f"on_date={day}" for day in days}


def test_rounded_figures_are_in_thousands_and_sum_to_total(spark, sample_dir):
    rows = queries.form_101_rounded(spark, sample_dir).collect()
    assert rows
    for row in rows:
        for figure in FORM_101_FIGURES:
            columns = [f"{figure}_rub", f"{figure}_val"]
            rounded = [
                (row[col] / 1000).quantize(Decimal(1), ROUND_HALF_UP) for col in columns
            ]
            assert [row[f"r_{col}"] for col in columns] == rounded
            assert row[f"r_{figure}_total"] == sum(rounded)


def test_rate_calendar_is_empty_when_period_ends_before_start(spark, sample_dir):
    assert queries.daily_rate_calendar(
        spark, sample_dir, Period(jan(2), jan(1))
    ).isEmpty()
