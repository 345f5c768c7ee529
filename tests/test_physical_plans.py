"""Tests that the core jobs produce physical plans that scale to large tables."""

import re

import pytest

from ledgermill.operators.turnover import aggregate_legs
from ledgermill.period import JANUARY, Period
from ledgermill.plans import queries
from ledgermill.reports.activity import top_accounts
from ledgermill.schema import DELIVERIES, POSTINGS, RATES, SUPPLIED_BALANCES
from ledgermill.sources.ledger import Ledger
from tests import small_bank
from tests.support import (
    assert_same_rows,
    jan,
    get_physical_plan,
    rows_scanned,
    write_extract,
)

LARGE_ROW_COUNT = 20_000


@pytest.fixture
def ledger(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    return Ledger.open(spark, sample_dir)


def test_turnover_pushes_down_filters_and_shuffles_only_partial_sums(ledger):
    plan = get_physical_plan(ledger.turnover(JANUARY))
    assert plan.count("ft_posting_f.parquet") == 1
    assert "GreaterThanOrEqual(oper_date,2018-01-01)" in plan
    assert "account_number" not in plan
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2 and all(
        "partial_sum" in node for node in shuffle_inputs
    )


def test_legs_are_aggregated_before_first_shuffle(ledger, nothing_fits_broadcast):
    plan_above_scan = get_physical_plan(ledger.turnover(JANUARY)).partition(
        "ft_posting_f.parquet"
    )[0]
    assert "partial_sum" in plan_above_scan.rpartition("Exchange")[2]


def test_balance_plan_size_is_independent_of_period_length(ledger):
    day_plan, year_plan = (
        get_physical_plan(ledger.balances(Period(jan(1), jan(end)))) for end in (1, 365)
    )
    assert len(day_plan.splitlines()) == len(year_plan.splitlines())
    assert "SinglePartition" not in year_plan


def test_top_accounts_applies_partial_group_limit_before_shuffle(ledger):
    plan = get_physical_plan(top_accounts(ledger.turnover(JANUARY)))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query, passes",
    [
        (queries.turnover_backfill, 1),
        (queries.rate_correction_impact, 1),
        (queries.turnover_rerun, 2),
    ],
)
def test_each_turnover_load_scans_postings_once(
    spark, tmp_path, any_size, query, passes
):
    tables = {
        POSTINGS: [(jan(2), 2, 1, 1.0, 60.0)] * LARGE_ROW_COUNT
        + [(jan(2), 2, 1, 0.001, 1.0)],
        DELIVERIES[POSTINGS]: [],
        DELIVERIES[RATES]: [
            ("2018-01-02", "2018-01-02", 20, 60.1234567, "020", jan(9))
        ],
    }
    extract_dir = write_extract(tmp_path, small_bank.TABLES | tables)
    assert (
        rows_scanned(spark, lambda: query(spark, extract_dir).collect())
        // LARGE_ROW_COUNT
        == passes
    )


def test_initial_backfill_scans_supplied_balances_once(spark, tmp_path):
    balances = [(jan(0), key, 10, 1.0) for key in range(LARGE_ROW_COUNT)]
    extract_dir = write_extract(
        tmp_path, small_bank.TABLES | {SUPPLIED_BALANCES: balances}
    )
    assert (
        rows_scanned(spark, lambda: queries.balance_backfill(spark, extract_dir))
        // LARGE_ROW_COUNT
        == 1
    )


def test_legs_are_grouped_by_amount_only_when_rounding_may_apply(spark, tmp_path):
    postings = [
        (jan(day), 2, 2, amount, amount) for day in (1, 3) for amount in (1.0, 2.0, 2.0)
    ]
    tables = {
        POSTINGS: [*postings, (jan(1), 2, 2, 0.005, 4.0)],
        RATES: [(jan(3), jan(3), 20, 0.1234567, None)],
    }
    ledger = Ledger.open(spark, write_extract(tmp_path, tables))
    sums_df = aggregate_legs(ledger.postings, [ledger.rates], JANUARY).filter(
        "NOT one_credit <=> 0"
    )
    expected = [
        (1, None, 500, 7),
        (1, 0.005, None, 1),
        (3, 1.0, None, 1),
        (3, 2.0, None, 2),
    ]
    assert_same_rows(
        sums_df.selectExpr("day(oper_date)", "one_credit", "credit", "legs"), expected
    )
