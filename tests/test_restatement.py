"""Tests for restating an already loaded period when only its turnover has changed."""

from ledgermill.period import JANUARY
from ledgermill.plans import marts, queries
from ledgermill.schema import (
    ACCOUNTS,
    BALANCES,
    DELIVERIES,
    POSTINGS,
    SUPPLIED_BALANCES,
)
from ledgermill.sources.extract import Extract
from tests.small_bank import PERIOD, TABLES
from tests.support import (
    FOREVER,
    LONG_AGO,
    assert_same_rows,
    create_df,
    jan,
    collect_rows,
    rows_scanned,
    write_extract,
)


def account(key, currency=10):
    return LONG_AGO, FOREVER, key, "1", "P", currency, "643"


def test_restatement_scans_old_and_new_balances_only_for_comparison(spark, tmp_path):
    account_keys = range(1000)
    tables = {
        ACCOUNTS: [account(key) for key in account_keys],
        SUPPLIED_BALANCES: [(jan(0), key, 10, 1.0) for key in account_keys],
        POSTINGS: [],
        DELIVERIES[POSTINGS]: [("2018-01-31", 1, 2, 4.0, 4.0, jan(32))],
    }
    extract_dir = write_extract(tmp_path, TABLES | tables)

    def restate_and_verify():
        expected = [
            (jan(31), 1, 1.0, 5.0, 5.0, 4.0),
            (jan(31), 2, 1.0, -3.0, -3.0, -4.0),
        ]
        assert_same_rows(queries.balance_restatement(spark, extract_dir), expected)

    assert (
        rows_scanned(spark, restate_and_verify)
        // (len(account_keys) * len(JANUARY.days))
        == 2
    )


def test_restatement_matches_roll_forward_from_stored_mart_for_edge_cases(
    spark, tmp_path
):
    # Synthetic edge-case balances: overwritten rows, expired, never-active and unknown accounts,
    # nulls and duplicates.
    edge_cases = [
        (2, 1, 5.0),
        (3, 4, 6.0),
        (2, 4, 7.0),
        (2, 5, 8.0),
        (2, 99, 9.0),
        (2, None, 1.0),
    ]
    edge_cases += [(2, 7, None), (2, 10, 2.0), *[(2, 8, 3.0), (4, 9, 4.0)] * 2]
    extra_rows = {
        ACCOUNTS: [account(key, currency=20) for key in (7, 8, 9, 10, 10)],
        SUPPLIED_BALANCES: [
            (jan(day), key, None, balance) for day, key, balance in edge_cases
        ],
    }
    tables = {table: rows + extra_rows.get(table, []) for table, rows in TABLES.items()}
    warehouse = Extract(spark, write_extract(tmp_path, tables)).warehouse(*tables)
    marts.fill_marts(warehouse, PERIOD)
    with warehouse.changes() as changes:
        late_postings = [(jan(3), 8, 7, 2.0, 2.0), (jan(4), 9, 4, 1.0, 1.0)]
        changes.replace(POSTINGS, create_df(spark, POSTINGS, late_postings))
    marts.fill_turnover(warehouse, PERIOD)
    expected = collect_rows(marts.compute_period_balances(warehouse, PERIOD))
    assert {(jan(2), 8, 3.0, 180.0), (jan(3), 8, 5.0, 300.0)} <= set(expected)

    marts.fill_balances(warehouse, PERIOD, restate=True)
    assert_same_rows(warehouse.read(BALANCES, PERIOD.days), expected)
