"""Tests that estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ledgermill.definitions import build_definition_sql
from ledgermill.estimates import queries, sampling, sketches
from ledgermill.period import Period
from ledgermill.schema import POSTINGS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    jan,
    read_rows,
    collect_rows,
)


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_accounts(spark, folder):
    posting_counts = Counter()
    accounts_by_day = defaultdict(set)
    for day, *accounts, _, _ in read_rows(folder, POSTINGS):
        posting_counts[day] += 1
        accounts_by_day[day].update(accounts)
    estimated = collect_rows(queries.approx_active_accounts(spark, folder))
    assert sorted(row[:2] for row in estimated) == sorted(posting_counts.items())
    for day, _, *estimates in estimated:
        for window_days, estimate in zip((1, 7, 30), estimates):
            exact = len(
                set().union(
                    *(
                        accounts_by_day[d]
                        for d in Period.ending_on(day, window_days).days
                    )
                )
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_active_accounts_above_sketch_capacity(spark):
    postings_df = spark.range(500_000).selectExpr(
        "DATE'2018-01-01' AS oper_date",
        "id AS credit_account_rk",
        "id + 250000 AS debet_account_rk",
    )
    estimate = sketches.active_accounts(postings_df).first().accounts_7d
    assert estimate == pytest.approx(750_000, rel=0.02)


def test_amount_quantiles(spark, folder):
    amounts_by_currency = dict(
        connect_duckdb(folder)
        .sql(build_definition_sql("two_sided_postings"))
        .filter("debet_amount IS NOT NULL AND debet_currency_rk IS NOT NULL")
        .aggregate("debet_currency_rk, list_sort(list(debet_amount))")
        .fetchall()
    )
    estimated = collect_rows(queries.approx_amount_quantiles(spark, folder))
    assert sorted(row[0] for row in estimated) == sorted(amounts_by_currency)
    for currency, count, min_amount, *quantiles, max_amount in estimated:
        amounts = amounts_by_currency[currency]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in amounts
            assert bisect_left(amounts, value) <= (probability + 0.001) * count + 1
            assert bisect_right(amounts, value) >= (probability - 0.001) * count - 1


def assert_heavy_hitters(result_df, leg_counts):
    rows = result_df.collect()
    total = leg_counts.total()
    heavy_hitters = {
        account for account in leg_counts if leg_counts[account] >= 0.002 * total
    }
    assert heavy_hitters <= {row.account_rk for row in rows}
    for account, estimate, total_legs in rows:
        assert total_legs == total and leg_counts[account] >= 0.001 * total
        assert abs(estimate - leg_counts[account]) <= 0.001 * total


def test_busiest_accounts(spark, folder):
    leg_counts = Counter(
        account for row in read_rows(folder, POSTINGS) for account in row[1:3]
    )
    assert_heavy_hitters(queries.approx_busiest_accounts(spark, folder), leg_counts)


def test_busiest_accounts_above_sketch_capacity(spark):
    rows = [(jan(1), -n, int(n**0.45)) for n in range(1, 200_000)]
    leg_counts = Counter(account for row in rows for account in row[1:3])
    assert_heavy_hitters(
        sketches.busiest_accounts(create_df(spark, POSTINGS, rows)), leg_counts
    )


def test_audit_sample(spark, folder):
    postings = set(read_rows(folder, POSTINGS))
    daily_counts = Counter(posting[0] for posting in postings)
    sample = collect_rows(queries.audit_sample(spark, folder))
    assert len(set(sample)) == len(sample) and {row[:5] for row in sample} <= postings
    assert Counter(row[0] for row in sample) == {
        day: min(n, 25) for day, n in daily_counts.items()
    }
    assert all(
        row[5:] == (daily_counts[row[0]], max(daily_counts[row[0]] / 25, 1))
        for row in sample
    )


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark):
    rows = [
        (jan(day), n, n + 1, float(n), None) for day in range(40) for n in range(100)
    ]
    first_half = [row for row in rows if row[1] < 50]
    sample = collect_rows(
        sampling.sample_daily_postings(create_df(spark, POSTINGS, rows), 25, seed=1)
    )

    reordered_df = create_df(spark, POSTINGS, first_half * 3 + rows[::-1]).repartition(
        3
    )
    assert_same_rows(sampling.sample_daily_postings(reordered_df, 25, seed=1), sample)
    assert set(
        collect_rows(sampling.sample_daily_postings(reordered_df, 25, seed=2))
    ) != set(sample)
    assert sum(row[1] < 50 for row in sample) == pytest.approx(500, abs=55)


@pytest.mark.parametrize(
    "estimate", [sketches.active_accounts, sketches.busiest_accounts]
)
def test_empty_input_returns_no_rows(spark, estimate):
    assert estimate(create_df(spark, POSTINGS, [])).isEmpty()
