"""Tests for joins, interval operators and merges against brute-force results."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import count_if, spark_partition_id

from ledgermill.operators import intervals
from ledgermill.operators.history import History
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.merge import get_latest_balances_before, upsert
from ledgermill.operators.ranking import top_n_per_group
from ledgermill.operators.sizing import BROADCAST_SETTING
from ledgermill.schema import RATES, SUPPLIED_BALANCES
from tests.support import (
    assert_same_rows,
    create_df,
    jan,
    get_physical_plan,
    collect_rows,
)

KEY = ["currency_rk"]
DAYS = [jan(day) for day in range(-5, 420)]


@pytest.fixture(scope="module")
def versions():
    """Rate rows with nested, adjacent, overlapping and empty intervals. Each has a unique rate."""
    rng = Random(3)
    rows = []
    for key in range(40):
        for start in rng.sample(range(60), rng.randint(1, 12)):
            length = rng.choice([0, 1, -2, rng.randint(0, 15), rng.randint(0, 350)])
            end = rng.choice([jan(start + length)] * 9 + [None])
            rows.append((jan(start), end, key, float(len(rows))))
    return rows


def expand_versions_by_day(versions):
    """Return ``(key, day, version)`` for each day in ``DAYS`` on which a version is valid."""
    return [
        (v[2], day, v) for v in versions if v[1] for day in DAYS if v[0] <= day <= v[1]
    ]


def explode_days(df):
    return df.selectExpr(
        "*", f"explode(sequence({intervals.START}, {intervals.END})) AS day"
    )


def test_resolve_overlaps_keeps_latest_starting_version_per_day(spark, versions):
    latest_rates = {
        (key, day): version[3]
        for key, day, version in sorted(expand_versions_by_day(versions))
    }
    resolved_df = intervals.resolve_overlaps(
        create_df(spark, RATES, versions), "currency_rk"
    )
    expected = [(*key_and_day, rate) for key_and_day, rate in latest_rates.items()]
    assert_same_rows(
        explode_days(resolved_df).select("currency_rk", "day", "reduced_cource"),
        expected,
    )
    assert resolved_df.count() < 2 * len(versions)


def test_spans_and_gaps_alternate(spark, versions):
    rates_df = create_df(spark, RATES, versions)
    spans_df = intervals.spans(rates_df, KEY)
    covered_days = {(key, day) for key, day, _ in expand_versions_by_day(versions)}
    assert_same_rows(explode_days(spans_df).select("currency_rk", "day"), covered_days)

    spans = sorted(collect_rows(spans_df))
    one_day = jan(1) - jan(0)
    gaps = [
        (a[0], a[2] + one_day, b[1] - one_day)
        for a, b in pairwise(spans)
        if a[0] == b[0]
    ]
    assert all(start <= end for _, start, end in gaps)
    assert_same_rows(intervals.find_gaps(rates_df, KEY), gaps)


def test_overlapping_pairs(spark, versions):
    valid_versions = sorted(v for v in versions if v[1] and v[0] <= v[1])
    expected = [
        (a[2], a[0], b[0], min(a[1], b[1]))
        for a, b in combinations(valid_versions, 2)
        if a[2] == b[2] and b[0] <= a[1]
    ]
    assert_same_rows(
        intervals.find_overlapping_pairs(create_df(spark, RATES, versions), KEY),
        expected,
    )


def test_attach_joins_all_versions_valid_on_date(spark, versions, any_size):
    probe_df = create_df(
        spark, SUPPLIED_BALANCES, [(day, 0, key) for key in range(41) for day in DAYS]
    )
    rates = History.of_rates(create_df(spark, RATES, versions))
    joined_df = rates.attach(probe_df, "on_date", "reduced_cource")
    expected = [
        (key, day, version[3]) for key, day, version in expand_versions_by_day(versions)
    ]
    assert_same_rows(
        joined_df.select("currency_rk", "on_date", "reduced_cource"), expected
    )


def test_indexed_history_joins_same_versions(spark, versions, any_size):
    hot_key_versions = [
        (jan(day), jan(day + day % 7), 99, float(-day)) for day in range(300)
    ]
    rows = [*versions, *hot_key_versions, (jan(-1), jan(400), 99, 0.5)]
    history = History.of_currencies(create_df(spark, RATES, rows)).indexed()
    assert history.slotted == "{key} IN (99L)"

    probe_df = create_df(
        spark, SUPPLIED_BALANCES, [(day, 0, key) for key in range(100) for day in DAYS]
    )
    joined_df = history.attach(probe_df, "on_date", "reduced_cource")
    expected = [
        (key, day, version[3]) for key, day, version in expand_versions_by_day(rows)
    ]
    assert_same_rows(
        joined_df.select("currency_rk", "on_date", "reduced_cource"), expected
    )


def test_broadcasts_daily_rates_but_not_long_interval_rates(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_SETTING, "100000")
    probe_df = create_df(spark, SUPPLIED_BALANCES, [(jan(1), 0, 1)])
    for last_day, is_broadcast in ((None, True), (DAYS[-1], False)):
        rates_df = create_df(spark, RATES, [(day, last_day or day, 1) for day in DAYS])
        joined_df = History.of_rates(rates_df).attach(probe_df, "on_date")
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame in which a third of the rows are identical and some have a null key."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 5000, 1)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(
    spark, nothing_fits_broadcast, skewed, how
):
    lookup_df = spark.range(6000).selectExpr("id % 4000 AS key", "id AS value")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert Counter(collect_rows(joined_df)) == Counter(
        collect_rows(skewed.join(lookup_df, "key", how))
    )


def test_salting_spreads_duplicates_across_partitions(
    spark, nothing_fits_broadcast, configure, skewed
):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(skewed, spark.range(5000).selectExpr("id AS key"), ["key"])
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count_if(joined_df.key == 0))
        .collect()
    )
    hot_key_counts = [count for _, count in partition_counts]
    assert sum(hot_key_counts) == skewed.filter("key = 0").count()
    assert max(hot_key_counts) < 10_000


def test_broadcasts_only_tables_within_threshold(spark, configure, skewed):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_SETTING, "10000")
    small_df, large_df = (
        spark.range(n).selectExpr("id AS key") for n in (100, 100_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, small_df, ["key"])
    )
    assert "Broadcast" not in get_physical_plan(lookup_join(skewed, large_df, ["key"]))


def test_upsert_overwrites_with_nulls_and_preserves_omitted_columns(spark):
    target_df = create_df(
        spark, SUPPLIED_BALANCES, [(jan(1), 1, 10, 1.0), (jan(1), 2, 10, 2.0)]
    )
    updates_df = create_df(
        spark, SUPPLIED_BALANCES, [(jan(1), 1, 99, None), (jan(2), 1, 99, 3.0)]
    )
    upserted_df = upsert(
        target_df, updates_df.drop("currency_rk"), SUPPLIED_BALANCES.key
    )
    rerun_df = upsert(
        upserted_df, updates_df.drop("currency_rk"), SUPPLIED_BALANCES.key
    )
    expected = [(jan(1), 1, 10, None), (jan(1), 2, 10, 2.0), (jan(2), 1, None, 3.0)]
    assert_same_rows(upserted_df, expected)
    assert_same_rows(rerun_df, expected)


def test_returns_latest_balance_even_if_values_are_null(spark):
    rows = [
        (jan(1), 1, 10, 1.0),
        (jan(2), 1),
        (jan(3), 1, 10, 3.0),
        (jan(3), 2, 10, 4.0),
    ]
    latest_df = get_latest_balances_before(
        create_df(spark, SUPPLIED_BALANCES, rows), jan(3)
    )
    assert_same_rows(latest_df, [(1, jan(2), None, None)])


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(spark, count):
    df = spark.range(4000).selectExpr("id % 2 AS parity", "id")
    expected = [(n % 2, n, n // 2 + 1) for n in range(2 * count)]
    assert_same_rows(top_n_per_group(df, "parity", "id", count), expected)
