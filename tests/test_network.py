"""Tests for network analyses against brute force, on graphs with hubs, long chains and loops."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest

from ledgermill.network import cycles, groups, queries, rank, tracing
from ledgermill.network.links import following
from ledgermill.schema import POSTINGS
from tests.support import (
    assert_same_rows,
    create_df,
    jan,
    get_physical_plan,
    read_rows,
    collect_rows,
    write_extract,
)


def payment(payer, payee, day=1, amount=1.0):
    return jan(day), payee, payer, amount, amount


def generate_edge_case_graph():
    """Generate postings with a hub, random edges, a chain, a self-loop, duplicates and extreme keys."""
    rng = Random(2)
    rows = [payment(*rng.sample([0, n], 2), rng.randint(1, 2)) for n in range(1, 200)]
    for _ in range(600):
        amount = rng.choice([1.0, 1.0, 1.0, 0.0, None])
        payer = rng.randrange(260)
        payee = rng.randrange(260)
        rows.append(payment(payer, payee, rng.randint(1, 2), amount))
    rows += [payment(n, n + 1) for n in range(1000, 1030)]
    return rows + rows[:9] + [payment(-7, -7), payment(2**63 - 1, -(2**63))]


def expected_components(rows):
    components = {account: {account} for row in rows for account in row[1:3]}
    for _, payee, payer, *_ in rows:
        if components[payee] is not components[payer]:
            smaller, larger = sorted([components[payee], components[payer]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return [
        (account, min(members), len(members)) for account, members in components.items()
    ]


def test_clusters(spark, any_size):
    assert_same_rows(
        groups.clusters(create_df(spark, POSTINGS, generate_edge_case_graph())),
        expected_components(generate_edge_case_graph()),
    )


def test_long_chain_forms_single_cluster(spark):
    chain = [payment(n, n + 1) for n in range(3000)]
    clusters_df = groups.clusters(create_df(spark, POSTINGS, chain))
    assert_same_rows(clusters_df, [(n, 0, 3001) for n in range(3001)])


def test_flow_rank(spark, any_size):
    rows = generate_edge_case_graph()
    accounts = {account for row in rows for account in row[1:3]}
    edges = [(payer, payee) for _, payee, payer, *_ in rows if payer != payee]
    out_degree = Counter(payer for payer, _ in edges)
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        dangling_mass = sum(scores[account] for account in accounts - out_degree.keys())
        received = dict.fromkeys(accounts, dangling_mass / len(accounts))
        for payer, payee in edges:
            received[payee] += scores[payer] / out_degree[payer]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * received[account]
            for account in accounts
        }
    ranked_df = rank.flow_rank(create_df(spark, POSTINGS, rows))
    assert dict(collect_rows(ranked_df)) == pytest.approx(scores, rel=1e-12)


def test_cycles(spark, any_size):
    rows = generate_edge_case_graph() + [
        payment(a, b, day=3) for a, b in permutations(range(12), 2)
    ]
    payees = defaultdict(set)
    for day, payee, payer, _, amount in rows:
        if amount and payer != payee:
            payees[day, payer].add(payee)
    expected = [
        (day, first, second, third)
        for (day, first), successors in list(payees.items())
        for second in successors
        for third in payees[day, second]
        if first in payees[day, third] and first < min(second, third)
    ]
    assert_same_rows(
        cycles.three_way_cycles(create_df(spark, POSTINGS, rows)), expected
    )


def test_tracing_follows_long_chain_only_forward_in_time(spark):
    keys = Random(4).sample(range(1, 10_000), 1001)
    days = [1 + n // 100 for n in range(1000)]
    days[900] = 2
    chain = [
        payment(payer, payee, day) for payer, payee, day in zip(keys, keys[1:], days)
    ]
    hub_payments = [payment(key, 0, day) for key, day in zip(keys, days)]
    source_df = spark.sql(
        f"SELECT {keys[0]}L AS account_rk, DATE'{jan(0)}' AS reached_on"
    )

    arrivals_df = tracing.find_earliest_arrivals(
        create_df(spark, POSTINGS, chain + hub_payments), source_df
    )
    expected = [(0, jan(1)), (keys[0], jan(0)), *zip(keys[1:901], map(jan, days))]
    assert_same_rows(arrivals_df, expected)


def test_traversal_does_not_reshuffle_edges(spark, nothing_fits_broadcast):
    edges_df = spark.range(1000).selectExpr("id % 10 AS source", "id AS target")
    with following(edges_df, state_size=1) as join_edges:
        joined_df = join_edges(spark.range(10).selectExpr("id AS source"))
        assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert joined_df.count() == 1000


def test_small_state_is_not_broadcast_between_iterations(spark):
    edges_df = spark.range(1000).selectExpr("id AS source", "(id + 1) % 1000 AS target")
    state_df = spark.range(10).selectExpr("id AS source")
    with following(edges_df, state_size=1) as join_edges:
        for _ in range(3):
            state_df = join_edges(state_df).selectExpr("target AS source").distinct()
        assert_same_rows(state_df, [(n + 3,) for n in range(10)])
        assert "Broadcast" not in get_physical_plan(state_df)


def test_join_partition_count_scales_with_state_size(spark):
    edges_df = spark.range(1000).selectExpr("id AS source", "id AS target")
    with following(edges_df, state_size=2**30) as join_edges:
        assert join_edges(edges_df.select("source")).rdd.getNumPartitions() >= 128


def test_detects_planted_communities_sharing_a_hub(spark):
    rng = Random(6)
    planted_groups = [range(start, start + 12) for start in range(100, 2100, 100)]
    rows = [
        payment(*rng.sample(group, 2)) for group in planted_groups for _ in range(150)
    ]
    rows += [payment(account, 0) for group in planted_groups for account in group] + [
        payment(-7, -7)
    ]
    communities_df = groups.communities(create_df(spark, POSTINGS, rows))
    by_account = {row.account_rk: row for row in communities_df.collect()}

    label_sets = [
        {by_account[account].community_rk for account in group}
        for group in planted_groups
    ]
    assert all(len(labels) == 1 for labels in label_sets)
    assert len(set.union(*label_sets)) == len(planted_groups)
    assert tuple(by_account[-7]) == (-7, -7, 1, 1.0)


def test_sample_communities_have_high_modularity_and_correct_stats(
    spark, larger_sample_dir
):
    rows = read_rows(larger_sample_dir, POSTINGS)
    result_rows = groups.communities(create_df(spark, POSTINGS, rows)).collect()
    labels = {row.account_rk: row.community_rk for row in result_rows}
    edge_labels = [(labels[a], labels[b]) for _, a, b, *_ in rows if a != b]
    legs = Counter(label for pair in edge_labels for label in pair)
    internal_legs = Counter(
        label for pair in edge_labels if pair[0] == pair[1] for label in pair
    )

    assert (
        sum(
            internal_legs[c] / legs.total() - (legs[c] / legs.total()) ** 2
            for c in legs
        )
        > 0.5
    )
    sizes = Counter(labels.values())
    for account, label, size, share in result_rows:
        assert label <= account and labels[label] == label and size == sizes[label]
        assert share == pytest.approx(
            internal_legs[label] / legs[label] if legs[label] else 1
        )


@pytest.mark.parametrize(
    "analysis",
    [groups.clusters, groups.communities, rank.flow_rank, cycles.three_way_cycles],
)
def test_empty_input_returns_no_rows(spark, analysis):
    assert analysis(create_df(spark, POSTINGS, [])).isEmpty()


def test_builtin_queries_on_two_disjoint_triangles(spark, tmp_path):
    triangles = [
        payment(base + n, base + (n + 1) % 3) for base in (10, 20) for n in range(3)
    ]
    extract_dir = write_extract(tmp_path, {POSTINGS: triangles})
    members = [(base + n, base, 3) for base in (10, 20) for n in range(3)]
    assert_same_rows(queries.account_clusters(spark, extract_dir), members)
    assert_same_rows(
        queries.account_communities(spark, extract_dir),
        [(*row, 1.0) for row in members],
    )
    ranks = dict(
        row[:2] for row in collect_rows(queries.account_flow_rank(spark, extract_dir))
    )
    assert ranks == pytest.approx({account: ranks[10] for account, _, _ in members})
