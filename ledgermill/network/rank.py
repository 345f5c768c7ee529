"""PageRank over the payment graph.

Each iteration distributes the teleport and dangling-node mass uniformly across all accounts. To
avoid a separate job to sum that mass each time, a score is stored as a shared baseline plus a
per-account remainder. The baseline is a virtual node, so an iteration is one join and aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.network.links import following
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.legs import posting_legs
from ledgermill.operators.sizing import estimate_size_bytes
from ledgermill.session import materialize, materialize_and_aggregate

_STEPS_PER_PASS = 5


def _find_unused_key(accounts: DataFrame) -> int:
    """Return an unused account key. There is always one adjacent to an existing key."""
    adjacent_keys = accounts.selectExpr(
        "stack(2, try_add(source, -1), try_add(source, 1)) AS source"
    )
    return adjacent_keys.dropna().join(accounts, "source", "left_anti").first()[0]


def _build_transitions(
    postings: DataFrame,
    accounts: DataFrame,
    num_accounts: int,
    baseline_key: str,
    damping: float,
) -> DataFrame:
    """Build the transition matrix as ``source, target, weight`` rows."""
    edge_counts = (
        postings.filter("debet_account_rk != credit_account_rk")
        .groupBy(*named_columns(source="debet_account_rk", target="credit_account_rk"))
        .agg(*named_columns(links="count(*)"))
    )
    edge_transitions = lookup_join(
        edge_counts,
        accounts,
        ["source"],
        key_source=postings.selectExpr("debet_account_rk AS source"),
    ).selectExpr("source", "target", f"{damping}D * links / out_links AS weight")
    teleport_transitions = accounts.selectExpr(
        "source",
        f"{baseline_key} AS target",
        f"IF(out_links = 0, 1, 1 - {damping}D) / {num_accounts} AS weight",
    )
    # Every score includes the baseline, so the baseline node inherits all accounts' outgoing edges.
    return (
        edge_transitions.unionByName(teleport_transitions)
        .selectExpr(
            f"explode(array(source, {baseline_key})) AS source", "target", "weight"
        )
        .groupBy("source", "target")
        .agg(*named_columns(weight="sum(weight)"))
    )


def flow_rank(postings: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Return each account's PageRank ``score`` after exactly ``steps`` iterations.

    Scores start uniform. Each posting between two different accounts is one edge from the debit to
    the credit account. Dangling nodes distribute their score uniformly across all accounts.
    """
    out_degree_expr = "count_if(is_debit AND account_rk != counterparty_rk)"
    by_account = posting_legs(postings).groupBy(*named_columns(source="account_rk"))
    out_degrees = by_account.agg(*named_columns(out_links=out_degree_expr))
    accounts, num_accounts = materialize_and_aggregate(out_degrees, "count(*)")
    if not num_accounts:
        return accounts.selectExpr("source AS account_rk", "0D AS score")

    baseline_key = f"{_find_unused_key(accounts)}L"
    transitions = materialize(
        _build_transitions(postings, accounts, num_accounts, baseline_key, damping)
    )
    state = accounts.selectExpr("source", f"1D / {num_accounts} AS value")
    with following(transitions, estimate_size_bytes(accounts)) as join_edges:
        for step in range(1, steps + 1):
            by_target = join_edges(state).groupBy(*named_columns(source="target"))
            state = by_target.agg(*named_columns(value="sum(value * weight)"))
            if step % _STEPS_PER_PASS == 0 or step == steps:
                state = materialize(state)

    baseline_score = (
        state.filter(f"source = {baseline_key}")
        .selectExpr("coalesce(sum(value), 0)")
        .first()[0]
    )
    return accounts.join(state, "source", "left").selectExpr(
        "source AS account_rk", f"{baseline_score!r}D + coalesce(value, 0) AS score"
    )
