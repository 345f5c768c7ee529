"""Connected components and community detection by iterative graph contraction.

In each iteration, every node selects a neighbour to merge with, and edges are relabelled to the
merged nodes. The graph shrinks by a constant factor each time, so the total cost is a small multiple
of the first iteration, and the iteration count is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.sizing import estimate_size_bytes
from ledgermill.session import materialize, materialize_and_aggregate

_ACCOUNT_COLUMNS = ("debet_account_rk", "credit_account_rk")
_BOTH_DIRECTIONS = "stack(2, low, high, high, low) AS (node, neighbour)"


def _to_undirected(
    links: DataFrame, src_col: str, dst_col: str, weight_expr: str
) -> DataFrame:
    """Aggregate edges to one ``low, high, weight`` row per node pair, keeping self-loops."""
    endpoints = named_columns(
        low=f"least({src_col}, {dst_col})", high=f"greatest({src_col}, {dst_col})"
    )
    return links.groupBy(*endpoints).agg(*named_columns(weight=f"sum({weight_expr})"))


def _join_endpoint_column(
    links: DataFrame, nodes: DataFrame, column: str, size_bytes: int
) -> DataFrame:
    """Join a node column onto both edge endpoints as ``low_<column>`` and ``high_<column>``."""
    joined = links
    for endpoint in ("low", "high"):
        lookup = nodes.selectExpr(
            f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"
        )
        joined = lookup_join(
            joined, lookup, [endpoint], table_size=size_bytes, key_source=links
        )
    return joined


def _compose_mappings(
    first: DataFrame, second: DataFrame, second_size: int
) -> DataFrame:
    """Compose two ``node, leader`` mappings."""
    next_leaders = second.selectExpr("node AS leader", "leader AS next_leader")
    composed = lookup_join(first, next_leaders, ["leader"], table_size=second_size)
    return composed.drop("leader").withColumnRenamed("next_leader", "leader")


def _merge_groups(
    edges: DataFrame, pick_leaders: Callable[[DataFrame], DataFrame], min_gain: float
) -> tuple[DataFrame, DataFrame]:
    """Contract the graph until only self-loops remain or the next gain is at most ``min_gain``.

    ``edges`` is a two-column edge list. ``pick_leaders`` maps each node of an edge table to a
    ``leader`` and the ``gain`` from merging with it. Returns the mapping from each ``node`` to its
    final ``leader``, and the edges between those leaders.
    """
    src_col, dst_col = edges.columns
    contracted = _to_undirected(edges, src_col, dst_col, f"int({src_col} != {dst_col})")
    mappings = []
    while True:
        links, num_cross_edges = materialize_and_aggregate(
            contracted, "count_if(low != high)"
        )
        if not num_cross_edges:
            break
        # Spark would infer this filter for only one side of the self-join. Applying it to both
        # keeps their plans identical, so they are computed once.
        parents = pick_leaders(links).filter("node IS NOT NULL")
        # Pointer jumping: a leader may also merge in this iteration, so map its nodes to its leader.
        leaders, gain = materialize_and_aggregate(
            _compose_mappings(parents, parents, estimate_size_bytes(links)), "sum(gain)"
        )
        if gain <= min_gain:
            break
        mappings.append(leaders.drop("gain"))
        relabelled = _join_endpoint_column(
            links, leaders, "leader", estimate_size_bytes(leaders)
        )
        contracted = _to_undirected(relabelled, "low_leader", "high_leader", "weight")

    members = (
        links.selectExpr(_BOTH_DIRECTIONS)
        .selectExpr("node", "node AS leader")
        .distinct()
    )
    members_size = estimate_size_bytes(links)
    for mapping in reversed(mappings):
        members = _compose_mappings(mapping, members, members_size)
        members_size = estimate_size_bytes(mapping)
    return materialize(members), links


def _label_groups(members: DataFrame, prefix: str) -> DataFrame:
    """Return the smallest key (``<prefix>_rk``) and size (``<prefix>_size``) per ``leader``."""
    aggregations = {f"{prefix}_rk": "min(node)", f"{prefix}_size": "count(*)"}
    return members.groupBy("leader").agg(*named_columns(**aggregations))


def _pick_leader_by_hash(links: DataFrame) -> DataFrame:
    """Pick each node's leader by smallest hash among the node and its neighbours.

    Ordering by key instead would shorten paths by only one node per iteration.
    """
    candidates = links.selectExpr(
        "explode(array(low, high)) AS node",
        "IF(xxhash64(low) < xxhash64(high), low, high) AS end",
    )
    leaders = candidates.groupBy("node").agg(
        *named_columns(leader="min_by(end, xxhash64(end))")
    )
    return leaders.selectExpr("*", "int(leader != node) AS gain")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and ``component_size`` of each ``node`` in a two-column edge list.

    A component is identified by its smallest node.
    """
    members, _ = _merge_groups(edges, _pick_leader_by_hash, min_gain=0)
    labels = _label_groups(members, "component")
    return lookup_join(
        members, labels, ["leader"], table_size=estimate_size_bytes(members)
    ).selectExpr("node", "component_rk AS component", "component_size")


def clusters(postings: DataFrame) -> DataFrame:
    """Label each account with the smallest account key and the size of its connected component."""
    components = connected_components(postings.select(*_ACCOUNT_COLUMNS))
    return components.toDF("account_rk", "cluster_rk", "cluster_size")


def _pick_leader_by_modularity(links: DataFrame, postings: int) -> DataFrame:
    """Pick the neighbour with the best positive modularity gain, if it has the larger volume.

    Gains are normalised by both nodes' volumes (weighted degrees) for ranking, so that a hub does
    not absorb all of its counterparties.
    """
    adjacency = links.selectExpr(_BOTH_DIRECTIONS, "weight")
    volumes = adjacency.groupBy("node").agg(*named_columns(volume="sum(weight)"))
    candidates = (
        _join_endpoint_column(links, volumes, "volume", estimate_size_bytes(links))
        .selectExpr("*", "double(low_volume) * high_volume AS volumes")
        .selectExpr(
            "stack(2, low, high, low_volume <= high_volume, high, low, low_volume > high_volume)"
            " AS (node, neighbour, is_larger)",
            f"IF(low = high, 0, weight - volumes / {2 * postings}) AS excess",
            "volumes",
            "xxhash64(low, high) AS tie_break",
        )
        .selectExpr("*", "IF(excess > 0, excess / sqrt(volumes), 0) AS strength")
    )
    best_expr = "max(struct(strength, tie_break, neighbour, excess > 0 AND is_larger AS taken, excess))"
    return (
        candidates.groupBy("node")
        .agg(*named_columns(best=best_expr))
        .selectExpr(
            "node",
            "IF(best.taken, best.neighbour, node) AS leader",
            f"IF(best.taken, best.excess / {postings}, 0) AS gain",
        )
    )


def communities(postings: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Detect communities of densely connected accounts by greedy modularity optimisation.

    Merging continues while an iteration increases modularity by more than ``min_gain``. Each
    community is identified by its smallest account key. ``internal_share`` is the fraction of its
    legs whose counterparty is in the same community, excluding self-postings.
    """
    num_postings = postings.filter("debet_account_rk != credit_account_rk").count()
    pick_leaders = partial(_pick_leader_by_modularity, postings=num_postings)
    members, links = _merge_groups(
        postings.select(*_ACCOUNT_COLUMNS), pick_leaders, min_gain
    )
    internal_weight = "sum(IF(node = neighbour, weight, 0))"
    shares = (
        links.selectExpr(_BOTH_DIRECTIONS, "weight")
        .groupBy(*named_columns(leader="node"))
        .agg(
            *named_columns(
                internal_share=f"coalesce(try_divide({internal_weight}, sum(weight)), 1)"
            )
        )
    )
    community_stats = _label_groups(members, "community").join(shares, "leader")
    return lookup_join(
        members, community_stats, ["leader"], table_size=estimate_size_bytes(links)
    ).selectExpr(
        "node AS account_rk", "community_rk", "community_size", "internal_share"
    )
