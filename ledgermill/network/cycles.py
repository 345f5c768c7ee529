"""Detection of same-day payment cycles between three accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.network.links import daily_payments
from ledgermill.operators.joins import lookup_join
from ledgermill.session import materialize

# Accounts with a daily degree at or below this threshold do not need to be ranked by degree.
_LOW_DEGREE_THRESHOLD = 16


def _with_direction(payments: DataFrame) -> DataFrame:
    """Add ``is_uphill``: whether the target ranks above the source by daily degree, then by key."""
    high_degree_nodes = materialize(
        payments.selectExpr("oper_date", "explode(array(source, target)) AS account_rk")
        .groupBy("oper_date", "account_rk")
        .agg(*named_columns(partners="count(*)"))
        .filter(f"partners > {_LOW_DEGREE_THRESHOLD}")
    )
    joined, rank_exprs = payments, []
    for endpoint in ("source", "target"):
        degrees = high_degree_nodes.selectExpr(
            "oper_date", f"account_rk AS {endpoint}", f"partners AS {endpoint}_partners"
        )
        joined = lookup_join(
            joined, degrees, ["oper_date", endpoint], "left", key_source=payments
        )
        rank_exprs.append(f"array(coalesce({endpoint}_partners, 0), {endpoint})")
    return joined.selectExpr(
        *payments.columns, f"{' < '.join(rank_exprs)} AS is_uphill"
    )


def three_way_cycles(postings: DataFrame) -> DataFrame:
    """Find all three-account payment cycles per day, with the smallest key as ``first_rk``.

    Uses degree-ordered triangle enumeration. Each cycle is found from its lowest-ranked account by
    pairing an outgoing and an incoming edge, both with higher-ranked neighbours, then joining on
    the closing edge. Hubs have few higher-ranked neighbours, so this avoids the cross product of
    their payers and payees without missing any cycles.
    """
    payments = materialize(daily_payments(postings))
    oriented = _with_direction(payments)
    out_edges = oriented.filter("is_uphill").selectExpr(
        "oper_date", "source AS a", "target AS b"
    )
    in_edges = oriented.filter("NOT is_uphill").selectExpr(
        "oper_date", "source AS c", "target AS a"
    )
    closing_edges = payments.selectExpr("oper_date", "source AS b", "target AS c")
    candidates = materialize(
        out_edges.join(in_edges, ["oper_date", "a"]).filter("b != c")
    )
    return (
        lookup_join(candidates, closing_edges, ["oper_date", "b", "c"], "left_semi")
        .selectExpr(
            "oper_date",
            "least(array(a, b, c), array(b, c, a), array(c, a, b)) AS cycle",
        )
        .select(
            "oper_date",
            *named_columns(
                first_rk="cycle[0]", second_rk="cycle[1]", third_rk="cycle[2]"
            ),
        )
    )
