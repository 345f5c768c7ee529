"""Funds tracing by earliest-arrival search over the temporal payment graph."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.network.links import daily_payments, following
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.sizing import estimate_size_bytes
from ledgermill.session import materialize, materialize_and_aggregate

_HOPS_PER_PASS = 3
# Payment graphs usually have a small diameter, so needing more iterations indicates a long path.
_PASSES_WITHOUT_SHORTCUTS = 4


def _aggregate_arrivals(candidate_edges: DataFrame) -> DataFrame:
    """Return the earliest arrival per target over edges departing on or after ``reached_on``."""
    return (
        candidate_edges.filter("departs >= reached_on")
        .groupBy(*named_columns(source="target"))
        .agg(*named_columns(reached_on="min(arrives)"))
    )


def _initial_shortcuts(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Select one edge per account and day that could still improve its target's arrival date."""
    known_arrivals = reached.selectExpr("source AS target", "reached_on")
    return (
        lookup_join(
            edges,
            known_arrivals,
            ["target"],
            "left_anti",
            condition="reached_on <= arrives",
        )
        .groupBy("source", "departs", "arrives")
        .agg(*named_columns(target="min(target)"))
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Extend each shortcut with the earliest connecting shortcut. The row count cannot increase."""
    next_shortcuts = shortcuts.selectExpr(
        "source AS target", "struct(departs, arrives, target) AS onward"
    )
    return (
        lookup_join(
            shortcuts, next_shortcuts, ["target"], condition="onward.departs >= arrives"
        )
        .groupBy("source", "departs")
        .agg(*named_columns(onward="min(onward)"))
        .select("source", "departs", "onward.arrives", "onward.target")
    )


def _update_arrivals(reached: DataFrame, arrivals: list[DataFrame]) -> DataFrame:
    """Merge new arrivals, flagging accounts as ``improved`` if they are new or reached earlier."""
    known_arrivals = reached.selectExpr("source", "reached_on", "reached_on AS known")
    return (
        reduce(DataFrame.unionByName, arrivals)
        .unionByName(known_arrivals, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            *named_columns(
                reached_on="min(reached_on)",
                improved="NOT min(reached_on) <=> min(known)",
            )
        )
    )


def find_earliest_arrivals(postings: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the earliest date on which funds from any source could reach each account.

    ``sources`` and the result have the columns ``account_rk`` and ``reached_on``. A posting with a
    positive debit amount propagates funds that reached its debit account on or before its date.

    Each iteration expands only the frontier: accounts whose arrival date just improved. Long
    searches also use shortcut edges that double in length each iteration (path doubling). The
    result is exact because shortcuts represent real paths and the search ends only when no single
    hop improves an arrival date.
    """
    # Spark infers this filter for only some uses of a hop, which would prevent subplan reuse.
    payments = materialize(daily_payments(postings)).filter("target IS NOT NULL")
    edges = payments.selectExpr(
        "source", "target", "oper_date AS departs", "oper_date AS arrives"
    )
    initial_state = sources.selectExpr(
        "account_rk AS source", "reached_on", "true AS improved"
    )
    reached = materialize(initial_state)
    shortcuts = None

    with following(
        edges, estimate_size_bytes(edges) + estimate_size_bytes(reached)
    ) as join_edges:
        for iteration in count(1):
            arrivals = [_aggregate_arrivals(join_edges(reached.filter("improved")))]
            while len(arrivals) < _HOPS_PER_PASS:
                arrivals.append(_aggregate_arrivals(join_edges(arrivals[-1])))
            if iteration > _PASSES_WITHOUT_SHORTCUTS:
                shortcuts = materialize(
                    _initial_shortcuts(edges, reached)
                    if shortcuts is None
                    else _double_shortcuts(shortcuts)
                )
                arrivals.append(_aggregate_arrivals(shortcuts.join(reached, "source")))
            reached, num_improved = materialize_and_aggregate(
                _update_arrivals(reached, arrivals), "count_if(improved)"
            )
            if not num_improved:
                return reached.selectExpr("source AS account_rk", "reached_on")
