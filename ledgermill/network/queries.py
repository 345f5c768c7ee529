"""Entry points that run the network analyses on the tables in ``data_dir``.

Iterative analyses materialize their result and then delete their intermediate tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermill.network import cycles, groups, rank, tracing
from ledgermill.period import JANUARY
from ledgermill.session import materialize_with_cleanup
from ledgermill.sources.ledger import Ledger


def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day circular transfers between three accounts, which inflate turnover."""
    return cycles.three_way_cycles(Ledger.open(spark, data_dir).postings)


def account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components to identify isolated groups."""
    return materialize_with_cleanup(
        spark, lambda: groups.clusters(Ledger.open(spark, data_dir).postings)
    )


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of frequent counterparties to identify potentially related clients."""
    return materialize_with_cleanup(
        spark, lambda: groups.communities(Ledger.open(spark, data_dir).postings)
    )


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank centrality in the payment graph."""
    return materialize_with_cleanup(
        spark, lambda: rank.flow_rank(Ledger.open(spark, data_dir).postings)
    )


def funds_trace(
    spark: SparkSession, data_dir: str, day: date = JANUARY.eve
) -> DataFrame:
    """Find accounts reachable through later payments from the accounts overdrawn on ``day``."""
    ledger = Ledger.open(spark, data_dir)
    overdrawn = ledger.supplied_balances.filter(
        f"on_date = DATE'{day}' AND balance_out < 0"
    )
    later_postings = ledger.postings.filter(f"oper_date > DATE'{day}'")
    sources = overdrawn.selectExpr("account_rk", "on_date AS reached_on")
    reached = materialize_with_cleanup(
        spark, lambda: tracing.find_earliest_arrivals(later_postings, sources)
    )
    return reached.selectExpr("*", f"reached_on = DATE'{day}' AS is_source")
