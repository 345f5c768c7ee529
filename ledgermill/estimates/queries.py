"""Entry points for approximate queries over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.estimates import sampling, sketches
from ledgermill.sources.ledger import Ledger


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active accounts per day and over trailing 7- and 30-day windows."""
    return sketches.active_accounts(Ledger.open(spark, data_dir).postings)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 posting amounts per currency, for setting review thresholds."""
    ledger = Ledger.open(spark, data_dir)
    return sketches.amount_quantiles(ledger.postings, ledger.accounts)


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts by their estimated share of all posting legs."""
    return sketches.busiest_accounts(Ledger.open(spark, data_dir).postings)


def audit_sample(
    spark: SparkSession, data_dir: str, per_day: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each day's postings, with sampling weights."""
    return sampling.sample_daily_postings(
        Ledger.open(spark, data_dir).postings, per_day, seed
    )
