"""Single-pass approximate aggregations over postings. Only fixed-size sketches are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.operators.history import History
from ledgermill.operators.legs import posting_legs

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_HLL_BITS = 15
# A KLL sketch of this size has a normalized rank error of about 1/6,000.
_KLL_SIZE = 20_000

# Merge per-partition sketches in groups first, so that no single task has to merge them all.
_MERGE_GROUP = "spark_partition_id() % 512 AS merge_group"

_TRAILING_DAYS = {"accounts_day": 1, "accounts_7d": 7, "accounts_30d": 30}


def active_accounts(postings: DataFrame) -> DataFrame:
    """Estimate distinct active accounts over the trailing 1, 7 and 30 days for each posting date.

    Each day is sketched once, and the trailing counts are unions of those daily sketches.
    """
    side_sketches = (
        f"hll_sketch_agg({side}_account_rk, {_HLL_BITS})"
        for side in ("credit", "debet")
    )
    daily_sketches = postings.groupBy("oper_date").agg(
        *named_columns(
            postings="count(*)", sketch=f"hll_union({', '.join(side_sketches)})"
        )
    )
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {window_days}))"
        for name, window_days in _TRAILING_DAYS.items()
    }
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(_TRAILING_DAYS.values()) - 1})) AS age"
        )
        .groupBy(*named_columns(oper_date="oper_date + age"))
        .agg(
            *named_columns(postings="sum(postings) FILTER (WHERE age = 0)", **estimates)
        )
        .filter("postings IS NOT NULL")
    )


def amount_quantiles(postings: DataFrame, accounts: History) -> DataFrame:
    """Compute exact min/max and approximate p50/p90/p99 amounts per debit account currency."""
    with_amount = postings.filter("debet_amount IS NOT NULL")
    account_versions = accounts.indexed().without_overlaps()
    amounts = account_versions.attach(
        with_amount, "oper_date", "currency_rk", key="debet_account_rk"
    )
    groups = amounts.selectExpr("*", _MERGE_GROUP).groupBy("currency_rk", "merge_group")
    partial_sketches = groups.agg(
        *named_columns(
            postings="count(*)",
            lowest="min(debet_amount)",
            highest="max(debet_amount)",
            sketch=f"kll_sketch_agg_double(debet_amount, {_KLL_SIZE})",
        )
    )
    quantiles = {
        f"p{percent}": f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch), 0.{percent}D)"
        for percent in (50, 90, 99)
    }
    return partial_sketches.groupBy("currency_rk").agg(
        *named_columns(postings="sum(postings)", min_amount="min(lowest)"),
        *named_columns(**quantiles, max_amount="max(highest)"),
    )


def busiest_accounts(postings: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: all accounts with at least ``share`` of legs, none below ``share / 2``.

    The frequent-items sketch is sized for an error below ``share / 4``, and the reporting
    threshold is ``0.75 * share``.
    """
    threshold = 0.75 * share
    max_items_tracked = math.ceil(16 / share)
    partial_sketch = f"approx_top_k_accumulate(account_rk, {max_items_tracked})"
    merged_sketch = f"approx_top_k_combine(sketch, {max_items_tracked})"
    top_k = f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})"
    return (
        posting_legs(postings)
        .selectExpr("account_rk", _MERGE_GROUP)
        .groupBy("merge_group")
        .agg(*named_columns(sketch=partial_sketch, legs="count(*)"))
        .groupBy(*named_columns(has_legs="legs > 0"))
        .agg(*named_columns(sketch=merged_sketch, total_legs="sum(legs)"))
        .selectExpr(f"{top_k} AS busiest", "total_legs")
        .selectExpr("inline(busiest) AS (account_rk, legs)", "total_legs")
        .filter(f"legs >= {threshold}D * total_legs")
    )
