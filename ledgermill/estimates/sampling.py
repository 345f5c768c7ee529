"""Reproducible audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.operators.ranking import top_n_per_group
from ledgermill.schema import POSTINGS


def sample_daily_postings(postings: DataFrame, per_day: int, seed: int) -> DataFrame:
    """Sample ``per_day`` distinct postings from each day, uniformly and without replacement.

    Selects the postings with the lowest seeded hashes, so the sample depends on the seed and the
    data but not on row order. ``weight`` extrapolates from the sample to the full day.
    """
    distinct_postings = postings.select(POSTINGS.columns).distinct()
    columns_sql = ", ".join(POSTINGS.columns)
    # xxhash64 skips nulls, so add a null flag to distinguish which side's amount is missing.
    sample_hash = f"xxhash64({seed}L, {columns_sql}, credit_amount IS NULL)"
    daily_counts = distinct_postings.groupBy("oper_date").agg(
        *named_columns(day_postings="count(*)")
    )
    return (
        top_n_per_group(
            distinct_postings, "oper_date", f"{sample_hash}, {columns_sql}", per_day
        )
        .join(daily_counts, "oper_date")
        .selectExpr(
            *POSTINGS.columns,
            "day_postings",
            f"greatest(day_postings / {per_day}, 1) AS weight",
        )
    )
