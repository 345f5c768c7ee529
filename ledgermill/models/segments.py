"""Account segmentation by posting behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.operators.legs import posting_legs
from ledgermill.session import materialize_and_aggregate

COUNTS = ("debet_legs", "credit_legs", "counterparties", "active_days")


def build_posting_profiles(postings: DataFrame) -> DataFrame:
    """Count debit legs, credit legs, distinct counterparties and active days per account."""
    legs = posting_legs(postings)
    counterparty_stats = (
        legs.groupBy("account_rk", "counterparty_rk")
        .agg(
            *named_columns(
                debits="count_if(is_debit)", credits="count_if(NOT is_debit)"
            )
        )
        .groupBy("account_rk")
        .agg(
            *named_columns(
                debet_legs="sum(debits)",
                credit_legs="sum(credits)",
                counterparties="count(*)",
            )
        )
    )
    active_days = legs.groupBy("account_rk").agg(
        *named_columns(active_days="count(DISTINCT oper_date)")
    )
    return counterparty_stats.join(active_days, "account_rk")


def segment_accounts(
    postings: DataFrame, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return each account's profile and ``segment``, using k-means on standardised log counts."""
    profiles, num_accounts = materialize_and_aggregate(
        build_posting_profiles(postings), "count(*)"
    )
    if num_accounts < 2:
        return profiles.selectExpr("*", "0 AS segment")
    log_features = {f"log_{column}": f"log1p({column})" for column in COUNTS}
    dataset = profiles.select("*", *named_columns(**log_features))
    stages = [
        VectorAssembler(inputCols=list(log_features), outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=seed, predictionCol="segment", tol=0.01),
    ]
    return (
        Pipeline(stages=stages)
        .fit(dataset)
        .transform(dataset)
        .select(*profiles.columns, "segment")
    )
