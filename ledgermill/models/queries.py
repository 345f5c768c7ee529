"""Entry points that train and apply the models on the tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermill.models import anomalies, classification, forecast, segments
from ledgermill.sources.ledger import Ledger


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into eight segments by posting behaviour."""
    return segments.segment_accounts(Ledger.open(spark, data_dir).postings)


def account_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each account's type is active, to impute invalid type codes."""
    ledger = Ledger.open(spark, data_dir)
    return classification.predict_account_types(ledger.postings, ledger.accounts)


def account_inactivity_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2018, 1, 28)
) -> DataFrame:
    """Predict each account's probability of no postings in the two weeks after the cutoff."""
    return classification.predict_inactivity(
        Ledger.open(spark, data_dir).postings, cutoff
    )


def ledger_turnover_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2018, 2, 4)
) -> DataFrame:
    """Return forecast and actual rouble debits per ledger account for the week after the cutoff."""
    ledger = Ledger.open(spark, data_dir)
    return forecast.forecast_turnover(ledger.postings, ledger.dimensions, cutoff)


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each posting by how anomalous it is for its debit account."""
    ledger = Ledger.open(spark, data_dir)
    return anomalies.anomaly_scores(ledger.postings, ledger.accounts)
