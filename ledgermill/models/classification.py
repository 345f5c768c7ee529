"""Classifiers that predict account type and upcoming account inactivity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.functions.accounts import ACTIVE, PASSIVE
from ledgermill.operators.history import History
from ledgermill.operators.legs import posting_legs
from ledgermill.session import materialize_and_aggregate

_RIDGE = 0.01
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-4

# Hold out one in N labelled accounts as the test set for the account type model.
_HOLDOUT_MODULUS = 5

_DEBIT_SHARE = "(debits + 0.5D) / (legs + 1)"
_TYPE_FEATURES = (
    "debits / legs",
    "ln((debits + 0.5D) / (legs - debits + 0.5D))",
    "ln(legs)",
    "coalesce(debit_size - credit_size, 0)",
)

_IDLE_SHARE = "(idle_days + 1) / (idle_days + 15)"
_INACTIVITY_FEATURES = (
    "idle_days",
    "log1p(idle_days)",
    "log1p(recent_days)",
    "ln(active_days)",
    "log1p(idle_days) * ln(active_days)",
)


def _fit_probability_expr(
    train_df: DataFrame, features: Sequence[str], num_classes: int, fallback_expr: str
) -> str:
    """Fit a logistic regression on ``label`` and return its probability as a SQL expression.

    Returns ``fallback_expr`` if the training data has fewer than two classes.
    """
    if num_classes < 2:
        return fallback_expr
    columns = {
        f"feature_{i}": f"double({feature})" for i, feature in enumerate(features)
    }
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    estimator = LogisticRegression(
        regParam=_RIDGE, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    model = estimator.fit(
        assembler.transform(train_df.select("label", *named_columns(**columns)))
    )
    # Round to six decimal places so the model does not depend on floating-point summation order.
    terms = (
        f"{weight:.6f}D * ({term})"
        for weight, term in zip(model.coefficients, features)
    )
    return f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))"


def predict_account_types(postings: DataFrame, accounts: History) -> DataFrame:
    """Predict ``p_active``, the probability of the active type, for each account with postings.

    ``label`` comes from the latest account version and is null if ``char_type`` is invalid. The
    model is fitted on the 'train' ``split`` only, and all features are derived from postings.
    """
    log_amount = "log1p(abs(amount))"
    account_features = (
        posting_legs(postings)
        .groupBy("account_rk")
        .agg(
            *named_columns(
                legs="count(*)",
                debits="count_if(is_debit)",
                debit_size=f"avg({log_amount}) FILTER (WHERE is_debit)",
                credit_size=f"avg({log_amount}) FILTER (WHERE NOT is_debit)",
            )
        )
    )
    labels = accounts.newest().selectExpr(
        "account_rk",
        f"CASE char_type WHEN '{ACTIVE}' THEN 1 WHEN '{PASSIVE}' THEN 0 END AS label",
    )
    split_expr = f"""CASE
        WHEN label IS NULL THEN 'unlabelled'
        WHEN account_rk % {_HOLDOUT_MODULUS} = 0 THEN 'test'
        ELSE 'train'
    END"""
    dataset, num_classes = materialize_and_aggregate(
        account_features.join(labels, "account_rk").selectExpr(
            "*", f"{split_expr} AS split"
        ),
        "size(collect_set(IF(split = 'train', label, NULL)))",
    )
    train_df = dataset.filter("split = 'train'")
    p_active = _fit_probability_expr(
        train_df, _TYPE_FEATURES, num_classes, _DEBIT_SHARE
    )
    return dataset.selectExpr("account_rk", "label", "split", f"{p_active} AS p_active")


def predict_inactivity(
    postings: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Predict ``p_silent``, the probability that an account has no postings within the horizon.

    Scores every account with a posting on or before the cutoff. The model is trained on a snapshot
    taken one horizon earlier, whose labels are known at the cutoff. Postings after the cutoff are
    used only to populate ``went_silent`` for evaluation.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    active_days = (
        posting_legs(postings.filter(f"oper_date <= DATE'{cutoff}' + {horizon_days}"))
        .select("account_rk", "oper_date")
        .distinct()
        .selectExpr(
            "*", f"explode(array(DATE'{train_cutoff}', DATE'{cutoff}')) AS asked_on"
        )
        .selectExpr("*", "datediff(asked_on, oper_date) AS age")
    )
    snapshots = active_days.groupBy("account_rk", "asked_on").agg(
        *named_columns(
            idle_days="min(age) FILTER (WHERE age >= 0)",
            active_days="count_if(age >= 0)",
            recent_days=f"count_if(age BETWEEN 0 AND {horizon_days - 1})",
            went_silent=f"count_if(age BETWEEN {-horizon_days} AND -1) = 0",
        )
    )
    is_train = f"asked_on = DATE'{train_cutoff}'"
    dataset, num_classes = materialize_and_aggregate(
        snapshots.filter("active_days > 0"),
        f"size(collect_set(IF({is_train}, went_silent, NULL)))",
    )
    train_df = dataset.filter(is_train).selectExpr("*", "int(went_silent) AS label")
    p_silent = _fit_probability_expr(
        train_df, _INACTIVITY_FEATURES, num_classes, _IDLE_SHARE
    )
    return dataset.filter(f"NOT {is_train}").selectExpr(
        "account_rk", "idle_days", "went_silent", f"{p_silent} AS p_silent"
    )
