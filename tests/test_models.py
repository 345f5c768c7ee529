"""Tests that the models generalize to unseen data and have no look-ahead leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from ledgermill.definitions import build_definition_sql
from ledgermill.functions.accounts import ACTIVE
from ledgermill.models import anomalies, classification, forecast, queries, segments
from ledgermill.operators.history import History
from ledgermill.schema import ACCOUNTS, POSTINGS
from ledgermill.sources.ledger import Ledger
from tests.support import (
    FOREVER,
    LONG_AGO,
    assert_same_rows,
    connect_duckdb,
    create_df,
    jan,
    read_rows,
    collect_rows,
)


def area_under_roc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scores) - positives)
    )


def legs_by_account(folder):
    """Group posting legs by account as ``(day, is_debit, counterparty)`` tuples."""
    legs = defaultdict(list)
    for day, credit_account, debit_account, _, _ in read_rows(folder, POSTINGS):
        legs[credit_account].append((day, False, debit_account))
        legs[debit_account].append((day, True, credit_account))
    return legs


@pytest.fixture(scope="module")
def ledger(spark, larger_sample_dir):
    return Ledger.open(spark, larger_sample_dir)


def test_segments_have_low_within_cluster_variance(spark, larger_sample_dir):
    result_df = queries.account_segments(spark, larger_sample_dir)
    profiles = []
    for account, legs in legs_by_account(larger_sample_dir).items():
        days, is_debit, counterparties = zip(*legs)
        counts = (
            is_debit.count(True),
            is_debit.count(False),
            len(set(counterparties)),
            len(set(days)),
        )
        profiles.append((account, *counts))
    assert_same_rows(result_df.drop("segment"), profiles)

    pdf = result_df.toPandas()
    log_counts = np.log1p(pdf[list(segments.COUNTS)].to_numpy())
    features = (log_counts - log_counts.mean(0)) / log_counts.std(0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(0) for segment in range(8)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == pdf.segment).mean() >= 0.9
    assert (
        distances[np.arange(len(pdf)), pdf.segment].sum() <= 0.3 * (features**2).sum()
    )


def test_identical_profiles_share_a_segment(spark):
    postings_df = create_df(spark, POSTINGS, [(jan(1), n, n) for n in range(20)])
    assert (
        segments.segment_accounts(postings_df).select("segment").distinct().count() == 1
    )


def test_account_types_are_predicted_for_held_out_accounts(spark, larger_sample_dir):
    pdf = queries.account_type_classifier(spark, larger_sample_dir).toPandas()
    assert pdf.p_active.between(0, 1).all()
    assert ((pdf.split == "unlabelled") == pdf.label.isna()).all()

    test_pdf = pdf[pdf.split == "test"]
    legs = legs_by_account(larger_sample_dir)
    debit_share = test_pdf.account_rk.map(
        lambda key: np.mean([leg[1] for leg in legs[key]])
    )
    baseline_auc = area_under_roc(debit_share, test_pdf.label == 1)
    assert area_under_roc(test_pdf.p_active, test_pdf.label == 1) >= baseline_auc - 0.03


def test_held_out_labels_do_not_leak_into_account_type_model(ledger):
    relabelled_df = ledger.accounts.versions.selectExpr(
        "* EXCEPT (char_type)",
        f"IF(account_rk % 5 = 0, '{ACTIVE}', char_type) AS char_type",
    )

    def predict(accounts):
        predictions_df = classification.predict_account_types(ledger.postings, accounts)
        return dict(collect_rows(predictions_df.select("account_rk", "p_active")))

    assert predict(ledger.accounts) == predict(History.of_accounts(relabelled_df))


def test_inactivity_is_predicted_without_lookahead(spark, larger_sample_dir, ledger):
    cutoff = jan(28)
    result_df = queries.account_inactivity_model(spark, larger_sample_dir)
    expected = []
    for account, legs in legs_by_account(larger_sample_dir).items():
        ages = [(cutoff - day).days for day, _, _ in legs]
        if past_ages := [age for age in ages if age >= 0]:
            expected.append(
                (account, min(past_ages), not any(-14 <= age < 0 for age in ages))
            )
    assert_same_rows(result_df.drop("p_silent"), expected)

    pdf = result_df.toPandas()
    baseline_auc = area_under_roc(pdf.idle_days, pdf.went_silent)
    assert area_under_roc(pdf.p_silent, pdf.went_silent) >= baseline_auc - 0.01
    no_lookahead_df = classification.predict_inactivity(
        ledger.postings.where(f"oper_date <= '{cutoff}'"), cutoff
    )
    assert dict(
        collect_rows(no_lookahead_df.select("account_rk", "p_silent"))
    ) == pytest.approx(dict(zip(pdf.account_rk, pdf.p_silent)))


@pytest.mark.parametrize("cutoff", [jan(28), jan(35)], ids=str)
def test_forecast_beats_naive_baselines_without_lookahead(
    spark, larger_sample_dir, ledger, cutoff
):
    daily_totals = (
        connect_duckdb(larger_sample_dir)
        .sql(build_definition_sql("rouble_legs"))
        .filter("side = 'debet'")
        .aggregate("left(account_number, 5), oper_date, coalesce(sum(amount_rub), 0)")
        .fetchall()
    )
    actual = Counter({(code, day): amount for code, day, amount in daily_totals})
    codes = {code for code, day in actual if 0 <= (cutoff - day).days < 28}
    forecast_days = [cutoff + timedelta(days=n) for n in range(1, 8)]
    result_df = queries.ledger_turnover_forecast(spark, larger_sample_dir, cutoff)
    expected = [
        (code, day, actual[code, day]) for code in codes for day in forecast_days
    ]
    assert_same_rows(result_df.drop("forecast_rub"), expected)

    rows = collect_rows(result_df)
    error = sum(abs(float(amount) - predicted) for _, _, amount, predicted in rows)
    assert error < sum(abs(amount) for _, _, amount, _ in rows)
    assert error < sum(
        abs(amount - actual[c, d - timedelta(days=7)]) for c, d, amount, _ in rows
    )
    past_postings_df = ledger.postings.where(f"oper_date <= '{cutoff}'")
    no_lookahead_df = forecast.forecast_turnover(
        past_postings_df, ledger.dimensions, cutoff
    )
    assert_same_rows(
        no_lookahead_df.drop("actual_rub"),
        [(c, d, predicted) for c, d, _, predicted in rows],
    )


def test_each_anomaly_type_ranks_highest_on_its_score(spark):
    rng = Random(8)
    weekdays = [jan(day) for day in range(1, 60) if jan(day).weekday() < 5]
    normal_rows = [
        (day, account + 100, account, None, round(10**account * rng.uniform(1, 2), 2))
        for account in range(1, 6)
        for day in weekdays
    ]
    outliers = {
        "amount_score": (jan(3), 101, 1, None, 100_000.0),
        "day_score": (jan(7), 102, 2, None, 150.0),
        "counterparty_score": (jan(3), 999, 3, None, 1500.0),
    }
    # An account with two postings and no peers has too little data to flag either as an outlier.
    sparse_rows = [(jan(3), 109, 9, None, 5.0), (jan(3), 109, 9, None, 5000.0)]
    postings_df = create_df(
        spark, POSTINGS, [*normal_rows, *outliers.values(), *sparse_rows]
    )
    accounts_df = create_df(
        spark, ACCOUNTS, [(LONG_AGO, FOREVER, 9, "30102", ACTIVE, 1, "643")]
    )
    scored_rows = anomalies.anomaly_scores(
        postings_df, History.of_accounts(accounts_df)
    ).collect()
    for score_column, posting in outliers.items():
        assert max(scored_rows, key=lambda row: row[score_column])[:5] == posting
    top_rows = sorted(scored_rows, key=lambda row: row.anomaly_score)[-3:]
    assert {row[:5] for row in top_rows} == set(outliers.values())


def test_edge_case_postings_get_finite_scores(spark, awkward_dir):
    scored_df = queries.posting_anomaly_scores(spark, awkward_dir)
    assert_same_rows(
        scored_df.select(POSTINGS.columns), read_rows(awkward_dir, POSTINGS)
    )
    scores = scored_df.drop(*POSTINGS.columns).toPandas().to_numpy()
    assert np.isfinite(scores).all() and (scores >= 0).all()


@pytest.mark.parametrize(
    "rows", [[], [(jan(27), 7, 7, None, None)]], ids=["none", "one"]
)
def test_models_handle_insufficient_training_data(spark, awkward_dir, rows):
    postings_df = create_df(spark, POSTINGS, rows)
    accounts = Ledger.open(spark, awkward_dir).accounts
    for result_df in (
        segments.segment_accounts(postings_df),
        classification.predict_account_types(postings_df, accounts),
        classification.predict_inactivity(postings_df, jan(28)),
        anomalies.anomaly_scores(postings_df, accounts),
    ):
        assert [row[-1] is not None for row in result_df.collect()] == [True] * len(
            rows
        )
