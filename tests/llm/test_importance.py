"""Tests for importance weights and Gumbel top-k resampling."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from ledgermill.llm.importance import fit_log_ratios, resample, with_log_weights
from tests.llm.support import (
    collect_by_id,
    documents,
    table,
    with_conflicting_columns,
    random_words,
)


def test_log_weights_match_unhashed_reference(spark):
    target_texts = ["a b a " * 5000, "b c"]
    raw_texts = ["a b a", "c c D", "d a"]
    n_buckets = 1 << 16

    def extract_ngrams(text):
        return [*text.lower().split(), *pairwise(text.lower().split())]

    target_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (target_texts, raw_texts)
    )

    def raw_probability(ngram):
        return (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)

    def smoothed_count(ngram):
        expected = raw_probability(ngram) * target_counts.total()
        residual = target_counts[ngram] - expected
        thresholded_residual = max(0, abs(residual) - 1.5 * math.sqrt(expected))
        return (
            expected
            + math.copysign(thresholded_residual, residual)
            + raw_probability(ngram)
        )

    seen = target_counts | raw_counts
    total = sum(map(smoothed_count, seen)) + (n_buckets - len(seen)) * smoothed_count(
        "unseen"
    )

    def log_ratio(ngram):
        return math.log(smoothed_count(ngram) / total / raw_probability(ngram))

    log_ratios = fit_log_ratios(
        documents(spark, target_texts), documents(spark, raw_texts), n_buckets
    )
    rows = collect_by_id(with_log_weights(documents(spark, raw_texts), log_ratios))
    for n, text in enumerate(raw_texts):
        assert rows[n].log_weight == pytest.approx(
            sum(map(log_ratio, extract_ngrams(text)))
        )


def test_selects_unseen_documents_similar_to_target(spark):
    rng = random.Random(1)
    target_vocab = random_words(rng, 50)
    other_vocab = random_words(rng, 50)
    target_df = documents(
        spark, [" ".join(rng.choices(target_vocab, k=2000)) for _ in range(30)]
    )
    raw_df = documents(
        spark,
        [
            " ".join(rng.choices(other_vocab if n % 2 else target_vocab, k=200))
            for n in range(100)
        ],
    )
    selected_df = resample(raw_df, fit_log_ratios(target_df, raw_df), 50).filter(
        "selected"
    )
    assert set(collect_by_id(selected_df)) == set(range(0, 100, 2))


def test_sampling_is_proportional_to_weight_and_deterministic(spark):
    docs_df = documents(spark, ["word" if n % 2 else "" for n in range(20_000)])
    log_ratios = np.full(16, math.log(3))
    selected_ids = set(
        collect_by_id(resample(docs_df, log_ratios, 1000).filter("selected"))
    )
    assert len(selected_ids) == 1000
    assert 700 < sum(n % 2 for n in selected_ids) < 790
    assert (
        set(
            collect_by_id(
                resample(docs_df.repartition(5), log_ratios, 1000).filter("selected")
            )
        )
        == selected_ids
    )
    assert (
        set(
            collect_by_id(
                resample(docs_df, log_ratios, 1000, seed=1).filter("selected")
            )
        )
        != selected_ids
    )


def test_handles_edge_case_rows(spark):
    rows = [(None, None), (1, ""), (2, "a b"), (2, "a b"), (3, "a b " * 200_000)]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), "draw", "log_weight"
    )
    log_ratios = fit_log_ratios(documents(spark, []), docs_df)
    assert np.allclose(log_ratios, 0)
    result_rows = resample(docs_df, log_ratios, 4).orderBy("doc_id").collect()
    assert [row.n_features for row in result_rows] == [0, 0, 3, 3, 799_999]
    assert sorted((row.draw, row.selected) for row in result_rows) == [
        (n, n < 5) for n in range(1, 6)
    ]
    empty_df = documents(spark, [])
    assert resample(empty_df, fit_log_ratios(empty_df, empty_df), 3).collect() == []
