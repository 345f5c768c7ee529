"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from ledgermill.llm.lsh_forest import LSHForest
from ledgermill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ledgermill.llm.rare_shingles import find_cross_component_candidates
from ledgermill.llm.shingles import Similarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows


def shingle_set(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[n : n + size]) for n in range(max(1, len(tokens) - size + 1))
    } - {()}


def find_similar_pairs(shingle_sets, threshold_pct=80):
    return {
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (n_shared := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * n_shared
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared)
    }


def brute_force_clusters(texts, shingle_size, threshold_pct=80):
    shingle_sets = [shingle_set(text, shingle_size) for text in texts]
    labels = list(range(len(texts)))
    for a, b in find_similar_pairs(shingle_sets, threshold_pct):
        low, high = sorted([labels[a], labels[b]])
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return [
        (n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in range(len(texts))
    ]


def generate_near_duplicates(rng, n_variants):
    """Generate variants of one text, many near the similarity threshold, plus variants of those."""
    original = random_words(rng, 80)
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(n_variants)
    ]
    return variants + [
        apply_random_edits(rng, rng.choice(variants).split(), 2)
        for _ in range(n_variants // 3)
    ]


@pytest.mark.parametrize("size, percent", [(4, 80), (5, 60)])
def test_clusters_match_brute_force(spark, size, percent):
    rng = random.Random(size)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A  b",
        "b a",
        *generate_near_duplicates(rng, 240),
    ]
    for _ in range(40):
        exactly_at_threshold = random_words(rng, 100 + size - 1)
        texts += [" ".join(exactly_at_threshold[:end]) for end in (None, percent - 100)]
        below_threshold = random_words(rng, 100 + size - 1)
        texts += [" ".join(below_threshold[:end]) for end in (None, percent - 101)]
    shared_prefix = random_words(rng, 60)
    sliding_window_words = random_words(rng, 400)
    texts += [" ".join(shared_prefix + random_words(rng, 25)) for _ in range(100)]
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts += [texts[20]] * 300
    rng.shuffle(texts)
    result_df = find_near_duplicates(documents(spark, texts), Similarity(size, percent))
    assert_same_rows(result_df, brute_force_clusters(texts, size, percent))


def test_finds_similar_pairs_across_batch_boundaries(
    spark, configure, nothing_fits_broadcast
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    texts = generate_near_duplicates(random.Random(1), 12)
    assert_same_rows(
        find_near_duplicates(documents(spark, texts), Similarity(3)),
        brute_force_clusters(texts, 3),
    )


def test_cross_component_search_has_full_recall_and_few_false_positives(spark):
    texts = generate_near_duplicates(random.Random(2), 450)
    docs_df = documents(spark, texts).selectExpr(
        "doc_id",
        "binary(text) AS text",
        "IF(doc_id < 200, 0, doc_id) AS component",
        "IF(doc_id < 200, 200, NULL) AS component_size",
    )
    candidates_df = find_cross_component_candidates(docs_df, Similarity(4)).distinct()
    candidate_pairs = {tuple(sorted(pair)) for pair in candidates_df.collect()}
    expected_pairs = {
        (a, b)
        for a, b in find_similar_pairs([shingle_set(text, 4) for text in texts])
        if b >= 200
    }
    assert expected_pairs <= candidate_pairs and len(candidate_pairs) < 1.5 * len(
        expected_pairs
    )
    assert all(b >= 200 for _, b in candidate_pairs)


def test_lsh_depth_increases_in_dense_regions():
    sparse, dense = [0] * 8, [3, 4, 5, 4, 3]
    depths = LSHForest(0.8)._depths(np.array(sparse + dense + sparse))
    assert depths[3:-3].tolist() == [3] * 5 + [4, 5, 4, 4, 5, 4] + [3] * 5


def test_deduplication_handles_edge_case_rows(spark):
    long_doc_words = random_words(random.Random(3), 100_000)
    rows = [(None, "a b"), (9, "a b"), (9, "a b"), (10, "A B"), (-1, None), (2, "")]
    rows += [
        (4, " ".join(long_doc_words)),
        (3, " ".join(long_doc_words[5000:])),
        (5, " ".join(long_doc_words[:70_000])),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), "kept", "listed_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(n, "mine") for n in (None, 9, -1, 2, 3, 5)],
    )
    assert find_near_duplicates(documents(spark, [])).collect() == []
