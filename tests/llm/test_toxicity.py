"""Tests for compression-based toxicity scoring. The 'insults' are synthetic nonsense words."""

import random

import pytest

from ledgermill.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    table,
    with_conflicting_columns,
    random_words,
)

INSULTS = ["zorblat", "quaxle", "snurfish", "grobnik", "vlim"]
VOCABULARY = random_words(random.Random(0), 500)
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_text(rng, is_toxic):
    words = rng.choices(VOCABULARY, k=rng.randint(20, 200)) + rng.choices(
        INSULTS, k=3 * is_toxic
    )
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    return documents(spark, [generate_text(rng, n % 4 == 0) for n in range(400)])


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (201, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(corpus, "label", "toxic"),
        table(spark, LABELS_SCHEMA, labels),
    )


def test_classifies_held_out_documents(corpus, model):
    rows = collect_by_id(score_toxicity(corpus.filter("doc_id >= 200"), model))
    assert (
        sum((row.score >= 0.7) != (doc_id % 4 == 0) for doc_id, row in rows.items())
        <= 2
    )
    assert all(insult.encode() in model.dictionaries.toxic for insult in INSULTS)


def fit_model(spark, texts, labels):
    return fit_toxicity(
        documents(spark, texts), table(spark, LABELS_SCHEMA, enumerate(labels))
    )


def test_large_near_duplicate_cluster_does_not_skew_toxic_dictionary(spark):
    rng = random.Random(3)
    labels = [int(n % 4 == 0) for n in range(200)]
    base_words = random_words(rng, 2500)
    near_duplicates = [
        " ".join([*base_words[:n], "zorblat", *base_words[n + 1 :]]) for n in range(100)
    ]
    model = fit_model(
        spark,
        [generate_text(rng, label) for label in labels] + near_duplicates,
        labels + [1] * 100,
    )
    assert sorted(model.dictionaries.toxic.decode().split()) == sorted(
        f"(<{w}>" for w in INSULTS
    )
    assert (
        sum(
            (model.score(generate_text(rng, label).encode()) >= 0.7) != label
            for label in labels
        )
        <= 2
    )


@pytest.mark.parametrize(
    "vocabulary, insults, space",
    [
        (VOCABULARY, ["qzx", "vq", "z*rb", "gr0b1k", "v!m"], " "),
        (
            [f"overlong{word}" for word in VOCABULARY],
            [f"overlong{word}" for word in INSULTS],
            " ",
        ),
        (
            [*map(chr, range(0x4E00, 0x4E40)), "，", "。"],
            ["丁七", "丈三上", "丐丑"],
            "",
        ),
    ],
    ids=["short_or_masked", "ends_of_long_words", "unspaced"],
)
def test_detects_insults_regardless_of_length_masking_or_spacing(
    spark, vocabulary, insults, space
):
    rng = random.Random(4)

    def generate_sample(is_toxic):
        words = rng.choices(vocabulary, k=60) + rng.choices(insults, k=3 * is_toxic)
        return space.join(rng.sample(words, len(words)))

    labels = [int(n % 4 == 0) for n in range(200)]
    model = fit_model(spark, map(generate_sample, labels), labels)
    assert (
        sum(
            (model.score(generate_sample(label).encode()) >= 0.7) != label
            for label in labels
        )
        <= 4
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    long_text = " ".join(rng.choices(VOCABULARY, k=100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        long_text,
        f"{long_text} {' and then '.join(INSULTS * 3).upper()}!",
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", [(None, t) for t in texts]), "score"
    )
    *clean_scores, toxic_suffix_score = (
        row.score for row in score_toxicity(docs_df, model).collect()
    )
    assert (
        all(0 <= score < 0.3 for score in clean_scores)
        and 0.7 <= toxic_suffix_score <= 1
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(1, 0)], 0, 0.2), ([(0, 1)], 0.8, 1)]
)
def test_score_is_constant_when_a_training_class_is_missing(
    spark, corpus, labels, low, high
):
    constant_model = fit_toxicity(corpus, table(spark, LABELS_SCHEMA, labels))
    assert (
        low
        <= constant_model.score(b"")
        == constant_model.score(b"zorblat quaxle")
        <= high
    )
