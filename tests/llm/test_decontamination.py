"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

import random

import pytest

from ledgermill.llm import decontamination
from ledgermill.llm.decontamination import find_contamination
from tests.llm.support import (
    collect_by_id,
    documents,
    table,
    with_conflicting_columns,
    random_words,
)

BENCHMARK_ITEM = (
    "Which of these rivers flows through four capitals before it reaches the Black Sea?"
)
PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [1 << 20, -1], ids=["broadcast", "join"]
)


def items(spark, *rows):
    return table(spark, "item_id bigint, text string", rows)


@PARAMETRIZE_JOIN_STRATEGIES
def test_reports_matches_spans_and_contamination_flags(spark, limit):
    filler = random_words(random.Random(1), 39)
    texts = [
        f"Quiz é: {BENCHMARK_ITEM.upper().replace(' ', ', ')} Think!",
        " ".join(BENCHMARK_ITEM.split()[:12]),
        " ".join(["red fox", *filler[:38]]),
        " ".join(["red fox", *filler]),
        f"red-fox and RED_FOX {BENCHMARK_ITEM}",
        "a lone wolf",
    ]
    benchmark_df = items(
        spark,
        (9, BENCHMARK_ITEM),
        (10, "Red fox."),
        (10, "red fox"),
        (None, "wolf"),
        (3, None),
    )
    rows = collect_by_id(
        find_contamination(
            documents(spark, texts), benchmark_df, max_broadcast_bytes=limit
        )
    )
    ordered_rows = [rows[n] for n in range(len(texts))]
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in ordered_rows
    ] == [
        (17, 14, ["9"], True),
        (12, 0, [], False),
        (40, 2, ["10"], True),
        (41, 2, ["10"], False),
        (19, 18, ["10", "9"], True),
        (3, 1, [], True),
    ]
    assert rows[0].clean_text == "Quiz é: ? Think!"
    assert rows[1].clean_text == texts[1]
    assert [tuple(span) for span in rows[4].spans] == [(0, 7), (12, len(texts[4]) - 1)]


def test_hash_collisions_do_not_count_as_matches(spark, monkeypatch):
    original_ngram_hashes = decontamination.ngram_hashes
    monkeypatch.setattr(
        decontamination,
        "ngram_hashes",
        lambda hashes, n: original_ngram_hashes(hashes, n) & 1,
    )
    docs_df = documents(spark, ["one two three four five", "one red fox"])
    rows = collect_by_id(
        find_contamination(
            docs_df, items(spark, (1, "red fox"), (2, "a b"), (3, "c d"))
        )
    )
    assert (rows[0].n_hit, rows[1].n_hit, rows[1].item_ids) == (0, 2, ["1"])


@PARAMETRIZE_JOIN_STRATEGIES
def test_handles_edge_case_rows(spark, limit):
    long_text = f"{' '.join(random_words(random.Random(2), 100_000))} {BENCHMARK_ITEM}"
    rows = [
        (None, BENCHMARK_ITEM),
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), "n_hit", "doc_key", "hashes"
    )
    result_df = find_contamination(
        docs_df, items(spark, (1, BENCHMARK_ITEM), (2, "?")), max_broadcast_bytes=limit
    )
    result_rows = (
        result_df.orderBy("doc_id").select("n_hit", "doc_key", "hashes").collect()
    )
    assert [tuple(row) for row in result_rows] == [
        (n, "mine", "mine") for n in (14, 0, 0, 14, 14, 14)
    ]


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), items(spark, (1, BENCHMARK_ITEM))
        ).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, [BENCHMARK_ITEM]), items(spark)
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (14, 0, False)
