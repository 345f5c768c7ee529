"""Tests for line deduplication and template mining. All bylines and notices are synthetic."""

import random

from ledgermill.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    recurring_templates,
)
from ledgermill.llm.shingles import Similarity
from tests.llm.support import (
    collect_by_id,
    documents,
    random_sentence,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows


def test_replaces_variable_fields_with_wildcards_and_preserves_prose(spark):
    rng = random.Random(1)
    passage = random_sentence(rng, 70)
    unique_bodies = []
    texts = []
    for n in range(12):
        name, topic, city = random_words(rng, 3)
        unique_bodies.append(
            f"Posted by {random_sentence(rng, 8)}\n\n{n} {n + 1} {n + 2}"
        )
        byline = f"Posted by {name} under {topic} on {n}.05.2020 with no comments"
        other_byline = f"Posted by our own correspondent who is now in {city}"
        texts.append(
            "\n".join([byline, unique_bodies[n], other_byline, *[passage] * (n < 5)])
        )
    docs_df = documents(spark, texts)
    rows = collect_by_id(drop_recurring_lines(docs_df))
    assert [rows[n].clean_text for n in range(12)] == [texts[0], *unique_bodies[1:]]
    assert (rows[1].n_lines, rows[1].dropped_lines) == (6, [0, 4, 5])
    assert_same_rows(
        recurring_templates(docs_df),
        [
            ("Posted by <*> under <*> on <*> with no comments", 12),
            ("Posted by our own correspondent who is now in <*>", 12),
            (passage, 5),
        ],
    )


def test_line_frequency_counts_only_distinct_documents(spark):
    texts = [
        "Thrice.\nTwice.\n" + "Refrain.\n" * 9,
        "Thrice.\nTwice.",
        " Thrice.\r",
        *["A copy."] * 9,
    ]
    tree = TemplateTree(min_documents=3)
    rows = collect_by_id(
        drop_recurring_lines(documents(spark, texts), tree, keep_first=False)
    )
    assert [rows[n].dropped_lines for n in range(12)] == [[0]] * 3 + [[]] * 9
    assert rows[2].clean_text == ""


def test_deduplicates_line_over_fifty_tokens_shared_by_two_documents(spark):
    rng = random.Random(3)
    line = random_sentence(rng, 50)
    passage = random_words(rng, 51)
    edited_passage = [*passage[:30], "otherwise", *passage[31:]]
    prefixes = [f"{line}\n{random_sentence(rng, 60)}" for _ in range(3)]
    texts = [
        f"{prefix}\n{' '.join(suffix)}"
        for prefix, suffix in zip(prefixes, [passage, passage, edited_passage])
    ]
    docs_df = documents(spark, texts)
    rows = collect_by_id(drop_recurring_lines(docs_df))
    assert [rows[n].clean_text for n in range(3)] == [texts[0], prefixes[1], texts[2]]
    assert_same_rows(recurring_templates(docs_df), [(" ".join(passage), 2)])


def test_deduplicates_multiline_passage_over_fifty_tokens_shared_by_two_documents(
    spark,
):
    rng = random.Random(5)
    a, b, c, d, e, long_line, last_line = (
        random_sentence(rng, n) for n in (20, 20, 10, 1, 50, 51, 3)
    )
    cases = [
        ([a, b, c, d, e, long_line, last_line], []),
        ([random_sentence(rng, 9), a, b, "", c, d], [1, 2, 4, 5]),
        ([a, b, c, random_sentence(rng, 9), d], []),
        ([b, a, d, c], []),
        ([e, long_line, last_line, random_sentence(rng, 9)], [0, 1, 2]),
    ]
    docs_df = documents(spark, ["\n".join(lines) for lines, _ in cases])
    rows = collect_by_id(drop_recurring_lines(docs_df))
    assert [rows[n].dropped_lines for n in range(5)] == [
        dropped for _, dropped in cases
    ]


def test_near_duplicates_can_keep_shared_passages(spark):
    rng = random.Random(4)
    passage = random_sentence(rng, 60)
    short_lines = "\n".join(random_sentence(rng, 20) for _ in range(6))
    original = f"Menu\n{passage}\n{short_lines}"
    texts = [
        original,
        f"{original}\nA postscript.",
        f"Menu\n{passage}\n{random_sentence(rng, 90)}",
    ]
    docs_df = documents(spark, [*texts, "Menu"])
    tree = TemplateTree(min_documents=4)
    rows = collect_by_id(drop_recurring_lines(docs_df, tree, near_copies=Similarity()))
    assert [rows[n].dropped_lines for n in range(4)] == [[], [0], [0, 1], [0]]


def test_handles_edge_case_rows(spark):
    long_text = random_sentence(random.Random(2), 100_000)
    rows = [
        (None, "Menu\nA"),
        (1, None),
        (2, ""),
        (3, "Menu\nB"),
        (3, "Menu\nB"),
        (3, "C\nMenu"),
    ]
    rows.append((4, long_text + "\nMenu" * 20_000))
    docs_df = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), "finding", "n_lines"
    )
    result_df = drop_recurring_lines(docs_df, TemplateTree(min_documents=4))
    expected = [
        ("Menu\nA", 2),
        (None, 0),
        ("", 0),
        ("B", 2),
        ("B", 2),
        ("C", 2),
        (long_text, 20_001),
    ]
    assert_same_rows(
        result_df.select("clean_text", "n_lines", "finding"),
        [(*row, "mine") for row in expected],
    )
    assert drop_recurring_lines(documents(spark, [])).collect() == []
