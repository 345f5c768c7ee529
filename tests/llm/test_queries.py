"""End-to-end tests for the predefined queries and the corpus pipeline."""

import hashlib
import html
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from ledgermill.llm import definitions, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    random_sentence,
    table,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.support import assert_matches_sql, assert_same_rows


def read_sorted_rows(folder, table_name):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Return a temporary directory containing the sample tables with edge-case rows appended."""
    folder = tmp_path_factory.mktemp("corpus")
    page_html = read_sorted_rows(sample_dir, "pages")[0]["html"]
    edge_cases_by_table = {
        "documents": [{"text": text} for text in EDGE_CASE_TEXTS],
        "benchmark": [{"text": text} for text in (None, "?", "same LINE")],
        "pages": [{"html": text} for text in (None, "", page_html, page_html)],
    }
    for table_name, edge_case_rows in edge_cases_by_table.items():
        source_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        rows = [
            {source_table.column_names[0]: n, **row}
            for n, row in enumerate(edge_case_rows, len(source_table))
        ]
        combined_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        pq.write_table(combined_table, folder / f"{table_name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, definitions.CONTAMINATION_SQL),
        (queries.archive_round_trip, definitions.ARCHIVED_PAGES_SQL),
    ],
    ids=["contamination", "archived_pages"],
)
def test_queries_match_reference_sql(spark, corpus_dir, query, sql):
    assert_matches_sql(query(spark, corpus_dir), sql, corpus_dir)


def test_text_counts_match_reference_sql(spark, corpus_dir):
    counts_df = queries.quality_verdicts(spark, corpus_dir).drop(
        "kept", "n_removed_lines", "lost_share"
    )
    assert_matches_sql(counts_df, definitions.TEXT_COUNTS_SQL, corpus_dir)


def test_main_text_matches_article_content(spark, corpus_dir):
    expected = []
    for page in read_sorted_rows(corpus_dir, "pages"):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, corpus_dir), expected)


def test_near_duplicate_clusters_match_brute_force(spark, corpus_dir):
    texts = [row["text"] for row in read_sorted_rows(corpus_dir, "documents")]
    assert_same_rows(
        queries.near_duplicate_groups(spark, corpus_dir), brute_force_clusters(texts, 4)
    )


def test_token_digests_match_sentencepiece(spark, corpus_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = []
    for row in read_sorted_rows(corpus_dir, "documents"):
        ids = tokenizer.encode(row["text"] or "", add_eos=True)
        digests = digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids))
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.piece_round_trip(spark, corpus_dir), expected)


def test_assigns_each_document_to_one_of_sixteen_balanced_shards(spark, corpus_dir):
    rows = collect_by_id(queries.hilbert_shards(spark, corpus_dir))
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_sorted_rows(corpus_dir, "documents")
    }
    assert {doc_id: (row.size, row.text_crc32) for doc_id, row in rows.items()} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    sizes = Counter(row.shard for row in rows.values())
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_deduplicates_frequent_lines_and_preserves_long_unique_lines(spark, corpus_dir):
    def count_documents_per_line(texts):
        return Counter(
            line for text in set(texts) - {None} for line in set(text.split("\n"))
        )

    before = count_documents_per_line(
        row["text"] for row in read_sorted_rows(corpus_dir, "documents")
    )
    after = count_documents_per_line(
        row.text for row in queries.deduplicated_lines(spark, corpus_dir).collect()
    )
    assert {after[line] for line, n in before.items() if n >= 5 and line.strip()} == {1}
    assert all(after[line] for line, n in before.items() if n == 1 and len(line) > 100)


@pytest.mark.parametrize(
    "query, verdict, label, rows, accuracy",
    [
        (queries.importance_sample, "selected", "quality", "true", 0.97),
        (queries.quality_verdicts, "kept", "quality", "n_words >= 10", 0.98),
        (queries.toxicity_scores, "predicted", "toxic", "held_out", 0.95),
    ],
)
def test_predictions_meet_accuracy_threshold(
    spark, larger_sample_dir, query, verdict, label, rows, accuracy
):
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    predictions_df = (
        query(spark, larger_sample_dir).filter(rows).join(labels_df, "doc_id")
    )
    assert (
        predictions_df.selectExpr(f"avg(int(int({verdict}) = {label}))").first()[0]
        >= accuracy
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = random_sentence(rng, 30)
    clean_texts = [random_sentence(rng, 200) for _ in range(6)]
    texts = [
        f"Home | News | Sport\n{text}\nThanks for reading." for text in clean_texts
    ]
    texts += [
        None,
        "spam " * 50,
        texts[1],
        apply_random_edits(rng, clean_texts[2].split(), 1),
        f"{random_sentence(rng, 90)} {benchmark_item}",
    ]
    pq.write_table(documents(spark, texts).toArrow(), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )
    rows = collect_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    decoded = {
        doc_id: queries.load_piece_model().decode(row.ids)
        for doc_id, row in rows.items()
        if row.is_lossless
    }
    assert decoded == dict(
        enumerate([f"{clean_texts[0]}\nThanks for reading.", *clean_texts[1:]])
    )


def test_trims_partial_duplicates_and_drops_near_duplicates(spark, any_size):
    rng = random.Random(3)
    passage = random_sentence(rng, 60)
    body = random_sentence(rng, 200)
    unique_text = random_sentence(rng, 20)
    original = f"{passage}\n{body}"
    docs_df = documents(
        spark, [original, f"{passage}\n{unique_text}", f"{original}\nA postscript."]
    )
    for stage in (
        corpus_pipeline.deduplicate_lines,
        corpus_pipeline.deduplicate_documents,
    ):
        docs_df = stage(spark, docs_df, "")
    assert_same_rows(docs_df, [(0, original), (1, unique_text)])


@pytest.mark.parametrize(
    "stage, kept", list(zip(dict(corpus_pipeline.STAGES).values(), (4, 6, 5, 6, 6)))
)
def test_stages_handle_edge_case_rows(spark, corpus_dir, stage, kept):
    rng = random.Random(2)
    duplicate_text = f"{random_sentence(rng, 40)}\nRead more"
    input_rows = [
        (None, random_sentence(rng, 20)),
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, random_sentence(rng, 50_000)),
    ]
    docs_df = table(spark, "doc_id bigint, text string", input_rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "clean_text", "contaminated", "row", "ids"
    )
    result_df = stage(spark, docs_df, corpus_dir)
    rows = result_df.collect()
    assert len(rows) == kept
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs_df.dtypes
        assert all(
            row.kept == "mine" and (row.n_chars or 0) == len(row.text or "")
            for row in rows
        )
    assert stage(spark, docs_df.limit(0), corpus_dir).collect() == []
