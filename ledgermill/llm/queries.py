"""Queries that run each operator over the full tables of a corpus directory.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels``, each stored as
``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from ledgermill.llm import (
    decontamination,
    importance,
    line_templates,
    near_duplicates,
    pieces,
    quality_rules,
    sharding,
    style_tree,
    toxicity,
    warc,
)
from ledgermill.llm.examples import sample_labelled_examples
from ledgermill.llm.shingles import Similarity
from ledgermill.llm.texts import utf8_bytes
from ledgermill.session import scratch_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_model(tokenizer_dir: str | None = None) -> pieces.PieceModel:
    """Load the tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pieces.PieceModel(os.path.join(model_dir, PIECE_MODEL_FILE))


def importance_sample(
    spark: SparkSession, data_dir: str, max_examples: int = 50_000
) -> DataFrame:
    """Run importance resampling, using the documents labelled high quality as the target.

    The target model is fitted on at most ``max_examples`` high-quality documents, and the raw model
    on all documents. The sampling fraction equals the fraction of labels that are high quality.
    If there are no labels, every document is sampled.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target = sample_labelled_examples(
        docs, labels.filter("quality = 1").select("doc_id"), max_examples
    )
    (sample_fraction,) = labels.selectExpr("coalesce(avg(int(quality = 1)), 1)").first()
    log_ratios = importance.fit_log_ratios(target, docs)
    return importance.resample(docs, log_ratios, round(sample_fraction * docs.count()))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: the matched word count and the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to shared scratch storage, read them back and summarise each."""
    archive_dir = scratch_path(spark, "warc")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_pages(index, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the site template."""
    return style_tree.extract_main_text(
        read_table(spark, data_dir, "pages")
    ).selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and an 80% Jaccard threshold."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(
        docs, Similarity(shingle_words=4, min_percent=80)
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    model = load_piece_model(tokenizer_dir)
    encoded = pieces.encode_texts(read_table(spark, data_dir, "documents"), model)
    return pieces.decode_ids(encoded, model).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def hilbert_shards(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Shard all documents by language, source and length, and return their shard assignments.

    ``law`` is ``rows``, meaning shards are balanced by row count. ``grown_shard`` is null because
    adding a shard recomputes all shard boundaries along the curve.
    """
    docs = read_table(spark, data_dir, "documents")
    output_dir = scratch_path(spark, "shards")
    dimensions = ["lang", "source", "n_chars"]
    return sharding.write_shards(
        docs, output_dir, dimensions, n_shards, size="n_chars"
    ).select(
        "doc_id",
        (length(utf8_bytes("text")).cast("bigint") + 1).alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that recur across documents, returning the cleaned text and dropped lines."""
    return line_templates.drop_recurring_lines(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "clean_text AS text",
        "n_lines",
        "bigint(size(dropped_lines)) AS n_dropped_lines",
        "dropped_lines",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, cleaning metrics and filter result."""
    return quality_rules.apply_quality_rules(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "lost_share",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Score every document for toxicity, excluding a third (``held_out``) from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    predicted = (col("score") >= min_score).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
