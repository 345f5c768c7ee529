"""Corpus pipeline: quality filtering, line and document dedup, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All
stages except the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from ledgermill.llm.decontamination import find_contamination
from ledgermill.llm.line_templates import drop_recurring_lines
from ledgermill.llm.near_duplicates import drop_near_duplicates
from ledgermill.llm.pieces import decode_ids, encode_texts
from ledgermill.llm.quality_rules import apply_quality_rules
from ledgermill.llm.queries import load_piece_model, read_table
from ledgermill.llm.shingles import Similarity
from ledgermill.session import materialize, materialize_with_cleanup

_NEAR_DUPLICATE_SIMILARITY = Similarity()


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a struct so that operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_columns(packed: DataFrame, text_col: str) -> DataFrame:
    """Restore the packed columns, updating ``text`` and any ``n_chars`` from ``text_col``."""
    row = col("row").withField("text", col(text_col))
    if "n_chars" in packed.schema["row"].dataType.names:
        row = row.withField("n_chars", length(text_col).cast("bigint"))
    return packed.select(row.alias("row")).select("row.*")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and noise, and drop documents that fail quality rules (e.g. empty ones)."""
    return _unpack_columns(
        apply_quality_rules(_pack_columns(docs)).filter("kept"), "clean_text"
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and drop any documents left empty as a result.

    Only confirmed near duplicates keep their repeated lines, so the next stage can drop them whole.
    """
    cleaned = drop_recurring_lines(
        _pack_columns(docs), near_copies=_NEAR_DUPLICATE_SIMILARITY
    )
    is_emptied = (size("dropped_lines") > 0) & ~col("clean_text").rlike(r"\S")
    return _unpack_columns(cleaned.filter(~is_emptied), "clean_text")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Documents with no words are all kept."""
    return drop_near_duplicates(docs, _NEAR_DUPLICATE_SIMILARITY)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    flagged = find_contamination(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged.filter("NOT contaminated"), "text")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` up to EOS, and flag whether decoding is lossless."""
    model = load_piece_model()
    return decode_ids(
        encode_texts(docs.select("doc_id", "text"), model), model
    ).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS is_lossless",
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("piece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory.

    Intermediate outputs are cleaned up; only the final output is retained.
    """

    def run_stages() -> DataFrame:
        *upstream_stages, final_stage = (stage for _, stage in STAGES)
        docs = read_table(spark, sf_dir, "documents")
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, run_stages)
