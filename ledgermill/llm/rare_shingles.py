"""Exact similarity join for documents that are too densely clustered for an LSH forest.

Uses prefix filtering, with shingles ordered by ascending frequency. Two near duplicates must share
a shingle after which both have enough shingles left to reach the required overlap (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Documents in the same connected
component are never paired, so the cost scales with the number of documents that narrowly miss a
component rather than quadratically with its size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, row_number

from ledgermill.llm.shingles import Similarity
from ledgermill.llm.spreading import with_group_totals
from ledgermill.llm.texts import with_computed_columns
from ledgermill.session import materialize

_PARITY_WORDS = 16
_TILE_SIZE = 250


def _get_prefix_shingles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the shingles that could be a document's first match with a cross-component duplicate.

    ``rest`` counts the document's shared shingles from the current one onwards. ``parity`` is a
    bitmap with one bit per hash bucket, set if the document has an odd number of shingles in that
    bucket, so each differing bit implies at least one differing shingle.
    """

    def compute_features(text: bytes) -> tuple:
        hashes = similarity.hashes(text).view(np.int64)
        counts = np.bincount(
            (hashes >> 32) % (64 * _PARITY_WORDS), minlength=64 * _PARITY_WORDS
        )
        return len(hashes), hashes, np.packbits(counts & 1).view(np.int64)

    schema = "size bigint, shingles array<bigint>, parity array<bigint>"
    features = materialize(
        with_computed_columns(docs, schema, compute_features, "text").drop("text")
    )
    shared_shingles = with_group_totals(
        features.withColumn("shingle", explode("shingles")).drop("shingles", "parity"),
        key="shingle",
        spread_by="doc_id",
        having="is_shared",
        is_shared="min(component) != max(component)",
        frequency="count(*)",
        least_size="min(size)",
        largest="max(struct(component_size, component)).component",
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), "shingle"
    )
    min_percent = similarity.min_percent
    return (
        shared_shingles.withColumn(
            "rest", row_number().over(frequency_window).cast("bigint")
        )
        .filter(f"100 * rest >= {min_percent} * size")
        .filter(f"{100 + min_percent} * rest >= {min_percent} * (size + least_size)")
        .withColumn("asks", col("component") != col("largest"))
        .select("doc_id", "component", "size", "shingle", "rest", "asks")
        .join(features.select("doc_id", "parity").hint("shuffle_hash"), "doc_id")
    )


def find_cross_component_candidates(
    docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return candidate pairs ``doc_id, other`` covering all near duplicates across components.

    ``docs`` must have ``doc_id``, binary ``text``, ``component`` and ``component_size``. For each
    shingle, the documents outside its largest component form the probe side of a self-join, which
    is split into tiles of bounded size.
    """
    postings = with_group_totals(
        materialize(_get_prefix_shingles(docs, similarity)),
        key="shingle",
        spread_by="doc_id",
        having="height > 0",
        height=f"ceil(count_if(asks) / {_TILE_SIZE})",
        width=f"ceil(count(*) / {_TILE_SIZE})",
    )
    probe_df = postings.filter("asks").selectExpr(
        "*",
        "pmod(xxhash64(doc_id), height) AS row",
        "explode(sequence(0, width - 1)) AS column",
    )
    index_df = postings.selectExpr(
        "*",
        "explode(sequence(0, height - 1)) AS row",
        "pmod(xxhash64(doc_id), width) AS column",
    )
    min_percent = similarity.min_percent
    size_sum = "(a.size + b.size)"
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(_PARITY_WORDS)
    )
    return (
        probe_df.alias("a")
        .join(index_df.alias("b").hint("merge"), ["shingle", "row", "column"])
        .filter("a.component != b.component")
        .filter(
            f"{100 + min_percent} * least(a.rest, b.rest) >= {min_percent} * {size_sum}"
        )
        .filter(
            f"{100 + min_percent} * ({hamming_distance}) <= {100 - min_percent} * {size_sum}"
        )
        .selectExpr("a.doc_id", "b.doc_id AS other")
    )
