"""Group near-duplicate documents using MinHash and an LSH forest.

1. Documents with identical shingle sets are deduplicated, with the smallest id as representative.
2. The forest generates candidate pairs of representatives, which are verified on their full sets.
3. Where the forest is too dense to be reliable, an exact search finds the remaining matches.
4. The groups are the connected components of the verified matches.

Only the texts of documents that have a candidate are compared. Each step's result is materialized
to the shared folder, so losing an executor reruns at most that step's tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode
from xxhash import xxh3_128_digest

from ledgermill.functions import named_columns
from ledgermill.llm.lsh_forest import LSHForest
from ledgermill.llm.rare_shingles import find_cross_component_candidates
from ledgermill.llm.shingles import Similarity
from ledgermill.llm.spreading import salted_join
from ledgermill.llm.texts import unique_column_name, utf8_bytes, with_computed_columns
from ledgermill.network.groups import connected_components
from ledgermill.operators.sizing import fits_broadcast, estimate_size_bytes
from ledgermill.session import (
    materialize,
    materialize_and_aggregate,
    materialize_with_cleanup,
)


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``docs`` with materialized ids, broadcasting them if they are small enough."""
    id_col = unique_column_name(docs, "listed_id")
    can_broadcast = fits_broadcast(docs.sparkSession, estimate_size_bytes(ids))
    hinted_ids = ids.toDF(id_col).hint("broadcast" if can_broadcast else "shuffle_hash")
    return docs.join(hinted_ids, col("doc_id") == col(id_col), how)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold, as ``low, high``.

    The forest picks a region's centre per batch, so no document is paired with every member of a
    large group. These are plain sort-merge joins, whose skewed partitions Spark splits.
    """
    pairs = candidates.selectExpr(
        "least(doc_id, other) AS low", "greatest(doc_id, other) AS high"
    )
    pairs = pairs.filter("low < high").distinct()
    for join_key in ("low", "high"):
        pairs = pairs.join(
            texts.toDF(join_key, f"{join_key}_text").hint("merge"), join_key
        )
    compared_pairs = with_computed_columns(
        pairs,
        "is_link boolean",
        lambda *text_pair: (similarity.links(*text_pair),),
        "low_text",
        "high_text",
    )
    return compared_pairs.filter("is_link").select("low", "high")


def _find_components(
    texts: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each matched representative as ``node``, with its connected ``component``."""
    candidates, n_crowded = materialize_and_aggregate(
        candidates, "count_if(is_crowded)"
    )
    candidate_ids = materialize(
        candidates.select(explode(array("doc_id", "other"))).distinct()
    )
    texts = materialize(_filter_by_ids(texts, candidate_ids, "left_semi"))
    components = connected_components(
        materialize(_verify_candidates(candidates, texts, similarity))
    )
    if not n_crowded:
        return components

    crowded_docs = (
        candidates.filter("other IS NULL")
        .join(components, col("doc_id") == col("node"), "left")
        .selectExpr(
            "doc_id", "coalesce(component, doc_id) AS component", "component_size"
        )
    )
    extra_candidates = find_cross_component_candidates(
        texts.join(crowded_docs.hint("shuffle_hash"), "doc_id"), similarity
    )
    edges, n_edges = materialize_and_aggregate(
        _verify_candidates(extra_candidates, texts, similarity), "count(*)"
    )
    if not n_edges:
        return components
    return connected_components(edges.union(components.select("node", "component")))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: Similarity, forest: LSHForest
) -> DataFrame:
    def compute_signature(text: bytes) -> tuple:
        hashes = similarity.hashes(text)
        if not len(hashes):
            return 0, None, None, None
        return len(hashes), xxh3_128_digest(hashes), *forest.sign(hashes)

    texts = docs.select(col("doc_id").cast("bigint"), utf8_bytes("text").alias("text"))
    schema = "n_shingles bigint, digest binary, signature binary, sketch binary"
    signatures = materialize(
        with_computed_columns(texts, schema, compute_signature, "text").drop("text")
    )
    representatives = (
        signatures.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            *named_columns(
                doc_id="min(doc_id)",
                signature="first(signature)",
                sketch="first(sketch)",
            )
        )
    )
    components = _find_components(texts, forest.candidates(representatives), similarity)
    labels = representatives.join(
        components, col("doc_id") == col("node"), "left"
    ).selectExpr("digest", "coalesce(component, doc_id) AS component")
    labelled_docs = salted_join(
        signatures.drop("signature", "sketch"), labels, "digest", "doc_id", "left"
    )
    return labelled_docs.selectExpr(
        "doc_id",
        "n_shingles",
        "nvl2(doc_id, coalesce(component, doc_id), NULL) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), num_trees: int = 20
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    Ids are integers. ``component_id`` is the smallest id in the connected component, and ``kept``
    marks that document. There are no false positives. A match exactly at the threshold is missed
    about once in 100,000 at worst, and a closer one far less often. Thresholds below 50% need a
    larger ``num_trees``.

    Full texts are compared. A text that is null or has no words has no shingles and forms its own
    group. Duplicate rows get identical results, and rows that share an id share their matches. A
    row with a null id cannot be matched: it is kept, with a null ``component_id``.
    """
    forest = LSHForest(similarity.min_percent / 100, num_trees)
    return materialize_with_cleanup(
        docs.sparkSession, partial(_assign_duplicate_groups, docs, similarity, forest)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), num_trees: int = 20
) -> DataFrame:
    """Return the full rows of ``docs`` that :func:`find_near_duplicates` keeps, one per id."""
    status_by_id = (
        find_near_duplicates(docs, similarity, num_trees)
        .groupBy("doc_id")
        .agg(*named_columns(kept="bool_or(kept)", n_rows="count(*)"))
    )
    affected_ids = materialize(status_by_id.filter("NOT kept OR n_rows > 1"))
    unaffected_docs = _filter_by_ids(docs, affected_ids.select("doc_id"), "left_anti")
    duplicate_id_docs = _filter_by_ids(
        docs, affected_ids.filter("kept").select("doc_id"), "left_semi"
    )
    return unaffected_docs.union(duplicate_id_docs.dropDuplicates(["doc_id"]))
