"""Importance resampling: sample the raw documents most similar to a target corpus.

A generative model over hashed unigrams and bigrams is fitted to each corpus. A document's weight
is its likelihood under the target model divided by that under the raw model. Adding Gumbel noise to
the log weights and taking the top k samples without replacement in proportion to the weights
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, log, shiftrightunsigned, xxhash64

from ledgermill.llm.spreading import with_total_before
from ledgermill.llm.texts import (
    ngram_hashes,
    split_on_whitespace,
    utf8_bytes,
    with_computed_columns,
    hash_words,
)
from ledgermill.session import materialize

_UNIFORM_BITS = 52
_STANDARD_DEVIATIONS = 1.5


def _hash_features(text: bytes, num_buckets: int) -> np.ndarray:
    """Return the hash bucket of each word unigram and bigram."""
    word_hashes = hash_words(split_on_whitespace(text))
    hashes = np.concatenate([word_hashes, ngram_hashes(word_hashes, 2)])
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64)


def _count_buckets(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count features per bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, _hash_features(text.as_py(), num_buckets), 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = docs.select(utf8_bytes("text").alias("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(num_buckets)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_log_ratios(
    target_docs: DataFrame, raw_docs: DataFrame, num_buckets: int = 1 << 16
) -> np.ndarray:
    """Return each bucket's log probability ratio of ``target_docs`` to ``raw_docs``.

    The ``text`` of every row in both is counted. Each target count is shrunk towards its expected
    value under the raw model, by as much as sampling noise could explain; otherwise a small target
    would penalise every word that it happens to lack. Without target text every ratio is 1.
    """
    target_counts = _count_buckets(target_docs, num_buckets)
    raw_counts = _count_buckets(raw_docs, num_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    expected_counts = raw_probs * target_counts.sum()
    noise_margin = _STANDARD_DEVIATIONS * np.sqrt(expected_counts)
    smoothed_counts = (
        np.clip(
            expected_counts, target_counts - noise_margin, target_counts + noise_margin
        )
        + raw_probs
    )
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def with_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``n_features`` and ``log_weight`` for the full ``text``. Both are 0 if it is null or empty."""

    def compute_log_weight(text: bytes) -> tuple:
        features = _hash_features(text, len(log_ratios))
        return len(features), float(log_ratios[features].sum())

    return with_computed_columns(
        docs,
        "n_features bigint, log_weight double",
        compute_log_weight,
        utf8_bytes("text"),
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` of ``docs`` (``doc_id, text``) by importance weight, or all if fewer.

    Returns every row's ``doc_id``, ``n_features``, ``log_weight``, ``gumbel_key``, ``draw`` (its
    1-based rank in sampling order) and ``selected``. No text is shuffled.

    The noise is a hash of ``doc_id`` and ``seed``, so the sample is deterministic. Duplicate
    rows have equal keys and get consecutive ranks. Rows with a null id all get the same noise.
    """
    hash_bits = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 64 - _UNIFORM_BITS)
    uniform = (hash_bits + 0.5) / float(1 << _UNIFORM_BITS)
    weighted = with_log_weights(docs.select("doc_id", "text"), log_ratios).drop("text")
    keyed = weighted.withColumn("gumbel_key", col("log_weight") - log(-log(uniform)))
    sort_order = [desc("gumbel_key"), asc("doc_id")]
    ranked = with_total_before(materialize(keyed), sort_order, lit(1))
    rank = col("total_before") + 1
    return ranked.withColumns({"draw": rank, "selected": rank <= sample_size}).drop(
        "total_before"
    )
