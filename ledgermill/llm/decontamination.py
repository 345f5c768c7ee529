"""Detect benchmark contamination in training text, for span- or document-level removal.

The hashes of the benchmark's windows (word n-grams) are broadcast. Each document's windows are
hashed and looked up map-side, and every match is verified against the actual words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    posexplode,
    struct,
    xxhash64,
)

from ledgermill.llm.spreading import salted_join
from ledgermill.llm.texts import (
    split_alphanumeric,
    ngram_hashes,
    ngrams,
    unique_column_name,
    utf8_bytes,
    with_computed_columns,
    hash_words,
)
from ledgermill.session import materialize

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BYTES_PER_WINDOW = 24
_CONTAMINATION_SCHEMA = """
    n_words bigint, n_hit bigint, item_ids array<string>,
    spans array<struct<start: int, end: int>>, clean_text string
"""

CandidateMatch = tuple[int, bytes, str | None]
"""An unverified hash match: (word position in the document, benchmark phrase, item id)."""


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each benchmark item's distinct windows as ``phrase, hash, length, item_id``."""

    def extract_windows(text: bytes) -> tuple:
        words = split_alphanumeric(text)
        length = min(window_words, len(words))
        hashes = ngram_hashes(hash_words(words), length).view(np.int64).tolist()
        return length, list(
            dict(zip(map(b" ".join, ngrams(words, length)), hashes)).items()
        )

    schema = "length int, windows array<struct<phrase: binary, hash: bigint>>"
    items = with_computed_columns(
        benchmark.select("item_id", "text"), schema, extract_windows, utf8_bytes("text")
    )
    return items.select(inline("windows"), "length", col("item_id").cast("string"))


def _compute_contamination(
    text: bytes, words: list[bytes], candidates: Iterable[CandidateMatch]
) -> tuple:
    """Verify candidates and return word counts, item ids, matched spans and the cleaned text."""
    is_hit = np.zeros(len(words), np.int8)
    item_ids = set()
    for position, phrase, item_id in candidates:
        end = position + phrase.count(b" ") + 1
        if b" ".join(words[position:end]) == phrase:
            is_hit[position:end] = 1
            item_ids.add(item_id)
    decoded = text.decode(errors="replace")
    if not item_ids:
        return len(words), 0, [], [], decoded
    word_spans = [word.span() for word in _WORD.finditer(decoded)]
    hit_runs = np.flatnonzero(np.diff(is_hit, prepend=0, append=0)).reshape(-1, 2)
    spans = [
        (word_spans[run_start][0], word_spans[run_end - 1][1])
        for run_start, run_end in hit_runs
    ]
    bounds = [0, *(offset for span in spans for offset in span), len(decoded)]
    clean_text = "".join(
        decoded[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        len(words),
        int(np.count_nonzero(is_hit)),
        sorted(item_ids - {None}),
        spans,
        clean_text,
    )


def _find_candidate_matches(
    doc_hashes: np.ndarray, benchmark_hashes: np.ndarray, windows: pa.Table
) -> Iterator[CandidateMatch]:
    """Yield benchmark windows matching a document hash. ``benchmark_hashes`` must be ascending."""
    rows = benchmark_hashes.searchsorted(doc_hashes)
    for position in np.flatnonzero(
        benchmark_hashes.take(rows, mode="clip") == doc_hashes
    ).tolist():
        for row in range(
            rows[position], benchmark_hashes.searchsorted(doc_hashes[position], "right")
        ):
            yield position, windows["phrase"][row].as_py(), windows["item_id"][
                row
            ].as_py()


def _scan_with_broadcast(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    table = windows.toArrow().sort_by("hash")
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (table["hash"].to_numpy(), table.select(["phrase", "item_id"]))
    )

    def scan_document(text: bytes) -> tuple:
        words = split_alphanumeric(text)
        hashes = hash_words(words)
        candidates = (
            candidate
            for length in lengths
            for candidate in _find_candidate_matches(
                ngram_hashes(hashes, length).view(np.int64), *broadcast_index.value
            )
        )
        return _compute_contamination(text, words, candidates)

    return with_computed_columns(
        docs, _CONTAMINATION_SCHEMA, scan_document, utf8_bytes("text")
    )


def _scan_with_join(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Match window hashes with a shuffle join when the benchmark is too large to broadcast."""

    def hash_windows(text: bytes) -> tuple:
        hashes = hash_words(split_alphanumeric(text))
        return ([ngram_hashes(hashes, length).view(np.int64) for length in lengths],)

    def verify_candidates(text: bytes, candidates: list[dict] | None) -> tuple:
        return _compute_contamination(
            text,
            split_alphanumeric(text),
            (tuple(c.values()) for c in candidates or ()),
        )

    key_col = unique_column_name(docs, "doc_key")
    candidates_col = unique_column_name(docs, "suspects")
    keyed_docs = docs.withColumn(key_col, xxhash64("doc_id", "text"))
    doc_windows = (
        with_computed_columns(
            keyed_docs, "hashes array<array<bigint>>", hash_windows, utf8_bytes("text")
        )
        .select(key_col, explode("hashes").alias("hashes"))
        .select(key_col, posexplode("hashes").alias("position", "hash"))
    )
    candidates_by_doc = (
        salted_join(doc_windows, windows, "hash", spread_by=key_col)
        .distinct()
        .groupBy(key_col)
        .agg(
            collect_list(struct("position", "phrase", "item_id")).alias(candidates_col)
        )
    )
    joined = keyed_docs.join(candidates_by_doc, key_col, "left")
    return with_computed_columns(
        joined,
        _CONTAMINATION_SCHEMA,
        verify_candidates,
        utf8_bytes("text"),
        candidates_col,
    ).drop(key_col, candidates_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Find n-gram overlap of ``docs`` (``doc_id, text``) with ``benchmark`` (``item_id, text``).

    Texts are compared as lower-cased words without ASCII punctuation. A window is ``window_words``
    consecutive words of an item, or the entire item if shorter. A word is a hit if it falls within
    a matching window. Adds:

    * ``n_words``, ``n_hit`` and ``item_ids`` (matched item ids as sorted strings);
    * ``spans``: runs of hit words as zero-based, end-exclusive character offsets;
    * ``clean_text``: the text with those spans removed;
    * ``contaminated``: true if there are hits and they reach ``min_hit_percent`` of all words.

    Use ``clean_text`` to remove spans, or filter on ``contaminated`` to remove documents. If the
    windows' estimated size exceeds ``max_broadcast_bytes``, an equivalent join is used instead.

    Null text on either side has no words, and long texts are never truncated. Duplicate documents
    get identical results. Items sharing an id count once; items with a null id produce hits but
    are omitted from ``item_ids``. An empty benchmark produces no hits.
    """
    row_bytes = (
        f"{_BYTES_PER_WINDOW} + length(phrase) + coalesce(octet_length(item_id), 0)"
    )
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    window_stats = windows.selectExpr(
        f"coalesce(sum({row_bytes}), 0)", "collect_set(length)"
    )
    total_bytes, lengths = window_stats.first()
    scan = (
        _scan_with_broadcast if total_bytes <= max_broadcast_bytes else _scan_with_join
    )
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    return scan(docs, windows, lengths).withColumn("contaminated", is_contaminated)
