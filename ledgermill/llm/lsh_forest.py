"""An LSH forest over MinHash signatures, stored as sorted labels (Bawa, Condie and Ganesan, 2005).

Each tree labels a document with a few of its MinHash values. Sorted by label, the documents under
a tree node are adjacent, and a document's neighbours share the longest prefix with it. Its *depth*
is the length of the shortest prefix that only its nearest neighbours share: small where the corpus
is sparse, large where many documents share a passage or a template.

The depths give the probability that the forest missed one of a document's matches. If that is not
negligible the document is flagged ``is_crowded``, and the caller falls back to an exact search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import comb, log

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

_CANDIDATES_SCHEMA = "doc_id bigint, other bigint, agreement bigint, log_risk double"
_SHINGLE_BATCH_SIZE = 1024
_MIN_REGION_WITH_CENTRE = 8


def _to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Convert equal-length binary values to a matrix with one row per value."""
    width = len(values[0].as_py())
    fixed_width = values.cast(pa.binary(width))
    data = fixed_width.buffers()[1].slice(
        fixed_width.offset * width, len(fixed_width) * width
    )
    return np.frombuffer(data, dtype).reshape(len(fixed_width), -1)


def _sketch_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between two sketch matrices, over two-bit fields."""
    diff_bits = left ^ right
    return np.bitwise_count((diff_bits | diff_bits >> 1) & 0x55).sum(
        axis=1, dtype=np.int64
    )


class LSHForest:
    """An LSH forest configured for one similarity threshold.

    Args:
        threshold: Minimum Jaccard similarity of a match.
        num_trees: Number of trees, each of which is one sort order of the documents.
        num_neighbours: Number of neighbours on each side a document is compared with in a tree.
        max_miss_rate: A document is flagged as crowded if its false negative rate for a match
            exactly at the threshold exceeds this.
    """

    def __init__(
        self,
        threshold: float,
        num_trees: int = 20,
        num_neighbours: int = 2,
        max_miss_rate: float = 1e-5,
    ):
        self.trees = num_trees
        self.reach = num_neighbours
        self.max_miss = max_miss_rate
        threshold = min(threshold, 0.9)
        valid_depths = [
            d
            for d in range(1, 5)
            if (1 - threshold**d) ** num_trees <= max_miss_rate / 10
        ]
        if not valid_depths:
            raise ValueError(
                f"{num_trees} trees are too few for a threshold of {threshold}"
            )
        self.min_depth = valid_depths[-1]
        self.max_depth = 2 * valid_depths[-1]
        self._hashes = num_trees * self.max_depth
        self._multipliers = (
            np.random.default_rng(0).integers(1 << 32, size=self._hashes) | 1
        )
        self._multipliers = self._multipliers.astype(np.uint32)

        # Log probability that one tree misses a match, by depth. Past max_depth a miss is assumed.
        depths = np.arange(1, self.max_depth + 1)
        self._log_miss = np.concatenate(
            [[-np.inf], np.log1p(-(threshold**depths)), [0]]
        )

        # The two-bit sketches of unequal MinHash values differ with probability 3/4.
        n, p = self._hashes, 0.75 * (1 - threshold)
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        self._max_disagreement = sum(
            prob < 1 - max_miss_rate / 10 for prob in binomial_cdf
        )

    def sign(self, shingles: np.ndarray) -> tuple[bytes, bytes]:
        """Return a shingle set's signature (16 bits per MinHash value) and sketch (two more bits)."""
        values = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(self._hashes, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = (
                self._multipliers[:, None] * values[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        sketch = np.packbits(np.stack([min_hashes & 2, min_hashes & 1], axis=1))
        return (min_hashes >> 2).astype(np.uint16).tobytes(), sketch.tobytes()

    def candidates(
        self, signatures: DataFrame, max_crowded_candidates: int = 3
    ) -> DataFrame:
        """Return candidate pairs as ``doc_id, other, is_crowded``.

        ``signatures`` holds ``doc_id, signature, sketch`` for distinct shingle sets. A crowded
        document gets only its top ``max_crowded_candidates`` candidates, plus a row whose
        ``other`` is null. Documents without candidates are omitted.
        """
        label_width = 2 * self.max_depth
        label_exprs = (
            f"concat(X'{tree:04X}', substring(signature, {tree * label_width + 1}, {label_width}))"
            for tree in range(self.trees)
        )
        explode_expr = f"explode(array({', '.join(label_exprs)})) AS label"
        pairs = (
            signatures.selectExpr("doc_id", "sketch", explode_expr)
            .repartitionByRange("label", "doc_id")
            .sortWithinPartitions("label", "doc_id")
            .mapInArrow(self._scan, _CANDIDATES_SCHEMA)
            .groupBy("doc_id", "other")
            .agg(
                F.max("agreement").alias("agreement"),
                F.sum("log_risk").alias("log_risk"),
            )
        )
        # No window skew: a document has at most a few rows per tree, however many others point to it.
        doc_window = Window.partitionBy("doc_id")
        max_log_risk = log(self.max_miss) - self.trees * float(
            self._log_miss[self.min_depth]
        )
        return (
            pairs.withColumn(
                "is_crowded", F.sum("log_risk").over(doc_window) > max_log_risk
            )
            .withColumn(
                "rank",
                row_number().over(doc_window.orderBy(desc("agreement"), "other")),
            )
            .filter(
                f"IF(other = doc_id, is_crowded, NOT is_crowded OR rank <= {max_crowded_candidates})"
            )
            .selectExpr("doc_id", "nullif(other, doc_id) AS other", "is_crowded")
        )

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate pairs per sorted batch. A document's miss risk is emitted as a self-pair."""
        column_names = ["doc_id", "other", "agreement", "log_risk"]
        for batch in filter(len, batches):
            ids = batch["doc_id"].to_numpy()
            labels = _to_matrix(batch["label"], np.uint16)
            sketches = _to_matrix(batch["sketch"], np.uint8)
            prefix_lengths = (
                np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1)
                - 1
            )
            depths = self._depths(prefix_lengths)
            pairs = [
                *self._neighbours(prefix_lengths, depths),
                *self._centres(prefix_lengths, sketches),
            ]
            left, right = np.concatenate(pairs, axis=1)
            distances = _sketch_distance(sketches[left], sketches[right])
            columns = [
                ids[left],
                ids[right],
                self._hashes - distances,
                np.zeros(len(left)),
            ]
            yield pa.record_batch(columns, column_names).filter(
                distances <= self._max_disagreement
            )
            log_risk = self._log_miss[depths] - self._log_miss[self.min_depth]
            yield pa.record_batch(
                [ids, ids, np.zeros_like(ids), log_risk], column_names
            ).filter(log_risk > 0)

    def _depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Compute each row's depth from the common prefix lengths of adjacent rows.

        Rows beyond the batch boundaries are unknown, so they are assumed to have equal labels.
        """
        window_size = self.reach + 1
        padded = np.pad(prefix_lengths, window_size, constant_values=self.max_depth)
        window_minima = sliding_window_view(padded, window_size).min(axis=1)
        shared_lengths = np.maximum(
            window_minima[:-window_size], window_minima[window_size:]
        )
        return np.maximum(shared_lengths + 1, self.min_depth)

    def _neighbours(
        self, prefix_lengths: np.ndarray, depths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Pair adjacent rows in a region, and each row with all that share its prefix to its depth."""
        shared_lengths = prefix_lengths
        for offset in range(1, self.reach + 1):
            required_depth = (
                self.min_depth
                if offset == 1
                else np.minimum(depths[:-offset], depths[offset:])
            )
            rows = np.flatnonzero(shared_lengths >= required_depth)
            yield np.stack([rows, rows + offset])
            yield np.stack([rows + offset, rows])
            shared_lengths = np.minimum(shared_lengths[:-1], prefix_lengths[offset:])

    def _centres(
        self, prefix_lengths: np.ndarray, sketches: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Pair the rows of a large region with the row nearest its centroid, their possible source."""
        bounds = np.flatnonzero(
            np.concatenate([[True], prefix_lengths < self.min_depth, [True]])
        )
        for region in np.flatnonzero(np.diff(bounds) >= _MIN_REGION_WITH_CENTRE):
            rows = np.arange(bounds[region], bounds[region + 1])
            centroid = np.packbits(
                np.unpackbits(sketches[rows], axis=1).mean(axis=0) > 0.5
            )
            centre = rows[_sketch_distance(sketches[rows], centroid).argmin()]
            yield np.stack([rows, np.full_like(rows, centre)])[:, rows != centre]
