"""Shingle-based Jaccard similarity for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgermill.llm.texts import ngram_hashes, ngrams, split_on_whitespace, hash_words


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: shingle sets with a Jaccard similarity of at least ``min_percent``.

    A shingle is ``shingle_words`` consecutive lower-cased words, or all the words of a shorter
    text. A text without words has no shingles and never matches.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingle hashes in ascending order."""
        word_hashes = hash_words(split_on_whitespace(text))
        if not len(word_hashes):
            return word_hashes
        hashes = np.sort(
            ngram_hashes(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def links(self, left_text: bytes, right_text: bytes) -> bool:
        """Return whether two texts are near duplicates, comparing exact shingles, not hashes."""
        left = self._shingles(left_text)
        right = self._shingles(right_text)
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = split_on_whitespace(text)
        return set(ngrams(words, min(self.shingle_words, len(words))))
