"""Rule-based quality filtering: remove non-prose lines, then flag documents that lost too much."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgermill.llm.texts import ngrams, utf8_bytes, with_computed_columns

# Phrases typical of links and buttons, and of legal and technical notices.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "our newsletter",
    "privacy policy",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_MENU_SEPARATORS = frozenset(["|", ">", ">>", "/", "::", "›", "·", "•"])
_SENTENCE_END = re.compile(r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]""")
_REPEATED_PUNCTUATION = re.compile(r"[!?][!?]+")
_LETTERS = re.compile(r"\w+")

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    clean_text string, removed_lines array<struct<line_no: int, rule: string>>, lost_share double
"""


def _count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, _SYMBOLS))


def _contains_phrase(line: str, phrases: tuple[str, ...]) -> bool:
    normalised = f" {' '.join(_LETTERS.findall(line.lower()))} "
    return any(f" {phrase} " in normalised for phrase in phrases)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by n-grams that occur more than once in the text."""
    word_ngrams = list(ngrams(words, _REPEAT_WINDOW))
    counts = Counter(word_ngrams)
    if len(counts) == len(word_ngrams):
        return 0
    is_repeated = [counts[ngram] > 1 for ngram in word_ngrams]
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW))))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    Attributes:
        max_separator_share: Maximum fraction of a line's words that are menu separators like ``|``.
        max_link_words: Maximum word count for a line with a navigation phrase to count as a link.
        max_notice_words: Maximum word count for a line with a boilerplate phrase to count as a
            notice.
        max_symbol_share: Maximum fraction of a line's characters that are in ``#*$%&|<>``.
        max_shouted_share: Maximum punctuation runs, such as ``!!`` or ``?!``, per word in a line.
        max_lost_share: Maximum fraction of a document's characters that are in removed lines.
        min_words: Minimum word count of a document before cleaning.
        max_repeat_percent: Maximum percentage of those words covered by repeated n-grams.
    """

    max_separator_share: float = 0.2
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    max_link_words: int = 5
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_words: int = 25
    max_symbol_share: float = 0.1
    max_shouted_share: float = 0.2
    max_lost_share: float = 0.35
    min_words: int = 10
    max_repeat_percent: int = 20

    def broken_by(self, line: str) -> str | None:
        """Return the first rule the line violates, or None if it passes or is blank."""
        words = line.split()
        if not words:
            return None
        if sum(
            map(_MENU_SEPARATORS.__contains__, words)
        ) > self.max_separator_share * len(words):
            return "navigation"
        if len(words) <= self.max_link_words and _contains_phrase(
            line, self.navigation_phrases
        ):
            return "navigation"
        if len(words) <= self.max_notice_words and _contains_phrase(
            line, self.boilerplate_phrases
        ):
            return "boilerplate"
        if (
            not _SENTENCE_END.search(line)
            or _count_symbols(line.encode()) > self.max_symbol_share * len(line)
            or len(_REPEATED_PUNCTUATION.findall(line))
            > self.max_shouted_share * len(words)
        ):
            return "punctuation"
        return None

    def measure(self, text: bytes) -> tuple:
        """Return raw-text metrics and line-cleaning results, in ``_METRICS_SCHEMA`` order."""
        words = text.split()
        non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
        lines = text.decode(errors="replace").split("\n")
        violations = [self.broken_by(line) for line in lines]
        removed_chars = sum(len(line) for line, rule in zip(lines, violations) if rule)
        return (
            len(words),
            len(b"".join(words).decode(errors="replace")),
            _count_symbols(text),
            len(non_blank_lines) - len(set(non_blank_lines)),
            _count_repeated_words(words),
            "\n".join(line for line, rule in zip(lines, violations) if not rule),
            [(line_no, rule) for line_no, rule in enumerate(violations) if rule],
            removed_chars / max(1, sum(map(len, lines))),
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each row's ``text`` line by line and flag whether the document passes the filter.

    A line is removed if it is a menu or link (``navigation``), is a short notice (``boilerplate``),
    or has no sentence terminator, too many symbols or too much repeated punctuation
    (``punctuation``). Adds:

    * ``clean_text``, ``removed_lines`` (zero-based line number and rule) and ``lost_share``;
    * raw-text metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
      lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by 5-grams that
      occur more than once);
    * ``base_failed``: the document has too few words or too many repeated words;
    * ``kept``: ``base_failed`` is false and ``lost_share`` is within the threshold.

    Each row is evaluated independently and in full, in one pass without a shuffle, so duplicate
    rows get identical results. Null text is treated as empty: it has no words and is not kept.
    """
    metrics_df = with_computed_columns(
        docs, _METRICS_SCHEMA, rules.measure, utf8_bytes("text")
    )
    word_count = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    failed = (word_count < rules.min_words) | too_repetitive
    return metrics_df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (col("lost_share") <= rules.max_lost_share),
        }
    )
