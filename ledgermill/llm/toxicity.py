"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. A text is split into
short windows, and a window's *gain* is the number of bytes the toxic dictionary saves over the
ordinary one. The rates at which gains reach several thresholds are calibrated into a probability
on held-out examples.

Toxic text is mostly ordinary words, so training on each class's most frequent strings would give
two dictionaries that differ only by chance. Instead, each keeps its class's discriminative strings.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby, zip_longest
from math import log

import numpy as np
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    countDistinct,
    desc,
    explode,
    expr,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)
from xxhash import xxh32_hexdigest

from ledgermill.functions import named_columns
from ledgermill.llm.examples import sample_labelled_examples
from ledgermill.llm.near_duplicates import find_near_duplicates
from ledgermill.llm.texts import utf8_bytes, with_computed_columns
from ledgermill.session import materialize, temporary_scratch

# Words are split into pieces of up to 8 bytes. This keeps a window under 64 bytes, where zstandard
# starts entropy coding literals, which would add noise to the gains. Digits and symbols used to
# obfuscate letters count as part of the word.
_PIECE = re.compile(
    rb"[a-z0-9@$\x80-\xff][a-z0-9@$\x80-\xff*#%!]{0,7}(?<!!)|[*#%]{2,8}"
)
_PUNCTUATION = re.compile(r"[\x80-\xbf،؟। -⁯　-〃〈-〟]")
# Thai, Lao, Tibetan, Burmese, Khmer, pictographs, Japanese, Chinese and Korean.
_UNSPACED_SCRIPTS = re.compile(r"[฀-႟ក-៿☀-➿々-鿿가-힯\U0001f000-\U0003ffff]+")
_WINDOW_WORDS = 5
_WORD_START, _WORD_END = b"(<", b">"
_MIN_MATCH = 6
_MIN_LETTERS = _MIN_MATCH - len(_WORD_START)
# zstandard only compresses a block if that saves several bytes, which this padding guarantees.
_PADDING = bytes(12)

_GAIN_THRESHOLDS = np.arange(3, 10)
_PASSAGE_WINDOWS = 32
_FOLDS = 5
_MIN_LOG_LIKELIHOOD_RATIO = 7.0
_MIN_RATE_RATIO = 6
_TARGET_COVERAGE = 6
_RIDGE_PENALTY = 0.05
_NEWTON_STEPS = 30


def _segment_unspaced(run: re.Match) -> str:
    """Split unspaced text into character unigrams and bigrams, since a word may start anywhere.

    Tokens are hashed because the characters of one script share most of their bytes.
    """
    chars = run[0]
    tokens = [chars[start : start + n] for start in range(len(chars)) for n in (1, 2)][
        :-1
    ]
    return f" {' '.join(xxh32_hexdigest(token.encode()) for token in tokens)} "


def _split_into_pieces(text: bytes) -> list[bytes]:
    """Tokenise and lowercase text, splitting long words and repeating those too short to match."""
    if not text.isascii():
        normalised = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).lower()
        text = _UNSPACED_SCRIPTS.sub(
            _segment_unspaced, _PUNCTUATION.sub(" ", normalised)
        ).encode()
    return [
        piece if len(piece) >= _MIN_LETTERS else ((piece + b" ") * 3)[:_MIN_MATCH]
        for piece in _PIECE.findall(text.lower())
    ]


def _prefixes(strings: Iterable[bytes]) -> set[bytes]:
    return {
        string[:n] for string in strings for n in range(_MIN_LETTERS, len(string) + 1)
    }


def _extract_fragments(text: bytes) -> tuple:
    """Return the distinct prefixes of a text's pieces, used as candidate dictionary entries."""
    return (list(_prefixes({piece + _WORD_END for piece in _split_into_pieces(text)})),)


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the toxic and ordinary zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, text: bytes) -> np.ndarray:
        """Return the bytes the toxic dictionary saves over the ordinary one for every window."""
        piece_iterators = [iter(_split_into_pieces(text))] * _WINDOW_WORDS
        template = (
            _PADDING + (_WORD_START + b"%b" + _WORD_END) * _WINDOW_WORDS + _PADDING
        )
        windows = [
            template % words for words in zip_longest(*piece_iterators, fillvalue=b"")
        ]
        toxic_sizes, ordinary_sizes = (
            np.fromiter(
                map(len, map(compressor.compress, windows)), np.int64, len(windows)
            )
            for compressor in self._compressors
        )
        return ordinary_sizes - toxic_sizes

    def features(self, text: bytes) -> np.ndarray:
        """Return the log density of gains reaching each threshold, overall and in the peak passage."""
        hits = self.gains(text)[:, None] >= _GAIN_THRESHOLDS
        cumulative_hits = np.cumsum(
            np.pad(hits, ((_PASSAGE_WINDOWS + 1, 0), (0, 0))), axis=0
        )
        peak_density = (
            cumulative_hits[_PASSAGE_WINDOWS:] - cumulative_hits[:-_PASSAGE_WINDOWS]
        ).max(axis=0)
        overall_density = (
            cumulative_hits[-1] * _PASSAGE_WINDOWS / (len(hits) + _PASSAGE_WINDOWS / 4)
        )
        return np.log1p(np.concatenate([overall_density, peak_density]))

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        window_log = max(
            14, len(self.toxic).bit_length(), len(self.ordinary).bit_length()
        )
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=_MIN_MATCH,
            window_log=window_log,
            hash_log=window_log - 2,
            chain_log=window_log,
            search_log=5,
        )
        return [
            zstandard.ZstdCompressor(
                compression_params=parameters,
                dict_data=zstandard.ZstdCompressionDict(
                    content, zstandard.DICT_TYPE_RAWCONTENT
                ),
            )
            for content in (self.toxic, self.ordinary)
        ]

    def __reduce__(self) -> tuple:
        return Dictionaries, (self.toxic, self.ordinary)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and logistic regression weights, with the intercept last."""

    dictionaries: Dictionaries
    weights: np.ndarray

    def score(self, text: bytes) -> float:
        """Return the probability that a text is toxic."""
        return float(
            _sigmoid(np.append(self.dictionaries.features(text), 1) @ self.weights)
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _assign_folds(examples: DataFrame) -> DataFrame:
    """Add each example's near-duplicate cluster (``family``) and assign each cluster one ``fold``."""
    components = find_near_duplicates(examples.selectExpr("example AS doc_id", "text"))
    clusters = components.selectExpr(
        "doc_id AS example", "component_id AS family"
    ).distinct()
    return examples.join(broadcast(clusters), "example").withColumn(
        "fold", pmod("family", lit(_FOLDS))
    )


def _count_fragments(examples: DataFrame, train_sizes: list[list[int]]) -> DataFrame:
    """Compute fragment statistics per held-out fold (``blind_to``); ``_FOLDS`` holds nothing out.

    Each row has the toxic clusters containing the fragment (``holders``), the number of ``ordinary``
    ones, whether it skews toxic (``leans``) and its :func:`_log_likelihood_ratio` (``evidence``).
    """
    fold_counts_sql = ", ".join(
        f"count_if(label = 0 AND fold != {fold})" for fold in range(len(train_sizes))
    )
    n_ordinary, n_toxic = (
        lit(list(counts))[col("blind_to")] for counts in zip(*train_sizes)
    )
    toxic_count = size("holders").cast("bigint")
    ordinary_count = col("ordinary")
    log_likelihood_ratio = sum(
        when(
            n > 0,
            n
            * F.log(
                n / (toxic_count + ordinary_count) * (n_toxic + n_ordinary) / class_size
            ),
        ).otherwise(0)
        for n, class_size in ((toxic_count, n_toxic), (ordinary_count, n_ordinary))
    )
    counts = materialize(
        with_computed_columns(
            examples, "fragments array<binary>", _extract_fragments, "text"
        )
        .select("family", "fold", "label", explode("fragments").alias("fragment"))
        .distinct()
        .groupBy("fragment")
        .agg(
            *named_columns(
                holders="collect_list(IF(label = 1, family, NULL))",
                rest=f"array({fold_counts_sql})",
            )
        )
        .filter(f"size(holders) + rest[{_FOLDS}] > 1")
    )
    return (
        counts.selectExpr(
            "fragment", "holders", "posexplode(rest) AS (blind_to, ordinary)"
        )
        .withColumn(
            "holders", expr(f"filter(holders, h -> pmod(h, {_FOLDS}) != blind_to)")
        )
        .withColumn(
            "leans",
            toxic_count * n_ordinary > _MIN_RATE_RATIO * ordinary_count * n_toxic,
        )
        .withColumn("evidence", log_likelihood_ratio)
    )


def _log_likelihood_ratio(
    toxic_count: int, ordinary_count: int, toxic_prior: float
) -> float:
    """Return the log-likelihood ratio against a fragment occurring independently of class."""
    observed = (toxic_count, toxic_prior), (ordinary_count, 1 - toxic_prior)
    return sum(
        n * log(n / (toxic_count + ordinary_count) / prior)
        for n, prior in observed
        if n
    )


def _select_fragments(
    candidates: Iterable[Row], n_ordinary: int, n_toxic: int
) -> list[bytes]:
    """Greedily select discriminative fragments, strongest first, for under-covered clusters.

    This avoids selecting every word of a passage shared by several toxic texts.
    """
    toxic_prior = n_toxic / (n_toxic + n_ordinary)
    coverage = Counter()
    selected = []
    seen_prefixes = set()
    for row in candidates:
        n_under_covered = sum(
            coverage[cluster] < _TARGET_COVERAGE for cluster in row.holders
        )
        if (
            n_under_covered * n_ordinary > _MIN_RATE_RATIO * row.ordinary * n_toxic
            and _log_likelihood_ratio(n_under_covered, row.ordinary, toxic_prior)
            >= _MIN_LOG_LIKELIHOOD_RATIO
            and row.fragment not in seen_prefixes
        ):
            selected.append(row.fragment)
            seen_prefixes |= _prefixes([row.fragment])
            coverage.update(row.holders)
    return selected


def _train_dictionaries(examples: DataFrame) -> list[Dictionaries]:
    """Train a dictionary pair per held-out fold, followed by a final pair on all examples.

    All significant fragments are streamed, one partition at a time, as candidates for the toxic
    dictionary. The ordinary one gets all fragments that could be mistaken for the selected ones.
    """
    fold_sizes = np.zeros((_FOLDS + 1, 2), np.int64)
    cluster_counts = examples.groupBy("fold", "label").agg(countDistinct("family"))
    for fold, label, n in cluster_counts.collect():
        fold_sizes[fold, label] = n
    train_sizes = (fold_sizes.sum(axis=0) - fold_sizes).tolist()
    counts = _count_fragments(examples, train_sizes)
    toxic_candidates = counts.filter(
        f"leans AND evidence >= {_MIN_LOG_LIKELIHOOD_RATIO}"
    ).orderBy("blind_to", desc("evidence"), desc("fragment"))
    toxic_fragments = [[] for _ in train_sizes]
    ordinary_fragments = [[] for _ in train_sizes]
    for fold, rows in groupby(
        toxic_candidates.toLocalIterator(), lambda row: row.blind_to
    ):
        toxic_fragments[fold] = _select_fragments(rows, *train_sizes[fold])
    prefixes = examples.sparkSession.createDataFrame(
        [
            (fold, prefix)
            for fold, selected in enumerate(toxic_fragments)
            for prefix in _prefixes(selected)
        ],
        "blind_to int, fragment binary",
    )
    ordinary_candidates = counts.filter("NOT leans AND ordinary > 0").select(
        *prefixes.columns
    )
    for fold, fragment in sorted(
        ordinary_candidates.join(
            broadcast(prefixes), ordinary_candidates.columns
        ).collect()
    ):
        ordinary_fragments[fold].append(fragment)
    return [
        Dictionaries(*map(_build_dictionary_content, pair))
        for pair in zip(toxic_fragments, ordinary_fragments)
    ]


def _build_dictionary_content(fragments: Iterable[bytes]) -> bytes:
    padding = b"\n" * 8
    return (
        padding + b"\n".join(_WORD_START + fragment for fragment in fragments) + padding
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression by Newton's method. L2 keeps the weights finite on separable data."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(inputs @ weights)
        gradient = (
            inputs.T @ (sample_weights * (probabilities - labels))
            + _RIDGE_PENALTY * weights
        )
        weighted_variance = sample_weights * probabilities * (1 - probabilities)
        hessian = (inputs.T * weighted_variance) @ inputs + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 2000
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic`` as 0 or 1).

    At most ``max_examples`` full texts are sampled per class, and scores are corrected to the class
    priors of all labels. Duplicates and near-duplicates with the same label count once, and null
    labels are ignored. If either class has no examples, the dictionaries are empty and every text
    gets the same score, which is 0.5 if there are no examples at all.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    class_samples = [
        sample_labelled_examples(docs, doc_labels.filter(f"label = {n}"), max_examples)
        for n in (0, 1)
    ]
    with temporary_scratch(docs.sparkSession):
        examples = materialize(
            reduce(DataFrame.union, class_samples)
            .select(utf8_bytes("text").alias("text"), "label")
            .distinct()
            .withColumn("example", xxhash64("text"))
        )
        examples = _assign_folds(examples)
        *fold_dictionaries, dictionaries = _train_dictionaries(examples)

        def extract_features(text: bytes, fold: int) -> tuple:
            return (fold_dictionaries[fold].features(text),)

        features_df = with_computed_columns(
            examples, "features array<double>", extract_features, "text", "fold"
        )
        rows = sorted(
            features_df.select("example", "family", "label", "features").collect()
        )
    features = np.reshape(
        [row.features for row in rows], (len(rows), 2 * len(_GAIN_THRESHOLDS))
    )
    cluster_sizes = Counter((row.family, row.label) for row in rows)
    sample_weights = np.array(
        [1 / cluster_sizes[row.family, row.label] for row in rows]
    )
    weights = _calibrate(
        features, np.array([row.label for row in rows]), sample_weights
    )
    label_counts = doc_labels.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    ordinary_downsampling, toxic_downsampling = (
        max(1, count / max_examples) for count in label_counts
    )
    weights[-1] += log(toxic_downsampling / ordinary_downsampling)
    return ToxicityModel(dictionaries, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each row's full ``text``, in one pass without a shuffle.

    Scores depend only on the text, so duplicate rows get the same score. A null or empty text has
    no windows and scores the same as any text with no gain.
    """
    return with_computed_columns(
        docs, "score double", lambda text: (model.score(text),), utf8_bytes("text")
    )
