"""SentencePiece byte-pair encoding (BPE) and decoding, using dynamic programming to encode.

A sequence of pieces is a text's encoding if and only if every adjacent pair is *compatible*:
running BPE on their concatenation yields the same two pieces. Each prefix of a word therefore has
one possible last token, the piece that ends there and is compatible with the last token of the
preceding prefix. An Aho-Corasick automaton finds the pieces that end at each position, and the
token ids are recovered by backtracking.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence, Sized
from functools import cached_property
from itertools import groupby, pairwise
from math import inf

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from ledgermill.llm.texts import utf8_bytes, with_computed_columns

_SPACE_MARK = "▁"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHE_KEY_LENGTH = 32

# Probe text that any Unicode or whitespace normalisation would change.
_NORMALISER_PROBE = " Ａ  ﬁ\tx\n"


def _pack_ids(*ids: int) -> bytes:
    return np.array(ids, np.int32).tobytes()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


class _BoundedCache(dict):
    """Memoisation cache that stores only short keys and is cleared when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: Sized):
        value = self._function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class PieceModel:
    """A SentencePiece vocabulary with a standalone encoder and decoder.

    The model must be a BPE model with byte fallback, a dummy prefix, no normalisation and no
    pieces that span words; otherwise ValueError is raised. The model file is read only at
    construction, and each task builds the automaton lazily.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.begin_id = model.bos_id()
        self.end_id = model.eos_id()
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        self._surfaces: list[bytes] = []
        for token in range(model.get_piece_size()):
            piece = model.id_to_piece(token).replace(_SPACE_MARK, " ")
            if model.is_byte(token):
                surface = bytes.fromhex(piece[3:5])
                self._byte_ids[surface[0]] = token
            elif model.is_control(token) or model.is_unknown(token):
                surface = model.decode([token]).encode()
            else:
                surface = piece.encode()
                self._ids[piece], self._scores[piece] = token, model.get_score(token)
            self._surfaces.append(surface)
        self._word_starts = {
            token for piece, token in self._ids.items() if piece[0] == " "
        }
        normalised = model.normalize(_NORMALISER_PROBE).replace(_SPACE_MARK, " ")
        if (
            len(self._byte_ids) != 256
            or normalised != f" {_NORMALISER_PROBE}"
            or any(" " in piece.lstrip(" ") for piece in self._ids)
            or not all(score.is_integer() for score in self._scores.values())
        ):
            raise ValueError(
                f"{model_file} is not a plain byte-pair model with byte fallback"
            )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids, without BOS or EOS tokens."""
        words = (
            self._word_pattern.findall(" " + text.replace(_SPACE_MARK, " "))
            if text
            else []
        )
        return np.frombuffer(
            b"".join(map(self._known_words.__getitem__, words)), np.int32
        )

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids, skipping control tokens and replacing each invalid byte with U+FFFD."""
        surfaces = self._surfaces
        segments = groupby(map(surfaces.__getitem__, ids), bool)
        text = "".join(_decode_utf8(b"".join(segment)) for _, segment in segments)
        first_token = next((token for token in ids if surfaces[token]), None)
        return text[1:] if first_token in self._word_starts else text

    def _word_ids(self, word: str) -> bytes:
        # A prefix's last token defaults to its last character when no longer piece is compatible.
        last_token = list(word)
        is_compatible = self._known_pairs
        resolved_end = -1
        for end, piece in self._automaton.iter(word):
            if end != resolved_end:
                prev_end = end - len(piece)
                if prev_end < 0 or is_compatible[last_token[prev_end], piece]:
                    last_token[end], resolved_end = piece, end
        piece_ids = self._known_pieces
        reversed_ids = []
        end = len(word) - 1
        while end >= 0:
            piece = last_token[end]
            reversed_ids.append(piece_ids[piece])
            end -= len(piece)
        return b"".join(reversed_ids[::-1])

    def _piece_ids(self, piece: str) -> bytes:
        """Return a piece's packed id, or byte fallback ids for an out-of-vocabulary character."""
        if piece in self._ids:
            return _pack_ids(self._ids[piece])
        return _pack_ids(*(self._byte_ids[byte] for byte in piece.encode()))

    def _compatible(self, pair: tuple[str, str]) -> bool:
        """Replay both pieces' merges and check that no merge across their boundary takes priority.

        Score ties are broken in favour of the leftmost merge.
        """
        left_steps, right_steps = (iter(self._known_steps[piece]) for piece in pair)
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    def _steps(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, best merge score) for each BPE step of a piece."""
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton matching the multi-character pieces reachable by BPE merges."""
        automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1 and self._known_steps[piece][-1][0] == piece:
                automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _word_pattern(self) -> re.Pattern:
        """Pre-tokenizer regex that splits text at boundaries no piece can span.

        These fall before spaces, and before punctuation that follows a letter.
        """
        bigrams = {
            bigram for piece in self._ids for bigram in pairwise(piece.lstrip(" "))
        }
        punctuation = {".", ","}
        while (
            preceding := {left for left, right in bigrams if right in punctuation}
            - punctuation
        ):
            punctuation |= preceding
        char_class = re.escape("".join(sorted(punctuation)))
        return re.compile(f" *+[{char_class}]*+[^ {char_class}]*+")

    @cached_property
    def _known_steps(self) -> _BoundedCache:
        return _BoundedCache(self._steps)

    @cached_property
    def _known_pairs(self) -> _BoundedCache:
        return _BoundedCache(self._compatible)

    @cached_property
    def _known_pieces(self) -> _BoundedCache:
        return _BoundedCache(self._piece_ids)

    @cached_property
    def _known_words(self) -> _BoundedCache:
        return _BoundedCache(self._word_ids)

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling so that tasks receive only the vocabulary."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }


def encode_texts(
    docs: DataFrame, model: PieceModel, add_begin: bool = False, add_end: bool = True
) -> DataFrame:
    """Tokenize each row's full ``text`` into an ``ids`` column, in one pass without a shuffle.

    Null text is treated as empty and yields only the requested BOS and EOS tokens. Runtime is
    linear in text length, even for text without spaces. Duplicate rows get identical ids.
    """
    bos_ids = np.array([model.begin_id] * add_begin, np.int32)
    eos_ids = np.array([model.end_id] * add_end, np.int32)

    def encode(text: bytes) -> tuple:
        return (
            np.concatenate(
                [bos_ids, model.encode(text.decode(errors="replace")), eos_ids]
            ),
        )

    return with_computed_columns(docs, "ids array<int>", encode, utf8_bytes("text"))


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. Null ``ids`` yield an empty string."""

    def decode(ids: np.ndarray | None) -> tuple:
        return ("" if ids is None else model.decode(ids.tolist()),)

    return with_computed_columns(df, "decoded string", decode, "ids")
