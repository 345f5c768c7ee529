"""Helpers for applying Python functions to Arrow batches of text and hashing words and n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

_SLICE_BYTES = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)


def utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def _slice_batch(batch: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about 1 MB, since Python objects use far more memory than Arrow data."""
    if len(batch) <= 1 or batch.nbytes <= _SLICE_BYTES:
        yield batch
    else:
        yield from _slice_batch(batch[: len(batch) // 2])
        yield from _slice_batch(batch[len(batch) // 2 :])


def _to_python_values(column: pa.Array) -> Sequence:
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def with_computed_columns(
    df: DataFrame, schema: str, function: Callable[..., tuple], *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``function`` to each row's ``inputs``.

    Only the inputs are sent to Python, with integer arrays passed as NumPy arrays. Existing columns
    with the same names as the new ones are replaced.
    """
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _slice_batch(batch):
                arguments = [_to_python_values(column) for column in chunk.flatten()]
                yield pa.array(list(map(function, *arguments)), arrow_type)

    columns = (col(column) if isinstance(column, str) else column for column in inputs)
    aliased_inputs = [column.alias(f"input_{n}") for n, column in enumerate(columns)]
    # The explode stops Spark from evaluating the UDF again for a filter on its results.
    result_expr = explode(array(compute(struct(*aliased_inputs))))
    result_col = unique_column_name(df, "computed")
    computed = df.withColumn(result_col, result_expr).drop(*result_type.names)
    return computed.select("*", f"{result_col}.*").drop(result_col)


def split_on_whitespace(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def split_alphanumeric(text: bytes) -> list[bytes]:
    """Split into runs of ASCII letters, digits and non-ASCII characters, lowercasing A to Z."""
    return text.lower().translate(_PUNCTUATION_TO_SPACE).split()


def ngrams(words: Sequence[bytes], n: int) -> Iterator[tuple[bytes, ...]]:
    """Return an iterator over the word n-grams, in order."""
    return zip(*(words[start:] for start in range(n)))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash of each n-gram."""
    count = max(0, len(hashes) - n + 1)
    result = np.zeros(count, np.uint64)
    for start in range(n):
        result += hashes[start : start + count]
        result *= _ODD_MULTIPLIER
    return result
