"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ÉCOLE École\xa0école İ 日本語のテキスト。 \U0001f600\x00 x_y a-b",
    "Same line.\nSame line.\n \n \nSame line.\r\n",
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with at most three partitions from a DDL schema and rows."""
    names = [column.split()[0] for column in schema.split(",")]
    columns = list(zip(*rows)) or [[]] * len(names)
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "double": pa.float64(),
    }
    column_types = [arrow_types[column.split()[1]] for column in schema.split(",")]
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns, column_types)), names)
    ).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to the literal 'mine'."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "odd.name")))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate random words of 3 to 7 characters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)]


def random_sentence(rng: random.Random, n_words: int) -> str:
    """Generate a capitalised sentence of random words, ending in a full stop."""
    return " ".join(random_words(rng, n_words)).capitalize() + "."


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> str:
    """Return the words as text after random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice(
            [[], random_words(rng, 1), [edited[index], *random_words(rng, 1)]]
        )
    return " ".join(edited)
