"""Scalar and aggregate SQL expression builders for the ledger.

Each function takes and returns SQL expression strings, using only Spark built-in functions.
The results work in ``selectExpr``, ``where``, ``expr`` and ``spark.sql``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for ``select`` and ``agg``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]
