"""Chart of accounts lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgermill.operators.history import History
from ledgermill.operators.intervals import END, START
from ledgermill.operators.sizing import estimate_size_bytes


def build_chart_history(chart_df: DataFrame) -> History:
    """Build a chart of accounts history keyed by ``ledger_code``, the account number prefix.

    An entry is valid from its start date until the next entry for the same code starts.
    ``end_date`` is ignored because accounts remain open after their chart entry expires.
    """
    next_start = (
        "lead(start_date) OVER (PARTITION BY ledger_account ORDER BY start_date)"
    )
    versions = chart_df.selectExpr(
        "*",
        "string(ledger_account) AS ledger_code",
        f"start_date AS {START}",
        f"coalesce({next_start} - 1, DATE'{date.max}') AS {END}",
    )
    return History(versions, "ledger_code", estimate_size_bytes(chart_df))
