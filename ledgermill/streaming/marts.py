"""Streaming jobs that incrementally aggregate postings into marts.

Sums are exact, so results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ledgermill.functions import named_columns
from ledgermill.functions.accounts import debit_sign, signed_amount
from ledgermill.functions.money import to_exact_decimal, exact_sum_or_zero, total
from ledgermill.operators.history import Dimensions, History
from ledgermill.operators.legs import posting_legs
from ledgermill.operators.sizing import estimate_input_bytes
from ledgermill.operators.turnover import daily_turnover
from ledgermill.period import Period
from ledgermill.schema import (
    ACCOUNTS,
    MART,
    SUPPLIED_BALANCES,
    TOTAL,
    TURNOVER,
    TURNOVER_MEASURES,
    Field,
    Table,
)
from ledgermill.sources.warehouse import ChangeSet, Warehouse, distinct_days
from ledgermill.streaming.sink import start_stream

# Balances as of the last compaction, and the movements since. Read both via ``current_balances``.
COMPACTED_BALANCES = Table(
    MART,
    "current_balances",
    (
        Field("account_rk", "bigint"),
        Field("sign", "int"),
        Field("balance_out", TOTAL),
        Field("legs", "bigint"),
        Field("last_posting_date", "date"),
    ),
    key=("account_rk",),
)
RECENT_MOVEMENTS = Table(
    MART,
    "recent_movements",
    (
        Field("account_rk", "bigint"),
        Field("net_debit", TOTAL),
        Field("new_legs", "bigint"),
        Field("newest_date", "date"),
    ),
)

_MAX_MOVEMENT_FOLDERS = 64


def _merge_turnover(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Sum stored and incoming turnover by key. A measure is null only if both sides are null.

    ``arrived`` is already partitioned by the join key, so the join shuffles only the stored rows.
    """
    renames = {measure: f"added_{measure}" for measure in TURNOVER_MEASURES}
    sum_exprs = {
        old: f"coalesce({old} + {new}, {old}, {new})" for old, new in renames.items()
    }
    joined_df = stored.join(
        arrived.withColumnsRenamed(renames), list(TURNOVER.key), "full"
    )
    return joined_df.select(*TURNOVER.key, *named_columns(**sum_exprs))


def maintain_turnover(
    warehouse: Warehouse, postings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge streamed postings into the turnover mart. A late posting rewrites only its partition.

    Finding a batch's dates takes an extra scan. The first batch, which contains the whole backlog,
    has no stored partitions to prune and is scanned only once.
    """

    def process_batch(batch_df: DataFrame, changes: ChangeSet) -> None:
        if not warehouse.days(TURNOVER):
            non_null_date = expr(
                "coalesce(oper_date, raise_error('a posting has no oper_date'))"
            )
            checked_df = batch_df.withColumn("oper_date", non_null_date)
            turnover_df = daily_turnover(checked_df, Dimensions.read_from(warehouse))
            changes.merge(TURNOVER, turnover_df, _merge_turnover)
        elif days := distinct_days(batch_df, "oper_date"):
            period = Period(min(days), max(days))
            turnover_df = daily_turnover(
                batch_df, Dimensions.read_from(warehouse), period
            )
            changes.merge(TURNOVER, turnover_df, _merge_turnover, days)

    return start_stream(warehouse, "turnover", postings, process_batch, interval)


def _opening_state(warehouse: Warehouse, opening_day: date) -> DataFrame:
    """Build the initial state from the supplied balances of known accounts on ``opening_day``."""
    accounts = History.of_accounts(warehouse.read(ACCOUNTS)).newest()
    return (
        warehouse.read(SUPPLIED_BALANCES, [opening_day])
        .join(accounts, "account_rk")
        .selectExpr(
            "account_rk",
            f"{debit_sign('char_type')} AS sign",
            f"{to_exact_decimal('balance_out')} AS balance_out",
            "0L AS legs",
            "CAST(NULL AS date) AS last_posting_date",
        )
    )


def _sum_by_account(movements: DataFrame) -> DataFrame:
    agg_exprs = named_columns(
        net_debit=total("net_debit"),
        new_legs="sum(new_legs)",
        newest_date="max(newest_date)",
    )
    return movements.groupBy("account_rk").agg(*agg_exprs)


def current_balances(warehouse: Warehouse) -> DataFrame:
    """Return the balances from :func:`maintain_current_balances` with recent movements applied."""
    movements = _sum_by_account(warehouse.read_if_any(RECENT_MOVEMENTS))
    return (
        warehouse.read(COMPACTED_BALANCES)
        .join(movements, "account_rk", "left")
        .selectExpr(
            "account_rk",
            "sign",
            f"balance_out + coalesce({signed_amount('net_debit', 'sign')}, 0) AS balance_out",
            "legs + coalesce(new_legs, 0) AS legs",
            "greatest(last_posting_date, newest_date) AS last_posting_date",
        )
    )


def maintain_current_balances(
    warehouse: Warehouse,
    postings: DataFrame,
    opening_day: date,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update each account's ``opening_day`` balance with all later postings.

    Each batch only appends its movements. They are compacted into the balances once they reach the
    size of the balance table, which keeps write amplification bounded.
    """
    if not warehouse.has(COMPACTED_BALANCES):
        with warehouse.changes() as changes:
            changes.create(COMPACTED_BALANCES, _opening_state(warehouse, opening_day))

    def process_batch(batch_df: DataFrame, changes: ChangeSet) -> None:
        agg_exprs = named_columns(
            net_debit=exact_sum_or_zero("debet - credit"),
            new_legs="count(*)",
            newest_date="max(oper_date)",
        )
        legs = posting_legs(batch_df.filter(f"oper_date > DATE'{opening_day}'"))
        movements = warehouse.read_if_any(RECENT_MOVEMENTS)
        if estimate_input_bytes(movements) >= estimate_input_bytes(
            warehouse.read(COMPACTED_BALANCES)
        ):
            changes.replace(COMPACTED_BALANCES, current_balances(warehouse))
            changes.drop(RECENT_MOVEMENTS)
        elif warehouse.folder_count(RECENT_MOVEMENTS) >= _MAX_MOVEMENT_FOLDERS:
            changes.replace(RECENT_MOVEMENTS, _sum_by_account(movements))
        changes.append(RECENT_MOVEMENTS, legs.groupBy("account_rk").agg(*agg_exprs))

    return start_stream(
        warehouse, "current_balances", postings, process_batch, interval
    )
