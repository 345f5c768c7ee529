"""Streaming ingestion of raw rows.

Invalid rows are quarantined with their error and do not block valid rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ledgermill.functions import named_columns
from ledgermill.functions.dates import is_in_days
from ledgermill.functions.money import exact_sum_or_zero
from ledgermill.operators.conform import (
    cell_error_expr,
    conform,
    conform_records,
    record_error_expr,
)
from ledgermill.operators.joins import lookup_join
from ledgermill.plans.staging import Offer
from ledgermill.plans.supplied import record_pending_balances
from ledgermill.schema import (
    DELIVERIES,
    DETAIL,
    LOGS,
    POSTINGS,
    STAGED_FEEDS,
    SUPPLIED_BALANCES,
    TOTAL,
    Field,
    Table,
)
from ledgermill.session import materialize_and_aggregate
from ledgermill.sources.feed_folder import number_lines
from ledgermill.sources.warehouse import ChangeSet, Warehouse, distinct_days
from ledgermill.streaming.sink import start_stream

_DELIVERY_DATE = Field("delivery_date", "date")

FILE_TOTALS = Table(
    LOGS,
    "posting_file_totals",
    (
        Field("file_id", "bigint"),
        Field("oper_date", "date"),
        Field("postings", "bigint"),
        Field("credit_amount", TOTAL),
        Field("debet_amount", TOTAL),
    ),
    key=("file_id", "oper_date"),
)

# ``written_date`` is the raw date string, which is part of the deduplication key.
DELIVERED_POSTINGS = Table(
    DETAIL,
    "delivered_postings",
    (*POSTINGS.fields, _DELIVERY_DATE, Field("written_date", "string")),
    day="delivery_date",
)

# The same table as ``SUPPLIED_BALANCES``, with each row's latest delivery date added to the schema.
CORRECTED_BALANCES = replace(
    SUPPLIED_BALANCES, fields=(*SUPPLIED_BALANCES.fields, _DELIVERY_DATE)
)


def set_aside_table(staging: Table) -> Table:
    """Return the quarantine table for a staging table, with an extra ``fault`` error column."""
    fields = (*staging.fields, Field("fault", "string"))
    return replace(staging, name=f"{staging.name}_set_aside", fields=fields)


_STREAM_STAGING_TABLES = (
    STAGED_FEEDS[POSTINGS],
    DELIVERIES[POSTINGS],
    DELIVERIES[SUPPLIED_BALANCES],
)

# Append-only tables written by these streams. Each append adds one folder.
APPENDED_TABLES = (FILE_TOTALS, *map(set_aside_table, _STREAM_STAGING_TABLES))


def _quarantine_invalid_rows(
    df: DataFrame, error_expr: str, staging: Table, changes: ChangeSet
) -> DataFrame:
    """Append any invalid rows to the quarantine table and return the materialized valid rows."""
    checked_df, error_count = materialize_and_aggregate(
        df.selectExpr("*", f"{error_expr} AS fault"), "count(fault)"
    )
    if error_count:
        changes.append(set_aside_table(staging), checked_df.filter("fault IS NOT NULL"))
    return checked_df.filter("fault IS NULL").drop("fault")


def stage_posting_files(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stage each incoming posting file once and maintain control totals per file and date.

    ``lines`` is a stream of feed lines, or a landing folder stream from ``stream_feed_folder``.
    All lines of a file must arrive in the same micro-batch.
    """
    staging = STAGED_FEEDS[POSTINGS]

    def process_batch(batch_df: DataFrame, changes: ChangeSet) -> None:
        numbered_df = (
            batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        )
        incoming = Offer(warehouse, numbered_df, [POSTINGS])
        if not incoming.tables:
            return
        incoming.consume(changes)
        if incoming.has_known_ids:
            stored_totals_df = warehouse.read_if_any(FILE_TOTALS)
            changes.replace(
                FILE_TOTALS,
                stored_totals_df.join(incoming.files, "file_id", "left_anti"),
            )
        valid_df = _quarantine_invalid_rows(
            incoming.records(strict=False),
            record_error_expr(POSTINGS),
            staging,
            changes,
        )
        agg_exprs = named_columns(
            postings="count(*)",
            credit_amount=exact_sum_or_zero("credit_amount"),
            debet_amount=exact_sum_or_zero("debet_amount"),
        )
        typed_df = conform_records(valid_df, POSTINGS, "file_id")
        changes.append(staging, valid_df)
        changes.append(FILE_TOTALS, typed_df.groupBy(*FILE_TOTALS.key).agg(*agg_exprs))

    return start_stream(warehouse, "posting_files", lines, process_batch, interval)


def deduplicate_postings(
    warehouse: Warehouse, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct staged posting once, no matter how late a duplicate arrives.

    A duplicate has the same dates as its original, so only stored rows for the batch's delivery
    and operation dates are read. These are prefiltered by row hash before the full-row anti join.
    """
    table = DELIVERED_POSTINGS
    join_condition = " AND ".join(
        f"arrived.{column} <=> seen.{column}" for column in table.columns
    )
    row_hash = f"xxhash64({', '.join(table.columns)}) AS hash"

    def process_batch(batch_df: DataFrame, changes: ChangeSet) -> None:
        valid_df = _quarantine_invalid_rows(
            batch_df, cell_error_expr(POSTINGS), DELIVERIES[POSTINGS], changes
        )
        typed_df = conform(
            valid_df.distinct(), POSTINGS, "delivery_date", "oper_date AS written_date"
        )
        incoming_df, (delivery_dates, oper_dates) = materialize_and_aggregate(
            typed_df, "array(collect_set(delivery_date), collect_set(oper_date))"
        )
        stored_df = warehouse.read_if_any(table, delivery_dates).filter(
            is_in_days("oper_date", oper_dates)
        )
        hashes_df = incoming_df.selectExpr(row_hash)
        candidates_df = lookup_join(
            stored_df.selectExpr("*", row_hash),
            hashes_df,
            ["hash"],
            "left_semi",
            skewed=False,
        )
        new_df = incoming_df.alias("arrived").join(
            candidates_df.alias("seen"), expr(join_condition), "left_anti"
        )
        changes.append(table, new_df)

    return start_stream(
        warehouse, "delivered_postings", staged, process_batch, interval
    )


def _get_latest_balances(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the row with the latest delivery date for each key.

    Ties are broken by highest balance, then highest currency key. Nulls sort lowest.
    """
    latest_expr = "max(struct(delivery_date, balance_out, currency_rk))"
    return (
        stored.unionByName(corrections)
        .groupBy(*SUPPLIED_BALANCES.key)
        .agg(*named_columns(winner=latest_expr))
        .select(*SUPPLIED_BALANCES.key, "winner.*")
    )


def correct_balances(
    warehouse: Warehouse, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert staged balances, keeping the latest delivery per key regardless of arrival order."""

    def process_batch(batch_df: DataFrame, changes: ChangeSet) -> None:
        staging = DELIVERIES[SUPPLIED_BALANCES]
        valid_df = _quarantine_invalid_rows(
            batch_df, cell_error_expr(SUPPLIED_BALANCES), staging, changes
        )
        corrections = conform(valid_df, SUPPLIED_BALANCES, "delivery_date")
        days = distinct_days(corrections, "on_date")
        changes.merge(CORRECTED_BALANCES, corrections, _get_latest_balances, days)
        latest_df = _get_latest_balances(
            warehouse.read(CORRECTED_BALANCES, days), corrections
        )
        record_pending_balances(warehouse, latest_df, changes)

    return start_stream(
        warehouse, "balance_corrections", staged, process_batch, interval
    )
