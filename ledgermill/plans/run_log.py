"""Audit log that records when each table or mart day was written, and any failures."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timezone

import pyarrow as pa

from ledgermill.period import Period
from ledgermill.schema import RUN_LOG, Table
from ledgermill.sources.warehouse import Warehouse, distinct_days

# Downstream consumers expect these exact spellings, including "SUCCES".
SUCCESS, FAILURE = "SUCCES", "FAILURE"

MAX_MESSAGE_LENGTH = 255


@dataclass(frozen=True)
class LogEntry:
    """A run log row without its start and end timestamps."""

    layer: str
    table_name: str | None
    status: str = SUCCESS
    message: str | None = None


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _append_entries(
    warehouse: Warehouse, entries: Sequence[LogEntry], started_at: datetime
) -> None:
    if not entries:
        return
    ended_at = max(started_at, _now())
    rows = [
        {
            "schema_name": entry.layer,
            "table_name": entry.table_name,
            "status": entry.status,
            "message": entry.message and entry.message[:MAX_MESSAGE_LENGTH],
            "start_etl": started_at,
            "end_etl": ended_at,
        }
        for entry in entries
    ]
    log_df = warehouse.spark.createDataFrame(pa.Table.from_pylist(rows), RUN_LOG.ddl)
    with warehouse.changes() as changes:
        changes.append(RUN_LOG, log_df.coalesce(1))


@contextmanager
def logged_step(
    warehouse: Warehouse, layer: str, table_name: str | None = None
) -> Iterator[list[LogEntry]]:
    """Time a step and, on success, log the entries it added to the yielded list.

    If the step raises, log a single FAILURE row with the error message instead and re-raise.
    """
    started_at = _now()
    entries: list[LogEntry] = []
    try:
        yield entries
    except Exception as error:
        _append_entries(
            warehouse, [LogEntry(layer, table_name, FAILURE, str(error))], started_at
        )
        raise
    _append_entries(warehouse, entries, started_at)


@contextmanager
def logged_days(warehouse: Warehouse, mart: Table, period: Period) -> Iterator[None]:
    """Log a mart load. On success, write one entry per day, with the date as the message."""
    with logged_step(warehouse, mart.layer, mart.name) as entries:
        yield
        entries += [
            LogEntry(mart.layer, mart.name, message=day.isoformat())
            for day in period.days
        ]


def get_completed_days(warehouse: Warehouse, mart: Table) -> set[date]:
    """Return the days for which the mart has a success entry in the run log."""
    successes = (
        warehouse.read(RUN_LOG)
        .filter(f"table_name = '{mart.name}' AND status = '{SUCCESS}'")
        .selectExpr("try_cast(message AS date) AS day")
    )
    return set(distinct_days(successes, "day")) - {None}


def get_remaining_period(
    warehouse: Warehouse, mart: Table, period: Period
) -> Period | None:
    """Return the period from its first day without a success entry, or None if it is complete."""
    missing_days = set(period.days) - get_completed_days(warehouse, mart)
    return Period(min(missing_days), period.last) if missing_days else None
