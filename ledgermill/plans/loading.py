"""Load staged rows into the detail tables, atomically per delivery.

A delivery is rejected for all its tables if it has a null in a required column, an unparseable date
or number, conflicting rows for one key, or a ledger account name that is too long. An accepted
delivery overwrites all postings and is upserted into the other tables.

Validation does not depend on stored data, and later deliveries take precedence over earlier ones,
so a backlog of any length needs only one validation pass and one write per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns
from ledgermill.functions.dates import is_in_days
from ledgermill.operators.conform import (
    cell_error_expr,
    conform,
    conform_records,
    record_error_expr,
    find_row_errors,
)
from ledgermill.operators.history import TableSource
from ledgermill.operators.merge import get_latest_records, upsert
from ledgermill.plans.run_log import FAILURE, SUCCESS, LogEntry, logged_step
from ledgermill.plans.supplied import record_pending_balances
from ledgermill.schema import (
    DELIVERIES,
    DETAIL,
    DETAIL_TABLES,
    STAGED_FEEDS,
    SUPPLIED_BALANCES,
    Table,
)
from ledgermill.sources.warehouse import ChangeSet, Warehouse


@dataclass(frozen=True, order=True)
class ValidationResult:
    """The validation outcome for one table in one delivery."""

    delivery: date
    table_name: str
    fault: str | None

    def __str__(self) -> str:
        return f"{self.table_name} of {self.delivery}: {self.fault or 'sound'}"


@dataclass(frozen=True)
class ValidatedLoad:
    """Validated deliveries: conformed ``rows`` per table and validation results in ``verdicts``."""

    rows: Mapping[Table, DataFrame]
    verdicts: Sequence[ValidationResult]

    @property
    def rejections(self) -> list[ValidationResult]:
        """One failed validation result per rejected delivery, in delivery order."""
        return sorted(
            {r.delivery: r for r in reversed(self.verdicts) if r.fault}.values()
        )

    def accepted(self, table: Table) -> list[date]:
        """Return the sorted dates of the accepted deliveries that include ``table``."""
        rejected_dates = {result.delivery for result in self.rejections}
        delivery_dates = {
            r.delivery for r in self.verdicts if r.table_name == table.name
        }
        return sorted(delivery_dates - rejected_dates)

    def winners(self, table: Table) -> DataFrame:
        """Return the accepted rows that are not superseded by a later delivery."""
        delivery_dates = (
            self.accepted(table) if table.key else self.accepted(table)[-1:]
        )
        df = (
            self.rows[table]
            .filter(is_in_days("delivery_date", delivery_dates))
            .drop("fault")
        )
        if len(delivery_dates) > 1:
            df = get_latest_records(df, table.key, "delivery_date")
        return df.drop("delivery_date")

    def preview(self, table: Table, stored_df: DataFrame) -> DataFrame:
        """Return the table as it would be after the load, without writing anything."""
        if not self.accepted(table):
            return stored_df
        return (
            upsert(stored_df, self.winners(table), table.key)
            if table.key
            else self.winners(table)
        )

    def apply(self, warehouse: Warehouse, changes: ChangeSet) -> None:
        """Add the writes for the accepted deliveries to the change set."""
        for table in filter(self.accepted, self.rows):
            write = changes.upsert if table.key else changes.replace
            write(table, self.winners(table))
            if table == SUPPLIED_BALANCES:
                record_pending_balances(warehouse, self.winners(table), changes)

    def counts(self, before: TableSource) -> DataFrame:
        """Return the load status and row counts for each delivery and table with staged rows.

        ``before`` provides the pre-load tables. A row is ``inserted`` if its key is neither stored
        nor in an earlier accepted delivery, and ``updated`` otherwise. Postings are always inserts.
        """
        flagged_dfs = []
        for table, df in self.rows.items():
            group_exprs = "delivery_date", f"'{table.name}' AS table_name"
            is_accepted = is_in_days("delivery_date", self.accepted(table))
            is_inserted = "false" if table.key else is_accepted
            flags = (
                f"{is_accepted} AS accepted",
                "true AS staged",
                f"{is_inserted} AS inserted",
            )
            flagged_dfs.append(df.selectExpr(*group_exprs, *flags))
            if table.key:
                new_keys_df = (
                    df.filter(is_accepted)
                    .groupBy(*table.key)
                    .agg(*named_columns(delivery_date="min(delivery_date)"))
                    .join(before.read(table), list(table.key), "left_anti")
                )
                flags = "true AS accepted", "false AS staged", "true AS inserted"
                flagged_dfs.append(new_keys_df.selectExpr(*group_exprs, *flags))
        return (
            reduce(DataFrame.unionByName, flagged_dfs)
            .groupBy("delivery_date", "table_name")
            .agg(
                *named_columns(
                    status=f"IF(bool_or(accepted), '{SUCCESS}', '{FAILURE}')",
                    staged_rows="count_if(staged)",
                    inserted="count_if(inserted)",
                    updated="count_if(staged AND accepted) - count_if(inserted)",
                )
            )
        )


def _collect_validation_results(
    dfs_by_table: Mapping[Table, DataFrame],
) -> list[ValidationResult]:
    """Validate all tables in one query, collecting only one row per table and delivery date."""
    error_dfs = (
        find_row_errors(df, table).selectExpr("*", f"'{table.name}' AS table_name")
        for table, df in dfs_by_table.items()
    )
    # Report an unclosed quote first, because it makes the following lines parse as malformed records.
    root_cause = (
        "coalesce(min(fault) FILTER (WHERE fault LIKE 'unclosed quote%'), min(fault))"
    )
    summary = f"concat({root_cause}, ' (faults: ', sum(count) FILTER (WHERE fault IS NOT NULL), ')')"
    results_df = (
        reduce(DataFrame.union, error_dfs)
        .groupBy("delivery_date", "table_name", "fault")
        .count()
        .groupBy("delivery_date", "table_name")
        .agg(*named_columns(fault=summary))
    )
    return sorted(ValidationResult(*row) for row in results_df.collect())


def validate_deliveries(
    source: TableSource, tables: Sequence[Table] = tuple(DELIVERIES)
) -> ValidatedLoad:
    """Validate the staged deliveries for ``tables``, deduplicating identical rows within each."""

    def conform_with_errors(staged_df: DataFrame, table: Table) -> DataFrame:
        return conform(
            staged_df, table, "delivery_date", f"{cell_error_expr(table)} AS fault"
        )

    conformed_dfs, validation_dfs = {}, {}
    for table in tables:
        staged_df = source.read(DELIVERIES[table])
        conformed_dfs[table] = conform_with_errors(staged_df.distinct(), table)
        # Duplicates are not errors in a keyless table, so validation skips the deduplication shuffle.
        validation_dfs[table] = (
            conformed_dfs[table] if table.key else conform_with_errors(staged_df, table)
        )
    return ValidatedLoad(conformed_dfs, _collect_validation_results(validation_dfs))


def validate_feeds(
    warehouse: Warehouse, tables: Sequence[Table] = DETAIL_TABLES
) -> ValidatedLoad:
    """Validate the staged feeds as one delivery dated today, rejecting it if a feed is missing."""
    today = date.today()
    conformed_dfs = {
        table: conform_records(
            warehouse.read_if_any(STAGED_FEEDS[table]),
            table,
            f"DATE'{today}' AS delivery_date",
            f"{record_error_expr(table)} AS fault",
        )
        for table in tables
    }
    errors = {
        result.table_name: result.fault
        for result in _collect_validation_results(conformed_dfs)
    }
    for table in tables:
        if not warehouse.has(STAGED_FEEDS[table]):
            errors[table.name] = "the feed is missing"
    return ValidatedLoad(
        conformed_dfs,
        [
            ValidationResult(today, table.name, errors.get(table.name))
            for table in tables
        ],
    )


def write_feeds(
    warehouse: Warehouse, tables: Sequence[Table] = DETAIL_TABLES
) -> ValidatedLoad:
    """Validate the staged feeds and write their detail tables atomically, leaving staging intact."""
    load = validate_feeds(warehouse, tables)
    if not load.rejections:
        with warehouse.changes() as changes:
            load.apply(warehouse, changes)
    return load


def load_feeds(
    warehouse: Warehouse, tables: Sequence[Table] = DETAIL_TABLES
) -> ValidatedLoad:
    """Load the staged feeds, log the outcome, and drop the staging tables unless rejected.

    The write is idempotent, so a load interrupted at any point can be retried.
    """
    # Open the cleanup change set before loading so the drop fails if records are staged concurrently.
    with warehouse.changes() as cleanup, logged_step(warehouse, DETAIL) as log_entries:
        load = write_feeds(warehouse, tables)
        log_entries += [
            LogEntry(DETAIL, r.table_name, FAILURE, r.fault) for r in load.rejections
        ]
        if not load.rejections:
            for table in tables:
                log_entries.append(LogEntry(DETAIL, table.name))
                cleanup.drop(STAGED_FEEDS[table])
    return load


def load_deliveries(
    warehouse: Warehouse, tables: Sequence[Table] = tuple(DELIVERIES)
) -> ValidatedLoad:
    """Load the backlog of staged deliveries for ``tables``, in delivery order.

    Accepted deliveries move from staging to the detail tables in one change set and are logged once
    per table. A rejected delivery stays in staging, is logged once and does not block later ones.
    """
    tables = [table for table in tables if warehouse.has(DELIVERIES[table])]
    if not tables:
        return ValidatedLoad({}, [])
    with logged_step(warehouse, DETAIL) as log_entries:
        with warehouse.changes() as changes:
            load = validate_deliveries(warehouse, tables)
            load.apply(warehouse, changes)
            for table in filter(load.accepted, tables):
                backlog_df = warehouse.read(DELIVERIES[table])
                is_accepted = is_in_days("delivery_date", load.accepted(table))
                changes.replace(
                    DELIVERIES[table], backlog_df.filter(f"NOT {is_accepted}")
                )
        for table in tables:
            log_entries += [
                LogEntry(DETAIL, table.name, message=str(day))
                for day in load.accepted(table)
            ]
        for rejection in load.rejections:
            message = f"{rejection.delivery}: {rejection.fault}"
            log_entries.append(LogEntry(DETAIL, rejection.table_name, FAILURE, message))
    return load
