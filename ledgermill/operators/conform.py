"""Validate staged rows and conform them to the detail table schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgermill.functions.dates import parse_date
from ledgermill.schema import Field, Table


@dataclass(frozen=True)
class CellRule:
    """A validation rule for a staged cell. ``broken`` is the SQL predicate for a violation."""

    column: str
    name: str
    broken: str
    rejects_load: bool = True


def _parsed_date(column: str) -> str:
    """Return the name of the feed column that holds the date parsed during staging."""
    return f"{column}_read"


def build_cell_rules(
    table: Table, day_of: Callable[[str], str] = parse_date
) -> list[CellRule]:
    """Build the cell validation rules for a detail table. Length checks ignore trailing spaces."""
    rules = []
    for field in table.loaded_fields:
        column = field.name
        if field.required:
            rules.append(CellRule(column, "required_null", f"{column} IS NULL"))
        if field.type == "date":
            is_invalid_date = f"{column} IS NOT NULL AND {day_of(column)} IS NULL"
            rules.append(CellRule(column, "bad_date", is_invalid_date))
        if field.length is not None:
            is_too_long = f"length(rtrim({column})) > {field.length}"
            rule_name = "too_long" if field.strict else "cut"
            rules.append(
                CellRule(column, rule_name, is_too_long, rejects_load=field.strict)
            )
    return rules


def cell_error_expr(table: Table, day_of: Callable[[str], str] = parse_date) -> str:
    """Return SQL for a staged row's first blocking validation error, or null if it has none."""
    when_clauses = " ".join(
        f"WHEN {rule.broken}"
        f" THEN concat_ws(': ', '{rule.name} in {rule.column}', string({rule.column}))"
        for rule in build_cell_rules(table, day_of)
        if rule.rejects_load
    )
    return f"CASE {when_clauses} END"


def record_error_expr(table: Table) -> str:
    """Return :func:`cell_error_expr` for a staged feed record, including numeric parse errors."""
    return f"coalesce(unreadable, {cell_error_expr(table, _parsed_date)})"


def _stored_value_expr(field: Field, day_of: Callable[[str], str]) -> str:
    if field.type == "date":
        return day_of(field.name)
    if field.type == "int":
        return f"int(rint({field.name}))"
    if field.length is not None:
        return f"{'rpad' if field.padded else 'left'}({field.name}, {field.length})"
    return field.name


def conform(
    staged_df: DataFrame,
    table: Table,
    *extra_exprs: str,
    day_of: Callable[[str], str] = parse_date,
) -> DataFrame:
    """Cast the loaded columns to their target types and append ``extra_exprs``.

    Dates are parsed, small integers are rounded half to even and strings are truncated to length.
    ``extra_exprs`` are SQL expressions evaluated against the staged columns.
    """
    column_exprs = (
        f"{_stored_value_expr(field, day_of)} AS {field.name}"
        for field in table.loaded_fields
    )
    return staged_df.selectExpr(*column_exprs, *extra_exprs)


def conform_records(records: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Apply :func:`conform` to staged feed records, whose dates are already parsed."""
    return conform(records, table, *extra_exprs, day_of=_parsed_date)


def find_row_errors(df: DataFrame, table: Table) -> DataFrame:
    """Return ``delivery_date`` and ``fault`` per row, or per key if the table has one.

    ``df`` must be conformed and deduplicated, with each row's cell error (or null) in ``fault``.
    Duplicate keys within a delivery are reported as additional errors.
    """
    if not table.key:
        return df.select("delivery_date", "fault")
    key_strings = ", ".join(f"string({column})" for column in table.key)
    duplicate_key_error = (
        f"IF(count > 1, concat_ws(' ', 'repeated_key:', {key_strings}), NULL)"
    )
    return (
        df.groupBy("delivery_date", *table.key, "fault")
        .count()
        .selectExpr("delivery_date", f"coalesce(fault, {duplicate_key_error}) AS fault")
    )
