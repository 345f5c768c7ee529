"""Pre-load data quality checks on feed files and staged deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermill.functions import named_columns, text
from ledgermill.functions.dates import parse_date
from ledgermill.operators.conform import cell_error_expr, build_cell_rules, conform
from ledgermill.operators.joins import lookup_join
from ledgermill.schema import DELIVERIES, Table
from ledgermill.session import materialize_and_aggregate
from ledgermill.sources.feed_records import (
    FILE,
    describe_files,
    of_feeds,
    split_records,
    whole_records,
)

# Inferred column types, ranked from narrowest to widest.
_BIGINT, _DOUBLE, _STRING = 1, 2, 3


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values and count nulls, per file and header column.

    As in pandas, integer columns with nulls are inferred as 'double'. Dates, integers beyond 64
    bits and the columns of a file without records are inferred as 'string'.
    """
    lines = of_feeds(lines)
    multiline_expr = "collect_set(IF(spans_lines, feed, NULL))"
    files, multiline_feeds = materialize_and_aggregate(
        describe_files(lines), multiline_expr
    )
    cells = (
        split_records(whole_records(lines, multiline_feeds), files)
        .selectExpr(*FILE, "raw_cells", "posexplode(names) AS (place, column_name)")
        .selectExpr(
            *FILE, "place", f"{text.cell_value('get(raw_cells, place)')} AS cell"
        )
    )
    type_rank = f"""CASE
        WHEN {text.is_integer('cell')} THEN nvl2(try_cast(cell AS bigint), {_BIGINT}, {_STRING})
        WHEN cell IS NULL OR {text.is_number('cell')} THEN {_DOUBLE}
        ELSE {_STRING}
    END"""
    column_stats = cells.groupBy(*FILE, "place").agg(
        *named_columns(
            needs=f"max({type_rank})",
            records="count(*)",
            null_cells="count_if(cell IS NULL)",
        )
    )
    columns = files.selectExpr(*FILE, "posexplode(names) AS (place, column_name)")
    return columns.join(column_stats, [*FILE, "place"], "left").selectExpr(
        *FILE,
        "column_name",
        f"CASE needs WHEN {_BIGINT} THEN 'bigint' WHEN {_DOUBLE} THEN 'double' ELSE 'string' END"
        " AS inferred_type",
        "coalesce(records, 0) AS records",
        "coalesce(null_cells, 0) AS null_cells",
    )


def cell_violations(staged: DataFrame, table: Table) -> DataFrame:
    """Count invalid staged cells per delivery, column and rule, including duplicate rows."""
    rules = build_cell_rules(table)
    count_exprs = {
        f"cells_{i}": f"count_if({rule.broken})" for i, rule in enumerate(rules)
    }
    stack_args = ", ".join(
        f"'{rule.column}', '{rule.name}', {count_col}, {rule.rejects_load}"
        for rule, count_col in zip(rules, count_exprs)
    )
    return (
        staged.groupBy("delivery_date")
        .agg(*named_columns(**count_exprs))
        .selectExpr(
            f"'{DELIVERIES[table].name}' AS table_name",
            "delivery_date",
            f"stack({len(rules)}, {stack_args}) AS (column_name, rule, cells, rejects_load)",
        )
        .where("cells > 0")
    )


def key_conflicts(staged: DataFrame, table: Table) -> DataFrame:
    """Return keys with multiple distinct rows in one delivery, comparing raw staged values."""
    key_id, key_date = table.key
    return (
        staged.groupBy(staged.columns)
        .agg(*named_columns(copies="count(*)"))
        .groupBy(
            "delivery_date",
            *named_columns(key_id=key_id, key_date=parse_date(key_date)),
        )
        .agg(*named_columns(staged_rows="sum(copies)", variants="count(*)"))
        .where("variants > 1 AND key_id IS NOT NULL AND key_date IS NOT NULL")
        .selectExpr(f"'{DELIVERIES[table].name}' AS table_name", "*")
    )


def classify_changes(staged: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Classify each valid staged row by its effect on the stored table if loaded on its own.

    ``action`` is 'insert', 'update' or 'unchanged'. An update lists its ``changed_columns``.
    """
    valid_rows = conform(
        staged.distinct().where(f"{cell_error_expr(table)} IS NULL"),
        table,
        "delivery_date",
    )
    value_cols = sorted(
        field.name for field in table.loaded_fields if field.name not in table.key
    )
    before = stored.selectExpr(*table.key, f"struct({', '.join(value_cols)}) AS stored")
    diff_exprs = ", ".join(
        f"IF({name} <=> stored.{name}, NULL, '{name}')" for name in value_cols
    )
    # A delivery may contain any number of distinct rows per key, so the join key can be skewed.
    return (
        lookup_join(valid_rows, before, table.key, "left")
        .selectExpr(
            "*",
            f"IF(stored IS NULL, '', concat_ws(',', {diff_exprs})) AS changed_columns",
        )
        .selectExpr(
            "delivery_date",
            *table.key,
            """CASE
                WHEN stored IS NULL THEN 'insert'
                WHEN changed_columns != '' THEN 'update'
                ELSE 'unchanged'
            END AS action""",
            "changed_columns",
        )
    )
