"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators.sizing import BROADCAST_SETTING
from ledgermill.schema import FEED_LINES, Table

FOREVER = date(2050, 12, 31)
LONG_AGO = date(2017, 1, 1)

# Disable broadcast joins so that small tables exercise the code paths meant for large ones.
NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "decimal(23,8)": pa.decimal128(23, 8),
}
_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "varchar[]": "array<string>",
}


@contextmanager
def settings_changed(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Restores defaults on exit, not previous values."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def jan(day: int) -> date:
    """Return the date ``day`` days after 2017-12-31, so ``jan(1)`` is 2018-01-01."""
    return date(2017, 12, 31) + timedelta(days=day)


def _to_arrow_table(table: Table, rows: Iterable[Sequence | dict]) -> pa.Table:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, table: Table, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame with the table's schema from tuples or dicts. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_table(path: Path, table: Table, rows: Iterable[Sequence | dict]) -> None:
    """Write a table's rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_extract(folder: Path, tables: dict[Table, Iterable[Sequence | dict]]) -> str:
    """Write the tables as a Parquet extract and return its directory."""
    for table, rows in tables.items():
        write_table(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def read_rows(folder: str, table: Table) -> list[tuple]:
    """Read a table from an extract as tuples, without using Spark."""
    rows = pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()
    return [tuple(row.get(column) for column in table.columns) for row in rows]


def file_lines(*files: tuple[str, str | bytes]) -> list[tuple]:
    """Split ``(feed, content)`` pairs into feed line rows, numbering files and lines from 1."""
    return [
        (feed, file_id, line_no, line)
        for file_id, (feed, content) in enumerate(files, 1)
        for line_no, line in enumerate(
            (content.encode() if isinstance(content, str) else content).split(b"\n"), 1
        )
    ]


def create_feed_df(spark: SparkSession, *files: tuple[str, str | bytes]) -> DataFrame:
    """Create a DataFrame from the output of :func:`file_lines`."""
    return create_df(spark, FEED_LINES, file_lines(*files))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of plain tuples."""
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-7)
    return one == other


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order: doubles within a tolerance, other values exactly."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in an extract."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the schema and rows match the result of ``sql`` on the extract in ``folder``."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [str(column_type).lower() for column_type in expected.types]
        schema = [
            (name, _SPARK_TYPE_NAMES.get(t, t))
            for name, t in zip(expected.columns, types)
        ]
        assert df.dtypes == schema, f"{df.dtypes} != {schema}"
        assert_same_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        context.listenerBus().waitUntilEmpty()
        return int(str(context.dagScheduler().nextStageId()))

    first_id = get_next_stage_id()
    action()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_id, get_next_stage_id()),
    )
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows its Spark jobs read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records its Spark jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )
