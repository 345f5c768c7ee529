"""Parquet extracts: directories with one ``<table>.parquet`` file or subdirectory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgermill.schema import INITIAL_TABLES, Table
from ledgermill.session import scratch_path
from ledgermill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Extract:
    """Read-only access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def warehouse(self, *tables: Table) -> Warehouse:
        """Create a warehouse in the shared scratch directory, initialized with the given tables."""
        warehouse = Warehouse(self.spark, scratch_path(self.spark, "warehouse"))
        with warehouse.changes() as changes:
            changes.reset(INITIAL_TABLES)
            for table in tables:
                changes.attach(table, self.path(table))
        return warehouse
