"""Entry points for running the streaming jobs against an extract.

Each function exercises checkpoint recovery. It replays a table from ``data_dir`` as several batches
of files, stops the job after each batch, restarts it from persisted state, and returns the job's
output table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgermill.period import JANUARY
from ledgermill.schema import (
    ACCOUNTS,
    CURRENCIES,
    DELIVERIES,
    FEED_LINES,
    POSTINGS,
    RATES,
    SUPPLIED_BALANCES,
    TURNOVER,
    Table,
)
from ledgermill.session import scratch_path, temporary_scratch
from ledgermill.sources.extract import Extract
from ledgermill.sources.files import Folder
from ledgermill.sources.warehouse import Warehouse
from ledgermill.streaming import intake, marts

_Job = Callable[[Warehouse, DataFrame], StreamingQuery]

_NUM_BATCHES = 3


def _run_stream_in_batches(
    extract: Extract, job: _Job, source_table: Table, *seed_tables: Table
) -> Warehouse:
    """Replay ``source_table`` in batches, restarting the job for each one.

    The lines of a feed file stay in one batch, but duplicate rows may be split across batches.
    """
    spark = extract.spark
    warehouse = extract.warehouse(*seed_tables)
    batch_key = "feed, file_id" if source_table == FEED_LINES else "_metadata.row_index"
    df = extract.read(source_table).selectExpr(
        "*", f"pmod(xxhash64({batch_key}), {_NUM_BATCHES}) AS wave"
    )
    with temporary_scratch(spark):
        folder = Folder(spark, scratch_path(spark, "replay"))
        df.write.partitionBy("wave").parquet(f"{folder.path}/waiting")
        batch_folders = folder.names_in("waiting")
        stream_df = spark.readStream.schema(source_table.ddl).parquet(
            f"{folder.path}/landed/*"
        )
        for batch_index in range(max(1, len(batch_folders))):
            if batch_folders:
                folder.move(
                    f"waiting/{batch_folders[batch_index]}", f"landed/{batch_index}"
                )
            job(warehouse.reopen(), stream_df).awaitTermination()
    return warehouse.reopen()


def stream_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a stream of posting files and return the control totals per file and date."""
    warehouse = _run_stream_in_batches(
        Extract(spark, data_dir), intake.stage_posting_files, FEED_LINES
    )
    return warehouse.read_if_any(intake.FILE_TOTALS)


def stream_posting_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed postings from a stream of raw records, excluding duplicates and invalid rows."""
    extract = Extract(spark, data_dir)
    warehouse = _run_stream_in_batches(
        extract, intake.deduplicate_postings, DELIVERIES[POSTINGS]
    )
    return warehouse.read_if_any(intake.DELIVERED_POSTINGS).drop("written_date")


def stream_balance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed corrections and return supplied balances with their latest delivery date."""
    extract = Extract(spark, data_dir)
    corrections = DELIVERIES[SUPPLIED_BALANCES]
    warehouse = _run_stream_in_batches(
        extract, intake.correct_balances, corrections, SUPPLIED_BALANCES
    )
    return warehouse.read(intake.CORRECTED_BALANCES)


def stream_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover mart for all dates, built incrementally from a stream of postings."""
    extract = Extract(spark, data_dir)
    warehouse = _run_stream_in_batches(
        extract, marts.maintain_turnover, POSTINGS, ACCOUNTS, CURRENCIES, RATES
    )
    return warehouse.read(TURNOVER)


def stream_current_balances(
    spark: SparkSession, data_dir: str, day: date = JANUARY.eve
) -> DataFrame:
    """Return each account's balance as of ``day``, updated from a stream of later postings."""
    job = partial(marts.maintain_current_balances, opening_day=day)
    warehouse = _run_stream_in_batches(
        Extract(spark, data_dir), job, POSTINGS, ACCOUNTS, SUPPLIED_BALANCES
    )
    return marts.current_balances(warehouse).selectExpr(
        "account_rk", "double(balance_out) AS balance_out", "legs", "last_posting_date"
    )
