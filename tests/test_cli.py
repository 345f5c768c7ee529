"""End-to-end CLI tests, from feed files on disk to a report."""

import gzip
import os

import pytest

from ledgermill import Warehouse
from ledgermill.cli import main
from ledgermill.schema import BALANCES
from tests import small_bank
from tests.support import assert_same_rows

PERIOD = "--period", "2018-01-01/2018-01-04"


def test_loads_feed_files_and_writes_report(spark, tmp_path, capsys):
    feeds_dir = tmp_path / "feeds"
    warehouse_dir = str(tmp_path / "warehouse")
    report_dir = str(tmp_path / "report")
    feeds_dir.mkdir()
    nightly_args = [
        "nightly",
        "--feeds",
        str(feeds_dir),
        "--warehouse",
        warehouse_dir,
        *PERIOD,
        "--balances",
    ]
    (late_feed, late_content), *on_time_feeds = small_bank.feed_files().items()
    for feed, content in on_time_feeds:
        (feeds_dir / f"{feed}.csv").write_text(content, encoding="utf-8-sig")
    assert main(nightly_args) == 1
    assert "the feed is missing" in capsys.readouterr().err

    (feeds_dir / f"{late_feed}.csv").write_text(late_content)
    assert main(nightly_args) == 0
    assert_same_rows(
        Warehouse(spark, warehouse_dir).read(BALANCES), small_bank.EXPECTED_BALANCES
    )

    query_args = [
        "query",
        "average_daily_balance",
        "--data",
        warehouse_dir,
        *PERIOD,
        "--output",
        report_dir,
    ]
    assert main(query_args) == 0
    averages_df = spark.read.parquet(report_dir).select("account_rk", "avg_balance")
    assert_same_rows(averages_df, [(1, 1110.0), (2, 12.25), (3, 94.75), (4, 200.0)])


@pytest.fixture
def feeds(tmp_path):
    feeds_dir = tmp_path / "feeds"
    feeds_dir.mkdir()
    for feed, content in small_bank.feed_files().items():
        (feeds_dir / f"{feed}.csv").write_text(content)
    return feeds_dir
