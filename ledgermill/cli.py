"""CLI for scheduled and manual runs. Cluster settings come from ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from ledgermill.period import Period
from ledgermill.plans import export, loading, marts, nightly, staging
from ledgermill.quality.feeds import infer_column_types
from ledgermill.schema import CONSUMED_FILES, DETAIL_TABLES, RUN_LOG
from ledgermill.session import temporary_scratch
from ledgermill.sources.feed_folder import StrayFeedFile, read_feed_folder
from ledgermill.sources.warehouse import Warehouse
from ledgermill.streaming.intake import APPENDED_TABLES

_QUERY_PACKAGES = (
    "plans",
    "quality",
    "reports",
    "network",
    "streaming",
    "estimates",
    "models",
)
_FEED_TABLES = {table.name: table for table in DETAIL_TABLES}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"ledgermill.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.getOrCreate()


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), args.warehouse)


def _nightly(args: argparse.Namespace) -> None:
    """Stage and load a folder of feed files, and fill the period's turnover."""
    run_job = nightly.run_full if args.balances else nightly.run_nightly
    with temporary_scratch(_get_spark_session()):
        run_job(
            _warehouse(args),
            read_feed_folder(_get_spark_session(), args.feeds),
            args.period,
            args.reset,
        )


def _night(args: argparse.Namespace) -> None:
    """Incrementally load one night's feed files and fill both marts for the new dates."""
    with temporary_scratch(_get_spark_session()):
        nightly.run_night(
            _warehouse(args),
            read_feed_folder(_get_spark_session(), args.feeds),
            args.day,
        )


def _inspect(args: argparse.Namespace) -> None:
    """Show the inferred column types of a folder's feed files without loading them."""
    with temporary_scratch(_get_spark_session()):
        column_types = infer_column_types(
            read_feed_folder(_get_spark_session(), args.feeds)
        )
        grouped_types = column_types.groupBy("feed", "column_name", "inferred_type")
        for feed, column, inferred_type, file_count in sorted(
            grouped_types.count().collect()
        ):
            print(f"{feed}.{column}: {inferred_type} in {file_count} file(s)")


def _turnover(args: argparse.Namespace) -> None:
    """Compute or recompute the period's turnover from the stored postings."""
    marts.fill_turnover(_warehouse(args), args.period)


def _balances(args: argparse.Namespace) -> None:
    """Roll the period's balances forward from the stored turnover."""
    roll_forward = marts.resume_balances if args.resume else marts.fill_balances
    roll_forward(_warehouse(args), args.period)


def _deliveries(args: argparse.Namespace) -> None:
    """Load the backlog of staged deliveries."""
    if rejections := loading.load_deliveries(_warehouse(args)).rejections:
        raise nightly.LoadRejected("; ".join(map(str, rejections)))


def _discard(args: argparse.Namespace) -> None:
    """Drop a rejected feed from staging so that it can be redelivered."""
    staging.discard_staged(_warehouse(args), _FEED_TABLES[args.feed])


def _export(args: argparse.Namespace) -> None:
    """Write the detail tables as feed files that another warehouse can load."""
    export.export_feeds(_warehouse(args), args.feeds)


def _compact(args: argparse.Namespace) -> None:
    """Compact the small files that batch and streaming jobs append to log and quarantine tables."""
    warehouse = _warehouse(args)
    with warehouse.changes() as changes:
        for table in filter(warehouse.has, (RUN_LOG, CONSUMED_FILES, *APPENDED_TABLES)):
            changes.compact(table)


def _obsolete(args: argparse.Namespace) -> None:
    """List the files and folders that the warehouse no longer uses."""
    print(*_warehouse(args).obsolete_paths(), sep="\n")


def _list(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query and show its first rows or write the full result as Parquet."""
    query = discover_queries()[args.name]
    query_kwargs = {
        name: vars(args)[name]
        for name in ("period", "day", "cutoff")
        if vars(args)[name]
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{unsupported.pop()}")
    with temporary_scratch(_get_spark_session()):
        result = query(_get_spark_session(), args.data, **query_kwargs)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgermill")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    period_kwargs = {"type": Period.parse, "metavar": "DAY[/LAST_DAY]"}

    def add_command(
        handler: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
        return subparser

    command = add_command(_nightly)
    command.add_argument("--feeds", required=True, help="the folder of the feed files")
    command.add_argument("--period", required=True, **period_kwargs)
    command.add_argument(
        "--balances", action="store_true", help="roll the balances too"
    )
    command.add_argument(
        "--reset", action="store_true", help="start from an empty warehouse"
    )
    command = add_command(_night)
    command.add_argument("--feeds", required=True, help="the folder of the feed files")
    command.add_argument(
        "--day", required=True, type=date.fromisoformat, help="the day it closes"
    )
    command = add_command(_inspect, needs_warehouse=False)
    command.add_argument("--feeds", required=True, help="the folder of the feed files")
    add_command(_turnover).add_argument("--period", required=True, **period_kwargs)
    command = add_command(_balances)
    command.add_argument("--period", required=True, **period_kwargs)
    command.add_argument(
        "--resume", action="store_true", help="seed if needed; skip logged days"
    )
    add_command(_deliveries)
    add_command(_discard).add_argument("feed", choices=_FEED_TABLES)
    add_command(_export).add_argument(
        "--feeds", required=True, help="the folder to write to"
    )
    add_command(_compact)
    add_command(_obsolete)
    add_command(_list, needs_warehouse=False)
    command = add_command(_query, needs_warehouse=False)
    command.add_argument("name", choices=discover_queries(), metavar="name")
    command.add_argument(
        "--data", required=True, help="an extract, or a warehouse's root folder"
    )
    command.add_argument("--period", **period_kwargs)
    command.add_argument("--day", type=date.fromisoformat)
    command.add_argument("--cutoff", type=date.fromisoformat)
    command.add_argument("--output", help="a folder to create for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status, which is 1 for a rejected load."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except (nightly.LoadRejected, StrayFeedFile) as exc:
        print(f"load rejected: {exc}", file=sys.stderr)
        return 1
    return 0
