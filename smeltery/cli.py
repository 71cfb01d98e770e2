"""Load, check and query a sales warehouse."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from smeltery.loads.audit import AuditLog
from smeltery.loads.bronze import DEFAULT_REJECT_LIMIT, RejectLimitError, load_bronze
from smeltery.loads.erasure import erase_dormant_customers
from smeltery.loads.gate import ReleaseRefusedError, release_checked_star
from smeltery.loads.gold import (
    MARTS,
    publish_marts,
    publish_reports,
    publish_star,
    publish_views,
)
from smeltery.loads.lasting_star import publish_single_valued_star, update_star
from smeltery.loads.merge import merge_delivery
from smeltery.loads.refresh import full_refresh
from smeltery.loads.silver import load_silver
from smeltery.operators.reshape import union_all
from smeltery.plans.inspections import INSPECTIONS, Loaded
from smeltery.plans.quality import gold_report, silver_report
from smeltery.schemas import FEEDS, STAR_TABLES
from smeltery.session import build_session
from smeltery.sources.layers import read_bronze_layer, read_silver_layer
from smeltery.sources.releases import ConcurrentWriteError
from smeltery.sources.warehouse import MissingTableError, Warehouse
from smeltery.streaming.sales import ingest_sales_files

FAILED, CHECKS_FAILED, COPIES_REMAIN = 1, 3, 4

_STAR_MODES = {
    "plain": publish_star,
    "checked": release_checked_star,
    "single-valued": publish_single_valued_star,
    "update": update_star,
}

# Input errors, reported without a traceback.
_INPUT_ERRORS = (
    ConcurrentWriteError,
    FileNotFoundError,
    MissingTableError,
    RejectLimitError,
    ReleaseRefusedError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(args.master), args.warehouse, args.catalog_prefix
    )
    try:
        return args.command(warehouse, args) or 0
    except _INPUT_ERRORS as error:
        print(f"smeltery: {error}", file=sys.stderr)
        return FAILED


def init(warehouse: Warehouse, args: Namespace) -> None:
    """Create the raw and the cleansed tables, without rows."""
    tables = [table for feed in FEEDS for table in (feed.bronze, feed.silver)]
    warehouse.define(*tables, reset=args.reset)


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild all three layers and their reports from CSV files."""
    reports = full_refresh(
        warehouse.spark,
        args.source,
        args.warehouse,
        args.as_of,
        catalog_prefix=args.catalog_prefix,
        reject_limit=args.reject_limit,
    )
    _print_failed_checks(
        union_all([reports["silver_quality"], reports["gold_quality"]])
    )


def bronze(warehouse: Warehouse, args: Namespace) -> None:
    """Reload the raw tables from CSV files."""
    load_bronze(warehouse, args.source, reject_limit=args.reject_limit)


def silver(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the cleansed tables from the raw ones."""
    load_silver(
        warehouse,
        args.as_of,
        strict_dates=args.strict_dates,
        resume=args.resume,
        one_by_one=args.one_by_one,
    )


def gold(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild or update the stored star schema from the cleansed tables."""
    _STAR_MODES[args.mode](warehouse)


def erase(warehouse: Warehouse, args: Namespace) -> int:
    """Erase the names and birth dates of dormant customers; exit with 4 if old copies remain."""
    remaining_folders = erase_dormant_customers(warehouse, args.cutoff)
    for folder in remaining_folders:
        print(folder)
    return COPIES_REMAIN if remaining_folders else 0


def marts(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the dashboard tables from the stored star schema."""
    publish_marts(warehouse, args.as_of, args.only)


def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a delivery of new and corrected records into the raw and cleansed tables."""
    merge_delivery(warehouse, args.source, args.as_of)


def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Append the sales files that have landed since the last call."""
    ingest_sales_files(
        warehouse, args.source, interval=args.interval
    ).awaitTermination()


def check(warehouse: Warehouse, args: Namespace) -> int:
    """Run and store both quality reports; exit with 3 if a check fails."""
    warehouse.register_tables()
    reports = publish_reports(
        warehouse,
        silver_quality=silver_report(read_silver_layer(warehouse), args.as_of),
        gold_quality=gold_report(warehouse.spark, warehouse.catalog.name),
    )
    return CHECKS_FAILED if _print_failed_checks(union_all(reports.values())) else 0


def inspect(warehouse: Warehouse, args: Namespace) -> None:
    """Show the rows behind a check, or an audit of what cleansing did."""
    context = Loaded(
        read_bronze_layer(warehouse), read_silver_layer(warehouse), args.as_of
    )
    INSPECTIONS[args.name](context).show(args.rows, truncate=False)


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Answer a SQL query. Unqualified names mean the gold layer."""
    warehouse.register_tables()
    if args.views:
        publish_views(warehouse)
    warehouse.catalog.sql(args.query).show(args.rows, truncate=False)


def audit(warehouse: Warehouse, args: Namespace) -> None:
    """Show the latest entries of the load log."""
    entries = AuditLog(warehouse).history().withColumn("seconds", F.round("seconds", 1))
    entries.orderBy(desc("recorded_at")).drop("run_id").show(args.rows, truncate=120)


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite a table that merges or streams have left in many small files."""
    tables = {str(table): table for table in (*warehouse.tables(), *STAR_TABLES)}
    if args.table not in tables:
        raise MissingTableError(f"{args.table} is none of {', '.join(tables)}")
    warehouse.compact(tables[args.table])


def superseded(warehouse: Warehouse, args: Namespace) -> None:
    """List the data folders that no table uses any more."""
    for folder in warehouse.superseded_folders():
        print(folder)


def _print_failed_checks(report: DataFrame) -> bool:
    failed_checks = (
        report.filter("NOT passed").orderBy("table_name", "check_name").collect()
    )
    for row in failed_checks:
        print(f"FAILED {row.table_name} {row.check_name}: {row.violations} violations")
    return bool(failed_checks)


def _reject_limit(text: str) -> int | None:
    return None if text == "none" else int(text)


def _build_parser() -> ArgumentParser:
    options = {
        "source": {"help": "folder that holds source_crm and source_erp"},
        "query": {"help": "any Spark SQL query"},
        "name": {
            "choices": INSPECTIONS,
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "table": {"help": "layer and name, such as silver.crm_sales_details"},
        "cutoff": {
            "type": date.fromisoformat,
            "help": "customers inactive since before this day",
        },
        "--mode": {
            "choices": _STAR_MODES,
            "default": "plain",
            "help": "default: %(default)s",
        },
        "--reset": {"action": "store_true", "help": "also empty the tables that exist"},
        "--only": {
            "nargs": "+",
            "choices": MARTS,
            "default": MARTS,
            "help": "default: all",
        },
        "--as-of": {
            "type": datetime.fromisoformat,
            "default": datetime.now(),
            "help": "the run's clock, such as 2025-01-01 (default: now)",
        },
        "--reject-limit": {
            "type": _reject_limit,
            "default": DEFAULT_REJECT_LIMIT,
            "help": "bad lines to tolerate per feed, or 'none' (default: %(default)s)",
        },
        "--strict-dates": {
            "action": "store_true",
            "help": "fail on an impossible sales date",
        },
        "--resume": {
            "action": "store_true",
            "help": "skip tables already loaded for --as-of",
        },
        "--one-by-one": {
            "action": "store_true",
            "help": "start each table after the one before",
        },
        "--interval": {"help": "keep polling at this interval, such as '1 minute'"},
        "--views": {
            "action": "store_true",
            "help": "first define the star as views over silver",
        },
        "--rows": {
            "type": int,
            "default": 50,
            "help": "rows to show (default: %(default)s)",
        },
    }
    commands: dict[Callable, list[str]] = {
        init: ["--reset"],
        refresh: ["source", "--as-of", "--reject-limit"],
        bronze: ["source", "--reject-limit"],
        silver: ["--as-of", "--strict-dates", "--resume", "--one-by-one"],
        gold: ["--mode"],
        marts: ["--only", "--as-of"],
        merge: ["source", "--as-of"],
        ingest: ["source", "--interval"],
        check: ["--as-of"],
        inspect: ["name", "--as-of", "--rows"],
        sql: ["query", "--views", "--rows"],
        erase: ["cutoff"],
        audit: ["--rows"],
        compact: ["table"],
        superseded: [],
    }
    parser = ArgumentParser(prog="smeltery", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--catalog-prefix", default="", help="prefix of the three database names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in commands.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(name, **options[name])
    return parser
