"""Command-line interface. A job exits with status 1 if any of its data tests fail."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from civicmart.catalog import QUERIES
from civicmart.history import HISTORY_TABLE
from civicmart.history.snapshots import HISTORY_ATTRIBUTES, take_snapshot
from civicmart.ingest import RAW_TABLE
from civicmart.ingest.backfill import backfill
from civicmart.ingest.landing import load_pages
from civicmart.ingest.live import LANDING_TABLE, HttpPortal
from civicmart.jobs.build import BuildResult, build_and_test, log_build
from civicmart.jobs.ci import evaluate_candidate
from civicmart.jobs.daily import run_daily
from civicmart.jobs.dashboard import refresh_dashboard
from civicmart.jobs.incremental import upsert_fact, upsert_locations
from civicmart.plans import STAGING
from civicmart.plans.dashboard import dashboard_view
from civicmart.plans.staging import stage_requests, standardize
from civicmart.quality.key_tests import NON_NEGATIVE_RESOLUTION
from civicmart.schemas import API_PAGES, RAW_REQUESTS
from civicmart.session import build_session
from civicmart.sources.http_client import PortalClient
from civicmart.sources.pages import PAGE_SIZE
from civicmart.sources.portal import CreationWindow, Portal, TablePortal
from civicmart.sources.warehouse import Warehouse
from civicmart.streaming.bursts import LocationBursts
from civicmart.streaming.ingest import LoadMonitor, PageIngest
from civicmart.streaming.lifecycle import OverdueAlerts, StatusHistory
from civicmart.streaming.marts import DailyKpis, FactUpsert

TOKEN_VARIABLE = "PORTAL_APP_TOKEN"

# Streaming jobs, each with its source table and schema.
_RAW_STREAM_SOURCE = (RAW_TABLE, RAW_REQUESTS)
STREAM_JOBS = {
    "pages": (PageIngest, LANDING_TABLE, API_PAGES),
    "history": (StatusHistory, *_RAW_STREAM_SOURCE),
    "fact": (FactUpsert, *_RAW_STREAM_SOURCE),
    "kpis": (DailyKpis, *_RAW_STREAM_SOURCE),
    "monitor": (LoadMonitor, *_RAW_STREAM_SOURCE),
    "bursts": (LocationBursts, *_RAW_STREAM_SOURCE),
    "overdue": (OverdueAlerts, *_RAW_STREAM_SOURCE),
}

# A command returns False if data tests failed.
Command = Callable[[Namespace], bool | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("civicmart").setLevel(logging.INFO)
    return int(args.run(args) is False)


def _list(args: Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:30} {_get_doc_summary(query)}")


def _query(args: Namespace) -> None:
    """Run a named query on a data directory."""
    result = QUERIES[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _backfill(args: Namespace) -> None:
    """Backfill the raw table with records created since a given date; rerun to resume."""
    warehouse = _open_warehouse(args)
    raw_table = warehouse.table(RAW_TABLE)
    portal = _create_portal(args, warehouse)
    rows_added = backfill(
        portal, raw_table, args.since, args.clock, args.page_size, name=args.name
    )
    print(f"{rows_added} rows added")


def _pull(args: Namespace) -> None:
    """Fetch API pages since a creation date into the landing table for the page stream."""
    _create_portal(args, _open_warehouse(args)).pages(
        CreationWindow(args.since), args.page_size
    )


def _load_pages(args: Namespace) -> None:
    """Load a directory of JSON page files into the raw table."""
    load_pages(args.folder, _open_warehouse(args), args.strict)


def _build(args: Namespace) -> bool:
    """Rebuild and test the star schema."""
    warehouse = _open_warehouse(args)
    staged = _read_staged(args, warehouse)
    result = build_and_test(
        staged, warehouse, gate=args.gate, custom_tests=args.custom_tests
    )
    return _report_build_result(warehouse, result)


def _merge(args: Namespace) -> None:
    """Upsert new loads into the incremental fact and location tables."""
    warehouse = _open_warehouse(args)
    upsert_fact(warehouse.table(RAW_TABLE), warehouse)
    upsert_locations(warehouse.table(RAW_TABLE), warehouse)


def _retention(args: Namespace) -> None:
    """List expired warehouse directories without deleting them."""
    for path in _open_warehouse(args).expired(args.keep):
        print(path)


def _snapshot(args: Namespace) -> None:
    """Merge the current statuses into the history table."""
    warehouse = _open_warehouse(args)
    staged = stage_requests(warehouse.read(RAW_TABLE), HISTORY_ATTRIBUTES)
    take_snapshot(staged, warehouse.table(HISTORY_TABLE), args.clock)


def _daily(args: Namespace) -> bool:
    """Ingest, rebuild, test and snapshot; rerun with the same --clock to restart."""
    warehouse = _open_warehouse(args)
    portal = _create_portal(args, warehouse)
    options = {"gate": args.gate, "custom_tests": args.custom_tests}
    result = run_daily(portal, warehouse, args.clock, args.lookback_days, **options)
    return _report_build_result(warehouse, result)


def _dashboard(args: Namespace) -> None:
    """Refresh the dashboard tables from the latest build."""
    warehouse = _open_warehouse(args)
    view = dashboard_view(*map(warehouse.read, (STAGING, "dim_agency", "dim_location")))
    refresh_dashboard(view, warehouse)


def _ci(args: Namespace) -> bool:
    """Build and test the models in a candidate warehouse and compare them with production."""
    production = _open_warehouse(args)
    candidate = Warehouse(production.spark, args.candidate)
    result = evaluate_candidate(
        _read_staged(args, production), candidate, production, args.custom_tests
    )
    result.differences.show()
    return result.passed


def _stream(args: Namespace) -> None:
    """Run a streaming job from its checkpoint."""
    warehouse = _open_warehouse(args)
    job, table, schema = STREAM_JOBS[args.job]
    job(warehouse).start(
        warehouse.table(table).read_stream(schema), args.every
    ).awaitTermination()


def _build_parser() -> ArgumentParser:
    def create_parent() -> ArgumentParser:
        return ArgumentParser(add_help=False)

    target, clock, source, paging, staging, gate, tests = (
        create_parent() for _ in range(7)
    )
    target.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    target.add_argument(
        "--database", help="an existing database to keep views of the marts in"
    )
    paging.add_argument("--since", type=date.fromisoformat, required=True)
    paging.add_argument("--page-size", type=int, default=PAGE_SIZE)
    clock.add_argument(
        "--clock",
        type=_instant,
        default=datetime.now(UTC),
        help="the run's time; default: now",
    )
    portal = source.add_mutually_exclusive_group(required=True)
    portal.add_argument(
        "--endpoint", help=f"the live service; its token is in ${TOKEN_VARIABLE}"
    )
    portal.add_argument("--portal-table", help="a Parquet export of the source")
    staging.add_argument(
        "--strict", action="store_true", help="fail on unreadable values"
    )
    staging.add_argument(
        "--standardize", action="store_true", help="upper-case and trim text"
    )
    gate.add_argument(
        "--gate", action="store_true", help="keep the fact if a dimension fails"
    )
    tests.add_argument(
        "--non-negative",
        dest="custom_tests",
        action="store_const",
        const=[NON_NEGATIVE_RESOLUTION],
        default=[],
        help="also test that no resolution time is negative",
    )

    parser = ArgumentParser(prog="civicmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list)
    query_cmd = add_command("query", _query)
    query_cmd.add_argument("name", choices=QUERIES, metavar="name")
    query_cmd.add_argument("data_dir", help="the folder of the input tables")
    query_cmd.add_argument(
        "--output", help="a new folder for the result; default: show some rows"
    )
    backfill_cmd = add_command("backfill", _backfill, target, source, paging, clock)
    backfill_cmd.add_argument(
        "--name", help="a new name pulls days again that were loaded before"
    )
    add_command("pull", _pull, target, paging).add_argument("--endpoint", required=True)
    load_cmd = add_command("load-pages", _load_pages, target)
    load_cmd.add_argument("folder")
    load_cmd.add_argument(
        "--strict", action="store_true", help="fail on a rejected page"
    )
    add_command("build", _build, target, staging, gate, tests)
    add_command("merge", _merge, target)
    retention_cmd = add_command("retention", _retention, target)
    retention_cmd.add_argument(
        "--keep", type=int, default=1, help="earlier versions of each table"
    )
    add_command("snapshot", _snapshot, target, clock)
    daily_cmd = add_command("daily", _daily, target, source, clock, gate, tests)
    daily_cmd.add_argument("--lookback-days", type=int, default=1)
    add_command("dashboard", _dashboard, target)
    add_command("ci", _ci, target, staging, tests).add_argument(
        "--candidate", required=True
    )
    stream_cmd = add_command("stream", _stream, target)
    stream_cmd.add_argument("job", choices=STREAM_JOBS)
    stream_cmd.add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, database=args.database)


def _create_portal(args: Namespace, warehouse: Warehouse) -> Portal:
    if args.endpoint is None:
        return TablePortal(warehouse.spark.read.parquet(args.portal_table))
    client = PortalClient(args.endpoint, os.environ.get(TOKEN_VARIABLE))
    return HttpPortal(client, warehouse.table(LANDING_TABLE))


def _read_staged(args: Namespace, warehouse: Warehouse) -> DataFrame:
    staged = stage_requests(warehouse.read(RAW_TABLE), strict=args.strict)
    return standardize(staged) if args.standardize else staged


def _report_build_result(warehouse: Warehouse, result: BuildResult) -> bool:
    log_build(warehouse, result)
    for test, failures in result.outcomes:
        if failures:
            print(f"failed: {test.kind} on {test.model}.{test.column} ({failures})")
    for model in result.skipped:
        print(f"skipped: {model}")
    return result.passed
