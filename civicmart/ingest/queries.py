"""Named queries that load records from the tables in a data directory or audit those loads."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.clocks import QUARTER_START, RUN_CLOCK
from civicmart.functions.parsing import read_time
from civicmart.functions.times import HOUR
from civicmart.ingest import RAW_TABLE, archive, audits, raw_log, reconciliation
from civicmart.ingest.backfill import backfill, generate_pull_name
from civicmart.ingest.landing import load_pages
from civicmart.schemas import RAW_REQUESTS
from civicmart.session import create_scratch_folder
from civicmart.sources.inputs import input_path, read_input, read_raw
from civicmart.sources.pages import PAGE_SIZE
from civicmart.sources.portal import TablePortal
from civicmart.sources.warehouse import Warehouse


def backfill_load(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2026, 3, 12),
    page_size: int = PAGE_SIZE,
    clock: datetime = RUN_CLOCK,
    target: Warehouse | None = None,
    name: str | None = None,
) -> DataFrame:
    """Backfill records created on or after ``since`` and return the resulting raw table.

    Each call refetches everything unless ``name`` identifies a backfill to resume.
    """
    portal = TablePortal(read_input(spark, data_dir, "portal_requests"))
    raw_table = (target or Warehouse.scratch(spark)).table(RAW_TABLE)
    backfill(
        portal, raw_table, since, clock, page_size, name=name or generate_pull_name()
    )
    return raw_table.read()


def backfill_rerun(
    spark: SparkSession,
    data_dir: str,
    since: date = QUARTER_START.date(),
    page_size: int = PAGE_SIZE,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Backfill the existing raw log twice, an hour apart, and summarize the effect per request."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(RAW_TABLE).adopt(input_path(data_dir, RAW_TABLE), RAW_REQUESTS)
    before_df = warehouse.read(RAW_TABLE)
    backfill_load(spark, data_dir, since, page_size, clock, warehouse)
    backfill_load(spark, data_dir, since, page_size, clock + HOUR, warehouse)
    appended_df = warehouse.table(RAW_TABLE).read_appended()
    return raw_log.summarize_reload_effects(before_df, appended_df, appended_only=True)


def backfill_resume(
    spark: SparkSession,
    data_dir: str,
    since: date = QUARTER_START.date(),
    stop_at: date = date(2026, 2, 15),
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Stop a backfill midway, resume it hourly, and show which attempt loaded each creation day.

    The table directory is the only state shared between attempts. The third attempt is a no-op.
    """
    portal = TablePortal(read_input(spark, data_dir, "portal_requests"))
    warehouse = Warehouse.scratch(spark)
    backfill(portal, warehouse.table(RAW_TABLE), since, clock, stop_at=stop_at)
    backfill(portal, warehouse.table(RAW_TABLE), since, clock + HOUR)
    backfill(portal, warehouse.table(RAW_TABLE), since, clock + 2 * HOUR)
    return (
        warehouse.read(RAW_TABLE)
        .groupBy(
            F.to_date(read_time("created_date")).alias("created_day"), "_loaded_at"
        )
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_distinct("unique_key").alias("requests"),
        )
    )


def landed_pages_load(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load valid landed pages into a new raw table and return it; quarantine invalid pages."""
    warehouse = Warehouse.scratch(spark)
    load_pages(read_input(spark, data_dir, "api_pages"), warehouse, strict)
    return warehouse.read(RAW_TABLE)


def source_page_export(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Archive the source as ordered JSON pages and read back each record's page and position."""
    archive_dir = (create_scratch_folder(spark) / "pages").path
    archive.export_pages(
        read_input(spark, data_dir, "portal_requests"), archive_dir, page_size
    )
    return archive.read_archive(spark, archive_dir).select(
        "unique_key", "created_date", "page_offset", "page_position", "page_records"
    )


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retries, failures and completeness per pull, to identify pulls that need a rerun."""
    return audits.audit_pulls(read_input(spark, data_dir, "api_pages"))


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in the landed pages, including fields the schema drops."""
    return audits.detect_schema_drift(read_input(spark, data_dir, "api_pages"))


def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each loader run's appended rows, new requests and completion status."""
    return audits.audit_runs(
        read_raw(spark, data_dir), read_input(spark, data_dir, "load_runs")
    )


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a compacted copy of the raw log with consecutive duplicate loads collapsed."""
    compacted_df = raw_log.compact_raw_log(read_raw(spark, data_dir))
    return Warehouse.scratch(spark).publish_table(
        "raw_requests_compacted", compacted_df
    )


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field that changed between consecutive loads of a request."""
    return raw_log.detect_field_changes(read_raw(spark, data_dir))


def source_reconciliation(
    spark: SparkSession, data_dir: str, source_start: datetime = QUARTER_START
) -> DataFrame:
    """Return requests that were never loaded, are stale or were withdrawn from the source."""
    source_df = read_input(spark, data_dir, "portal_requests")
    return reconciliation.reconcile(source_df, read_raw(spark, data_dir), source_start)


def lookback_coverage(
    spark: SparkSession, data_dir: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Count the new and changed requests the daily pull would capture per lookback window."""
    source_df = read_input(spark, data_dir, "portal_requests")
    return reconciliation.lookback_coverage(source_df, read_raw(spark, data_dir), clock)
