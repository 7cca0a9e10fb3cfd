"""Daily job: ingest raw records, rebuild and test the marts, and snapshot request statuses."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.times import format_timestamp_label
from civicmart.history import HISTORY_TABLE
from civicmart.history.snapshots import take_snapshot
from civicmart.ingest import RAW_TABLE
from civicmart.ingest.backfill import backfill
from civicmart.jobs.build import BuildResult, build_and_test
from civicmart.operators.checks import KeyTest
from civicmart.operators.frames import union_all
from civicmart.plans import FACT, MARTS, STAGING
from civicmart.plans.staging import stage_requests
from civicmart.sources.portal import Portal, lookback_start
from civicmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Step(Enum):
    """Steps of a daily run, in execution order."""

    RAW_APPENDED = "raw table appended"
    MARTS_PUBLISHED = "marts published and tested"
    HISTORY_WRITTEN = "history written"
    HISTORY_PUBLISHED = "history published"


def run_daily(
    portal: Portal,
    warehouse: Warehouse,
    clock: datetime,
    lookback_days: int = 1,
    *,
    snapshot_at: datetime | None = None,
    gate: bool = False,
    custom_tests: Sequence[KeyTest] = (),
    on_step: Callable[[Step], None] = lambda step: log.info(
        "Daily run: %s", step.value
    ),
) -> BuildResult:
    """Update the warehouse with the requests created in the last ``lookback_days``.

    ``clock`` identifies the run. After a failure, rerun with the same ``clock`` to keep published
    output and complete the remaining steps. Test failures are recorded but non-blocking, unless
    ``gate`` is set, in which case dimension test failures block the fact table refresh.
    ``on_step`` is a progress callback and may raise to abort the run.
    """
    run_label = f"daily-{format_timestamp_label(clock)}"
    raw_table = warehouse.table(RAW_TABLE)
    backfill(
        portal, raw_table, lookback_start(clock, lookback_days), clock, name=run_label
    )
    on_step(Step.RAW_APPENDED)

    result = build_and_test(
        stage_requests(raw_table.read()), warehouse, run_label, gate, custom_tests
    )
    on_step(Step.MARTS_PUBLISHED)

    take_snapshot(
        warehouse.read(STAGING),
        warehouse.table(HISTORY_TABLE),
        snapshot_at or clock,
        before_publishing=lambda: on_step(Step.HISTORY_WRITTEN),
    )
    on_step(Step.HISTORY_PUBLISHED)
    return result


def trace_requests(warehouse: Warehouse) -> DataFrame:
    """Join each staged request to its metrics from the raw, fact and history tables."""
    metrics_by_table = {
        RAW_TABLE: ["count(*) AS raw_rows"],
        FACT: [
            "count(*) AS fact_rows",
            "max(resolution_time_hours) AS resolution_time_hours",
        ],
        HISTORY_TABLE: [
            "count(*) AS versions",
            "max(valid_from) FILTER (WHERE valid_to IS NULL) AS status_since",
        ],
    }
    trace_df = warehouse.read(STAGING).select("unique_key", "status", "_loaded_at")
    for table, agg_exprs in metrics_by_table.items():
        metrics_df = (
            warehouse.read(table).groupBy("unique_key").agg(*map(F.expr, agg_exprs))
        )
        trace_df = trace_df.join(metrics_df, "unique_key", "left")
    return trace_df.fillna(0, ["raw_rows", "fact_rows", "versions"])


def summarize_run(
    warehouse: Warehouse, clock: datetime, snapshot_at: datetime
) -> DataFrame:
    """Return each model's row count and, where tracked, how many rows the run added or closed."""

    def count_rows_at(column: str, timestamp: datetime, alias: str):
        return F.count_if(F.col(column) == timestamp).alias(alias)

    metrics_by_model = {
        STAGING: [count_rows_at("_loaded_at", clock, "new_rows")],
        HISTORY_TABLE: [
            count_rows_at("valid_from", snapshot_at, "new_rows"),
            count_rows_at("valid_to", snapshot_at, "closed_rows"),
        ],
    }
    return union_all(
        warehouse.read(model).agg(
            F.lit(model).alias("model"),
            F.count("*").alias("row_count"),
            *metrics_by_model.get(model, []),
        )
        for model in (STAGING, *MARTS, HISTORY_TABLE)
    )
