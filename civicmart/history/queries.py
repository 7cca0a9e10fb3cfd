"""Named queries over the status history in a data directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from civicmart.clocks import QUARTER_START, SNAPSHOT_CLOCK
from civicmart.history import (
    HISTORY_TABLE,
    flows,
    integrity,
    point_in_time,
    repair,
    snapshots,
)
from civicmart.operators.scd2 import with_is_current
from civicmart.plans.staging import stage_requests
from civicmart.schemas import AGENCY, STATUS_HISTORY
from civicmart.sources.inputs import input_path, read_input, read_raw
from civicmart.sources.warehouse import Warehouse


def status_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_CLOCK
) -> DataFrame:
    """Merge each request's current status into the history table and return the updated history."""
    history_table = Warehouse.scratch(spark).table(HISTORY_TABLE)
    history_table.adopt(input_path(data_dir, HISTORY_TABLE), STATUS_HISTORY)
    staged = stage_requests(read_raw(spark, data_dir), snapshots.HISTORY_ATTRIBUTES)
    snapshots.take_snapshot(staged, history_table, as_of)
    return with_is_current(history_table.read())


def status_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the full history from the raw log and the run log."""
    runs = read_input(spark, data_dir, "load_runs")
    history = snapshots.replay_history(read_raw(spark, data_dir), runs)
    return with_is_current(
        Warehouse.scratch(spark).publish_table(HISTORY_TABLE, history)
    )


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions with gaps, overlaps, an unchanged status or other integrity violations."""
    return integrity.find_integrity_violations(
        read_input(spark, data_dir, HISTORY_TABLE)
    )


def status_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a contiguous history with one version per status change, flagging repaired rows."""
    history_table = Warehouse.scratch(spark).table(HISTORY_TABLE)
    repaired = repair.repair_history(
        read_input(spark, data_dir, HISTORY_TABLE), history_table
    )
    columns = (*STATUS_HISTORY.names, "is_current", "stored_rows", "repaired")
    return with_is_current(repaired).select(*columns)


def status_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Return each request's status at a point in time."""
    return point_in_time.status_as_of(read_input(spark, data_dir, HISTORY_TABLE), as_of)


def daily_status_counts(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 10, 1),
    end_date: date = date(2025, 12, 31),
) -> DataFrame:
    """Count requests per status at the end of each day."""
    history = read_input(spark, data_dir, HISTORY_TABLE)
    return point_in_time.daily_status_counts(history, start_date, end_date)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and average duration of each status transition."""
    return flows.status_transitions(read_input(spark, data_dir, HISTORY_TABLE))


def time_in_status(
    spark: SparkSession, data_dir: str, until: datetime = QUARTER_START
) -> DataFrame:
    """Compute the hours requests spent in each status, per agency."""
    staged = stage_requests(read_raw(spark, data_dir), AGENCY)
    return flows.time_in_status(
        read_input(spark, data_dir, HISTORY_TABLE), staged, until
    )


def reopened_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that were closed and later reopened."""
    return flows.reopened_requests(read_input(spark, data_dir, HISTORY_TABLE))
