"""Named queries that replay a table from a data directory through a streaming job.

Each query runs several batches, restarting between them, and returns the job's published output.
"""

from pyspark.sql import DataFrame, SparkSession

from civicmart.sources.inputs import read_input, read_raw
from civicmart.sources.warehouse import Warehouse
from civicmart.streaming.bursts import LocationBursts
from civicmart.streaming.ingest import LoadMonitor, PageIngest
from civicmart.streaming.lifecycle import OverdueAlerts, StatusHistory
from civicmart.streaming.marts import DailyKpis, FactUpsert


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw table by ingesting each landed page exactly once as it arrives."""
    return PageIngest(Warehouse.scratch(spark)).replay(
        read_input(spark, data_dir, "api_pages")
    )


def stream_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history incrementally, revising it for late-arriving loads."""
    return StatusHistory(Warehouse.scratch(spark)).replay(read_raw(spark, data_dir))


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by upserting the latest state of each request."""
    return FactUpsert(Warehouse.scratch(spark)).replay(read_raw(spark, data_dir))


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running KPIs per day and borough from the latest version of each request."""
    return DailyKpis(Warehouse.scratch(spark)).replay(read_raw(spark, data_dir))


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, distinct requests and rows the fact table will drop, per load hour."""
    return LoadMonitor(Warehouse.scratch(spark)).replay(read_raw(spark, data_dir))


def stream_location_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more calls with the same complaint type and address."""
    return LocationBursts(Warehouse.scratch(spark)).replay(read_raw(spark, data_dir))


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per request that was open past its due time, and when it was cleared."""
    return OverdueAlerts(Warehouse.scratch(spark)).replay(read_raw(spark, data_dir))
