"""Streaming ingestion of landed API pages, and load monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.rows import all_not_null
from civicmart.ingest import RAW_TABLE
from civicmart.ingest.landing import load_pages
from civicmart.quality.monitors import REQUIRED_FIELDS
from civicmart.streaming.job import StreamJob
from civicmart.streaming.state import aggregate_with_new_flag


class PageIngest(StreamJob):
    """Append each landed page to the raw table exactly once, ignoring duplicate deliveries."""

    name = RAW_TABLE

    def apply(self, batch: DataFrame, label: str) -> None:
        load_pages(batch, self.warehouse, label=label)


class LoadMonitor(StreamJob):
    """Count raw rows, distinct requests and rows the fact table will drop, per load hour."""

    name = "load_windows"
    columns = ("unique_key", "_loaded_at", *REQUIRED_FIELDS)
    is_stateful = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Aggregate by hour for running totals, and by hour and request to detect new requests."""
        exploded_df = stream.select(
            F.date_trunc("hour", "_loaded_at").alias("window_start"),
            F.explode(F.array("unique_key", F.lit(None))).alias("request"),
            all_not_null(REQUIRED_FIELDS).alias("is_complete"),
            "_loaded_at",
        )
        return aggregate_with_new_flag(
            exploded_df,
            ["window_start", "request"],
            F.count("*").alias("raw_rows"),
            F.count_if(~F.col("is_complete")).alias("incomplete_rows"),
            F.max("_loaded_at").alias("newest_load"),
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        """Sum new requests per hour and take the maximum (latest) value of each running total."""
        new_requests = F.expr("bigint(is_new AND request IS NOT NULL)")
        updates = batch.withColumn("requests", new_requests).drop("request", "is_new")
        hourly_metrics = (
            self.table.read_or_empty(updates.schema)
            .unionByName(updates)
            .groupBy("window_start")
            .agg(
                F.max("raw_rows").alias("raw_rows"),
                F.sum("requests").alias("requests"),
                F.max("incomplete_rows").alias("incomplete_rows"),
                F.max("newest_load").alias("newest_load"),
            )
        )
        self.table.replace(hourly_metrics, label)
