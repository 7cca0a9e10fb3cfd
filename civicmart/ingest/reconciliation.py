"""Reconcile the warehouse against the current state of the source."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.parsing import read_time
from civicmart.functions.rows import sum_or_zero
from civicmart.plans.staging import get_latest_raw_rows
from civicmart.schemas import VALUE_FIELDS
from civicmart.sources.portal import lookback_start

LOOKBACK_DAYS = (1, 2, 7, 14, 30, 90)


def reconcile(
    source_df: DataFrame, raw_df: DataFrame, source_start: datetime
) -> DataFrame:
    """Return requests never loaded (missing), changed (stale) or deleted upstream (withdrawn).

    The source only serves requests created since ``source_start``, so older requests are not
    flagged as withdrawn.
    """
    is_withdrawn = F.isnull("source") & (
        read_time("warehouse.created_date") >= source_start
    )
    finding = (
        F.when(F.isnull("warehouse"), "missing")
        .when(F.expr("source != warehouse"), "stale")
        .when(is_withdrawn, "withdrawn")
    )
    changed_fields_sql = ", ".join(
        f"if(source.{name} <=> warehouse.{name}, NULL, '{name}')"
        for name in VALUE_FIELDS
    )
    return (
        _join_source_and_warehouse(source_df, raw_df, "full")
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .selectExpr(
            "unique_key",
            "finding",
            f"if(finding = 'stale', concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields",
            "warehouse.status AS warehouse_status",
            "source.status AS source_status",
            "_loaded_at",
        )
    )


def lookback_coverage(
    source_df: DataFrame,
    raw_df: DataFrame,
    clock: datetime,
    lookbacks: Sequence[int] = LOOKBACK_DAYS,
) -> DataFrame:
    """Count, per lookback, the records a pull at ``clock`` would fetch and changes it would miss.

    A pull filters by creation date, so it misses updates to requests older than its lookback.
    """
    daily_counts_df = (
        _join_source_and_warehouse(source_df, raw_df, "left")
        .groupBy(F.to_date(read_time("source.created_date")).alias("created_day"))
        .agg(
            F.count("*").alias("records"),
            F.expr("count_if(warehouse IS NULL) AS missing"),
            F.expr("count_if(source != warehouse) AS stale"),
        )
    )

    def build_lookback_metrics(days: int):
        in_window = F.col("created_day") >= lookback_start(clock, days)
        aliases = {
            "records": "fetched",
            "missing": "missing_fetched",
            "stale": "stale_fetched",
        }
        sums = [
            sum_or_zero(F.when(in_window, F.col(column))).alias(aliases[column])
            for column in aliases
        ]
        return F.struct(F.lit(days).cast("long").alias("lookback_days"), *sums)

    totals_df = daily_counts_df.agg(
        F.array(*map(build_lookback_metrics, lookbacks)).alias("pulls"),
        sum_or_zero(F.expr("missing + stale")).alias("behind"),
    )
    captured_count = F.expr("missing_fetched + stale_fetched")
    return (
        totals_df.select(F.inline("pulls"), "behind")
        .withColumn("left_behind", F.col("behind") - captured_count)
        .withColumn("coverage", F.try_divide(captured_count, "behind"))
        .drop("behind")
    )


def _join_source_and_warehouse(
    source_df: DataFrame, raw_df: DataFrame, how: str
) -> DataFrame:
    """Join each request's fields as ``source`` and ``warehouse`` structs, null where unmatched."""
    values = F.struct(*VALUE_FIELDS)
    latest_df = get_latest_raw_rows(raw_df).select(
        "unique_key", "_loaded_at", values.alias("warehouse")
    )
    return source_df.select("unique_key", values.alias("source")).join(
        latest_df, "unique_key", how
    )
