"""Ingestion monitors for source freshness and null rate anomalies."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.times import DAY, SECOND, elapsed_whole_units
from civicmart.operators.frames import union_all
from civicmart.schemas import JOIN_FIELDS

# A null in any of these raw fields excludes the request from the fact table.
REQUIRED_FIELDS = ("created_date", *JOIN_FIELDS)


def source_freshness(
    raw: DataFrame,
    as_of: datetime,
    warn_after: timedelta = DAY,
    error_after: timedelta = 7 * DAY,
) -> DataFrame:
    """Return the age of the latest load, overall and per agency. The state is error if none exists."""
    agencies = raw.groupBy("agency").agg(F.max("_loaded_at").alias("newest_load"))
    source = agencies.agg(F.max("newest_load").alias("newest_load"))
    scopes = union_all(
        [
            agencies.selectExpr("'agency' AS scope", "*"),
            source.selectExpr("'source' AS scope", "*"),
        ]
    )
    age = elapsed_whole_units(SECOND, "newest_load", as_of)
    state = (
        F.when(age <= warn_after // SECOND, "pass")
        .when(age <= error_after // SECOND, "warn")
        .otherwise("error")
    )
    return scopes.withColumns({"age_seconds": age, "state": state})


def null_share_alerts(
    raw: DataFrame, baseline_days: int = 7, factor: int = 2, min_null_rows: int = 5
) -> DataFrame:
    """Compare each required field's null rate per load day with a trailing baseline.

    Alert when there are at least ``min_null_rows`` nulls and the rate exceeds the baseline
    multiplied by ``factor``.
    """
    daily = (
        raw.groupBy(F.to_date("_loaded_at").alias("load_day"))
        .agg(
            F.count("*").alias("raw_rows"),
            *[
                F.expr(f"count_if({field} IS NULL) AS {field}")
                for field in REQUIRED_FIELDS
            ],
        )
        .unpivot(["load_day", "raw_rows"], REQUIRED_FIELDS, "column_name", "null_rows")
    )
    window = (
        Window.partitionBy("column_name")
        .orderBy(F.unix_date("load_day"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_nulls = F.sum("null_rows").over(window)
    baseline_rows = F.sum("raw_rows").over(window)
    # Cross-multiply as decimals to keep the comparison exact and avoid overflow.
    nulls, rows = (
        F.col(name).cast("decimal(19, 0)") for name in ("null_rows", "raw_rows")
    )
    alert = (nulls >= min_null_rows) & (
        nulls * baseline_rows > rows * baseline_nulls * factor
    )
    return daily.select(
        "load_day",
        "column_name",
        "raw_rows",
        "null_rows",
        (baseline_nulls / baseline_rows).alias("baseline_share"),
        F.coalesce(alert, F.lit(False)).alias("alert"),
    )
