"""Audit metrics for pulls, pages and loader runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.rows import sum_or_zero
from civicmart.operators.frames import union_all
from civicmart.operators.intervals import AsOfTimeline
from civicmart.operators.skew import lookup_join
from civicmart.schemas import SOURCE_FIELDS
from civicmart.session import checkpoint
from civicmart.sources.pages import (
    HTTP_OK,
    KEY_ONLY_SCHEMA,
    validate_pages,
    with_field_types,
)


def audit_pulls(pages_df: DataFrame) -> DataFrame:
    """Return response, retry, failure and record counts per pull, with a completeness flag.

    A pull is complete if it reached a partial page and no earlier page is missing.
    """
    responses_df = checkpoint(
        validate_pages(pages_df, KEY_ONLY_SCHEMA).selectExpr(
            "pull_id",
            "page_offset",
            "page_limit",
            "attempt",
            f"http_status <=> {HTTP_OK} AS answered",
            "if(reason IS NULL, size(records), NULL) AS records",
        )
    )
    totals_df = responses_df.groupBy("pull_id").agg(
        F.count("*").alias("responses"),
        F.expr("count_if(attempt > 1) AS retries"),
        F.expr("count_if(NOT answered) AS failed"),
        F.expr("count_if(answered AND records IS NULL) AS rejected"),
        sum_or_zero("records").alias("records"),
    )
    completeness_df = _check_pull_completeness(
        responses_df.filter("records IS NOT NULL")
    )
    return totals_df.join(completeness_df, "pull_id", "left").fillna(
        {"is_complete": False}
    )


def _check_pull_completeness(accepted_df: DataFrame) -> DataFrame:
    """Compare the actual and expected page counts before each pull's first partial page."""
    last_offsets_df = (
        accepted_df.filter("records < page_limit")
        .groupBy("pull_id", "page_limit")
        .agg(F.min("page_offset").alias("last_offset"))
    )
    is_preceding_page = "page_offset >= 0 AND page_offset < last_offset AND page_offset % page_limit = 0"
    return (
        lookup_join(
            accepted_df.select("pull_id", "page_offset").distinct(),
            last_offsets_df,
            ["pull_id"],
        )
        .groupBy("pull_id", "page_limit", "last_offset")
        .agg(F.count_if(F.expr(is_preceding_page)).alias("pages_before"))
        .groupBy("pull_id")
        .agg(F.expr("any(pages_before * page_limit >= last_offset) AS is_complete"))
    )


def detect_schema_drift(pages_df: DataFrame) -> DataFrame:
    """List each top-level field and JSON type in the landed records, and when it was seen.

    This exposes fields that the fixed schema silently drops and fields with inconsistent types.
    """
    successful_df = pages_df.filter(F.col("http_status") == HTTP_OK).dropDuplicates(
        ["page_id"]
    )
    field_counts_df = (
        with_field_types(successful_df)
        .select("page_id", "fetched_at", F.inline(F.flatten("records")))
        .groupBy("page_id", "fetched_at", "field_name", "json_type")
        .count()
    )
    return field_counts_df.groupBy("field_name", "json_type").agg(
        F.sum("count").alias("records"),
        F.count("*").alias("pages"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.col("field_name").isin(*SOURCE_FIELDS).alias("in_schema"),
    )


def audit_runs(raw_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each loader run's completion status and its row, page and (new) request counts.

    Each raw row is attributed to the most recently started run as of its load time.
    """
    run_timeline = AsOfTimeline(
        runs_df.groupBy("started_at").agg(F.max("run_id").alias("run_id")), "started_at"
    )

    def aggregate_by_run(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return (
            run_timeline.join(df, "_loaded_at")
            .groupBy("run_id")
            .agg(*map(F.expr, agg_exprs))
        )

    loads_df = raw_df.select("unique_key", "_loaded_at")
    pages_df = loads_df.groupBy("_loaded_at").count()
    first_loads_df = loads_df.groupBy("unique_key").agg(
        F.min("_loaded_at").alias("_loaded_at")
    )
    metrics_df = union_all(
        [
            aggregate_by_run(pages_df, "sum(count) AS raw_rows", "count(*) AS pages"),
            aggregate_by_run(loads_df, "count(DISTINCT unique_key) AS requests"),
            aggregate_by_run(first_loads_df, "count(*) AS new_requests"),
        ]
    )
    return (
        runs_df.join(metrics_df, "run_id", "left")
        .groupBy("run_id", "run_kind", F.isnotnull("snapshot_at").alias("finished"))
        .agg(*[sum_or_zero(name).alias(name) for name in metrics_df.columns[1:]])
    )
