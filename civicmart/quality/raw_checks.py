"""Checks on the raw log, which still contains superseded and duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.keys import null_safe_composite_key
from civicmart.functions.rows import sum_or_zero, most_frequent_value
from civicmart.operators.frames import union_all
from civicmart.operators.skew import repartition_unless_skewed, lookup_join
from civicmart.plans.staging import (
    TYPED_ATTRIBUTES,
    raw_fields,
    tie_break_fields,
    get_latest_raw_rows,
)
from civicmart.schemas import JOIN_FIELDS, SOURCE_FIELDS, VALUE_FIELDS
from civicmart.session import checkpoint


def find_duplicate_requests(raw: DataFrame) -> DataFrame:
    """Find requests with multiple raw rows, flagging those with conflicts in their latest load.

    Rows are compared by a SHA-256 digest of their fields to avoid shuffling the full values.
    """
    digest = F.unhex(F.sha2(null_safe_composite_key(*VALUE_FIELDS), 256))
    hashed = raw.select("unique_key", "_loaded_at", digest.alias("variant"))
    hashed = (
        repartition_unless_skewed(hashed, ["unique_key"])
        .groupBy(*hashed.columns)
        .count()
    )
    load_stats = (
        hashed.groupBy("unique_key", "_loaded_at")
        .agg(F.sum("count").alias("raw_rows"), F.expr("count(*) > 1 AS is_tied"))
        .groupBy("unique_key")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.count("*").alias("loads"),
            F.max_by("is_tied", "_loaded_at").alias("latest_is_tied"),
        )
    )
    variant_stats = hashed.groupBy("unique_key").agg(
        F.count_distinct("variant").alias("variants"),
        F.expr("sum(count) > 1 AS is_repeated"),
    )
    return load_stats.join(variant_stats.filter("is_repeated"), "unique_key").select(
        "unique_key", "raw_rows", "loads", "variants", "latest_is_tied"
    )


def find_missing_values(raw: DataFrame) -> DataFrame:
    """Find nulls that exclude a staged request from the fact table, with the last known raw value.

    A single aggregation finds both the latest row and the latest non-null value of every field.
    """
    columns = (*JOIN_FIELDS, "created_at")
    fields = raw_fields(columns)

    def last_non_null(field: str) -> Column:
        non_null = F.when(F.isnotnull(field), F.struct("_loaded_at", field))
        return F.max(non_null)[field].alias(field)

    def check_missing(column: str, field: str) -> Column:
        parse = TYPED_ATTRIBUTES[column].read if column in TYPED_ATTRIBUTES else F.col
        details = F.struct(
            F.lit(column).alias("column_name"), F.col(field).alias("last_known")
        )
        return F.when(F.isnull(parse(f"winner.{field}")), details)

    latest_row = F.max(F.struct("_loaded_at", *tie_break_fields(fields))).alias(
        "winner"
    )
    return (
        raw.groupBy("unique_key")
        .agg(latest_row, *map(last_non_null, fields))
        .select("unique_key", F.inline(F.array(*map(check_missing, columns, fields))))
        .filter("column_name IS NOT NULL")
    )


def find_cast_errors(raw: DataFrame) -> DataFrame:
    """Find raw values that cannot be cast, flagging those that would fail strict staging."""
    parsers = dict(TYPED_ATTRIBUTES.values())

    def check_cast(field: str) -> Column:
        details = F.struct(
            F.lit(field).alias("column_name"), F.col(field).alias("raw_value")
        )
        return F.when(F.isnull(parsers[field](field)), details)

    def select_errors(df: DataFrame) -> DataFrame:
        errors = F.inline(F.array(*map(check_cast, parsers)))
        return df.select("unique_key", errors).filter("raw_value IS NOT NULL")

    keys = ["unique_key", "column_name", "raw_value"]
    error_counts = checkpoint(
        select_errors(raw).groupBy(*keys).agg(F.count("*").alias("raw_rows"))
    )
    affected = lookup_join(
        raw, error_counts.select("unique_key"), ["unique_key"], "left_semi"
    )
    blocking = select_errors(get_latest_raw_rows(affected, list(parsers)))
    return error_counts.join(
        blocking.withColumn("blocks_staging", F.lit(True)), keys, "left"
    ).fillna({"blocks_staging": False})


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute completeness, cardinality, max length and most frequent value per source field."""
    counts = raw.unpivot([], SOURCE_FIELDS, "column_name", "value").groupBy(
        "column_name", "value"
    )
    all_columns = raw.sparkSession.range(1).select(
        F.explode(F.lit(list(SOURCE_FIELDS))).alias("column_name")
    )
    return (
        union_all([counts.count(), all_columns])
        .groupBy("column_name")
        .agg(
            sum_or_zero(F.expr("if(value IS NULL, count, 0)")).alias("null_rows"),
            sum_or_zero(F.expr("if(trim(value) = '', count, 0)")).alias("blank_rows"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).cast("long").alias("max_length"),
            most_frequent_value("value", "count").alias("top_value"),
            F.max(F.expr("if(value IS NULL, 0, count)")).alias("top_rows"),
        )
    )
