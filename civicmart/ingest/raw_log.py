"""Change detection and compaction across consecutive loads of a request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.parsing import read_time
from civicmart.functions.rows import is_distinct_from
from civicmart.plans.staging import DEDUP_ORDER, pack_fields, build_load_sequences
from civicmart.schemas import VALUE_FIELDS


def compact_raw_log(raw_df: DataFrame) -> DataFrame:
    """Collapse consecutive identical loads of a request into one row per version.

    Each version keeps its first and last load time and its load count. Every change is
    preserved, even if it is later reverted.
    """
    version_start = F.when(is_distinct_from("previous", "fields"), F.col("_loaded_at"))
    return (
        build_load_sequences(raw_df)
        .with_previous("previous", F.col("fields"))
        .transform(lambda df: df.withColumn("starts", version_start).drop("previous"))
        .with_previous("continues", F.col("starts"))
        .rows.withColumn("stretch", F.coalesce("starts", "continues"))
        .groupBy("unique_key", "stretch", "fields")
        .agg(F.max("_loaded_at").alias("last_loaded_at"), F.count("*").alias("loads"))
        .selectExpr(
            "unique_key", "fields.*", "stretch AS _loaded_at", "last_loaded_at", "loads"
        )
    )


def detect_field_changes(raw_df: DataFrame) -> DataFrame:
    """Return one row per field whose string value differs from the request's previous load."""
    load_pairs_df = (
        build_load_sequences(raw_df)
        .with_previous("previous", F.struct("_loaded_at", "fields"))
        .rows
    )
    changes_sql = ", ".join(
        f"if(previous.fields.{name} <=> fields.{name}, NULL, struct('{name}' AS column_name, "
        f"previous.fields.{name} AS old_value, fields.{name} AS new_value))"
        for name in VALUE_FIELDS
    )
    return (
        load_pairs_df.filter("previous IS NOT NULL")
        .selectExpr(
            "unique_key",
            "_loaded_at",
            "previous._loaded_at AS previous_loaded_at",
            f"inline(array({changes_sql}))",
        )
        .filter("column_name IS NOT NULL")
    )


def summarize_reload_effects(
    before_df: DataFrame, after_df: DataFrame, appended_only: bool = False
) -> DataFrame:
    """Return each request's total and appended row counts and staged status after a reload.

    With ``appended_only``, ``after_df`` holds only the new rows, so existing rows are read once.
    """

    def pack_and_tag(raw_df: DataFrame, is_old: bool) -> DataFrame:
        return pack_fields(raw_df, ["status", "closed_date"]).withColumn(
            "is_old", F.lit(is_old)
        )

    is_old = F.col("is_old")
    load_struct = F.struct(*DEDUP_ORDER)
    requests_df = (
        pack_and_tag(before_df, True)
        .unionByName(pack_and_tag(after_df, False))
        .groupBy("unique_key")
        .agg(
            F.count_if(is_old).alias("old_rows"),
            F.count_if(~is_old).alias("raw_rows"),
            F.max(F.when(is_old, load_struct)).alias("old"),
            F.max(F.when(~is_old, load_struct)).alias("new"),
        )
    )
    if appended_only:
        full_log_columns = {
            "raw_rows": F.expr("old_rows + raw_rows"),
            "new": F.greatest("old", "new"),
        }
        requests_df = requests_df.withColumns(full_log_columns)
    # Rows with a null key can't match an existing request, so they all count as appended.
    return requests_df.filter("raw_rows > 0").select(
        "unique_key",
        "raw_rows",
        F.expr("raw_rows - if(unique_key IS NULL, 0, old_rows) AS appended_rows"),
        F.expr("if(unique_key IS NULL, NULL, old.fields.status) AS previous_status"),
        "new.fields.status",
        read_time("new.fields.closed_date").alias("closed_at"),
        "new._loaded_at",
    )
