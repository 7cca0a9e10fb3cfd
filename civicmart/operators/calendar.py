"""Date spines and gap filling for daily time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.functions.rows import sum_or_zero
from civicmart.operators.frames import union_all


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one ``full_date`` per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    if end <= start:
        raise ValueError(f"The end {end} must come after the start {start}")
    days = spark.range((end - start).days, numPartitions=1)
    return days.select(F.date_add(F.lit(start), F.expr("int(id)")).alias("full_date"))


def fill_missing_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    first_date: date | None,
    last_date: date | None,
) -> DataFrame:
    """Return one row per key and ``full_date`` in the inclusive range, zero-filling missing days.

    The other columns of ``daily_df`` must be counts or sums. Days outside the range are dropped.
    """
    first_day = F.lit(first_date).cast("date")
    last_day = F.lit(last_date).cast("date")
    measures = [name for name in daily_df.columns if name not in (*keys, "full_date")]
    all_dates = F.explode(F.sequence(first_day, last_day))
    spine = daily_df.select(*keys).distinct().withColumn("full_date", all_dates)
    padded = union_all(
        [daily_df.filter(F.col("full_date").between(first_day, last_day)), spine]
    )
    return padded.groupBy(*keys, "full_date").agg(
        *[sum_or_zero(name).alias(name) for name in measures]
    )
