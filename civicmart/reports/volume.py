"""Reports on request volume and category mix over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.times import weekday_name
from civicmart.operators.calendar import fill_missing_days
from civicmart.plans.dimensions import categorize
from civicmart.reports.kpis import month_start, request_total
from civicmart.session import checkpoint


def volume_trend(requests: DataFrame) -> DataFrame:
    """Return gap-filled daily borough volume with a 7-day mean, weekly change and running total."""
    daily_counts = checkpoint(
        requests.groupBy("borough", "full_date").agg(request_total())
    )
    [date_range] = daily_counts.agg(F.min("full_date"), F.max("full_date")).collect()
    by_borough = Window.partitionBy("borough").orderBy("full_date")
    return fill_missing_days(daily_counts, ["borough"], *date_range).withColumns(
        {
            "avg_7d": F.avg("requests").over(by_borough.rowsBetween(-6, 0)),
            "week_change": F.col("requests") - F.lag("requests", 7).over(by_borough),
            "running_total": F.sum("requests").over(by_borough),
        }
    )


def category_monthly_share(requests: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute each category's share of monthly borough volume and its month-over-month change.

    The change is null if the borough had no requests in the previous calendar month.
    """
    type_counts = requests.groupBy(month_start(), "borough", "complaint_type").count()
    category_counts = (
        categorize(type_counts, mapping)
        .groupBy("month_start", "borough", "category")
        .agg(F.sum("count").alias("requests"))
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    by_borough = Window.partitionBy("borough").orderBy(month_index)
    by_category = Window.partitionBy("borough", "category").orderBy(month_index)
    share = F.col("requests") / F.sum("requests").over(by_borough.rangeBetween(0, 0))
    has_previous_month = F.count("*").over(by_borough.rangeBetween(-1, -1)) > 0
    previous_share = F.coalesce(
        F.max("share").over(by_category.rangeBetween(-1, -1)), F.lit(0.0)
    )
    return category_counts.withColumn("share", share).withColumn(
        "share_change", F.when(has_previous_month, F.col("share") - previous_share)
    )


def weekday_hour_profile(requests: DataFrame) -> DataFrame:
    """Count each agency's requests by weekday and UTC hour, with the peak on any single date."""
    hour = F.hour("created_at").cast("long").alias("hour_of_day")
    hourly_counts = (
        requests.groupBy("agency", "full_date", hour)
        .count()
        .groupBy(
            "agency", weekday_name("full_date").alias("day_of_week"), "hour_of_day"
        )
        .agg(F.sum("count").alias("requests"), F.max("count").alias("peak_requests"))
    )
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy("agency"))
    return hourly_counts.select(
        "agency",
        "day_of_week",
        "hour_of_day",
        "requests",
        share.alias("share"),
        "peak_requests",
    )


def volume_spikes(
    requests: DataFrame, weeks: int = 4, min_score: float = 3.0
) -> DataFrame:
    """Detect daily volume spikes per borough and complaint type.

    The baseline is the mean for the same weekday over the previous ``weeks`` weeks. The score is
    the excess in Poisson standard deviations, so rare and common types are comparable.
    """
    daily_counts = checkpoint(
        requests.groupBy("borough", "complaint_type", "full_date").agg(request_total())
    )
    baseline_window = (
        Window.partitionBy("borough", "complaint_type", F.weekday("full_date"))
        .orderBy(F.unix_date("full_date"))
        .rangeBetween(-7 * weeks, -1)
    )
    expected = F.coalesce(F.sum("requests").over(baseline_window), F.lit(0)) / weeks
    first_eligible_date = daily_counts.agg(
        F.date_add(F.min("full_date"), 7 * weeks)
    ).scalar()
    return (
        daily_counts.withColumn("expected", expected)
        .withColumn("score", F.expr("(requests - expected) / sqrt(expected + 1)"))
        .filter(
            (F.col("score") >= min_score) & (F.col("full_date") >= first_eligible_date)
        )
    )
