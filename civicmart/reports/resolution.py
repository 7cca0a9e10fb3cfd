"""Resolution time reports for service requests."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.times import DAY, SECOND, elapsed_hours, elapsed_whole_units

PERCENTILES = (50, 90, 99)


def resolution_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact resolution time percentiles in hours per agency and complaint type.

    Negative durations are excluded. Hours are integers, so a histogram avoids sorting the requests.
    """
    group_cols = ("agency", "complaint_type")
    histogram = (
        requests.filter("resolution_time_hours >= 0")
        .groupBy(*group_cols, F.col("resolution_time_hours").alias("hours"))
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(Window.partitionBy(*group_cols).orderBy("hours")),
        )
        .withColumn("total", F.sum("count").over(Window.partitionBy(*group_cols)))
    )
    return histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("resolved"),
        *[
            F.expr(
                f"min(hours) FILTER (WHERE 100 * reached >= {p} * total) AS p{p}_hours"
            )
            for p in PERCENTILES
        ],
        F.max("hours").alias("max_hours"),
    )


def approx_resolution_percentiles(
    requests: DataFrame, rank_error: float = 1e-4
) -> DataFrame:
    """Estimate resolution percentiles in seconds per borough and citywide (null borough).

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    quantiles = [p / 100 for p in PERCENTILES]
    estimates = F.percentile_approx("seconds", quantiles, int(1 / rank_error))
    return (
        requests.filter("closed_at >= created_at")
        .withColumn("seconds", elapsed_whole_units(SECOND, "created_at", "closed_at"))
        .rollup("borough")
        .agg(F.count("*").alias("resolved"), estimates.alias("estimates"))
        .selectExpr(
            "borough",
            "resolved",
            *[f"estimates[{i}] AS p{p}_seconds" for i, p in enumerate(PERCENTILES)],
        )
    )


def borough_service_gap(requests: DataFrame) -> DataFrame:
    """Compare each borough's mean resolution hours with the citywide mean for its complaint mix.

    A ratio above 1 means slower service than the citywide average for the same complaints.
    """
    by_complaint = Window.partitionBy("complaint_type", "descriptor")
    return (
        requests.filter("resolution_time_hours >= 0")
        .groupBy("borough", "complaint_type", "descriptor")
        .agg(F.count("*").alias("cases"), F.sum("resolution_time_hours").alias("hours"))
        .withColumn(
            "usual",
            F.sum("hours").over(by_complaint) / F.sum("cases").over(by_complaint),
        )
        .groupBy("borough")
        .agg(
            F.sum("cases").alias("resolved"),
            F.expr("sum(hours) / sum(cases) AS actual_hours"),
            F.expr("sum(usual * cases) / sum(cases) AS expected_hours"),
        )
        .withColumn("service_ratio", F.try_divide("actual_hours", "expected_hours"))
    )


def due_date_compliance(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Count on-time, late, overdue and not-yet-due requests per agency and due month."""
    is_open = F.isnull("closed_at")
    is_late = F.expr("closed_at > due_at")
    is_due = F.col("due_at") < as_of
    on_time_count = F.count_if(F.expr("closed_at <= due_at"))
    return (
        staged.filter("due_at IS NOT NULL")
        .groupBy("agency", F.trunc("due_at", "month").alias("due_month"))
        .agg(
            on_time_count.alias("on_time"),
            F.count_if(is_late).alias("late"),
            F.count_if(is_open & is_due).alias("overdue"),
            F.count_if(is_open & ~is_due).alias("not_due"),
            F.try_divide(on_time_count, F.count_if(~is_open | is_due)).alias(
                "on_time_share"
            ),
            F.avg(F.when(is_late, elapsed_hours("due_at", "closed_at"))).alias(
                "avg_hours_late"
            ),
        )
    )


def resolution_survival(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of open requests by agency and age in days.

    Unlike a mean over closed requests, this includes those still open at ``as_of`` as censored.
    """
    is_closed = F.coalesce(F.col("closed_at") <= as_of, F.lit(False))
    age_days = elapsed_whole_units(
        DAY, "created_at", F.least("closed_at", F.lit(as_of))
    )
    durations = (
        staged.filter(F.col("created_at") <= as_of)
        .filter("closed_at IS NULL OR closed_at >= created_at")
        .groupBy("agency", age_days.alias("age_days"))
        .agg(
            F.count_if(is_closed).alias("closed"),
            F.count_if(~is_closed).alias("censored"),
        )
    )
    by_agency = Window.partitionBy("agency")
    at_risk = F.sum(F.expr("closed + censored")).over(
        by_agency.orderBy(F.desc("age_days"))
    )
    survival = F.product(F.expr("1 - closed / at_risk")).over(
        by_agency.orderBy("age_days")
    )
    return durations.select(
        "agency", "age_days", at_risk.alias("at_risk"), "closed", "censored"
    ).withColumn("still_open", survival)
