"""Dashboard KPIs."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.rows import sum_or_zero
from civicmart.functions.times import is_weekend, weekday_name
from civicmart.operators.frames import union_all
from civicmart.operators.ranking import top_n_per_group
from civicmart.schemas import LOCATION


def request_total() -> Column:
    """Return a row count aggregate aliased as ``requests``."""
    return F.count("*").alias("requests")


def month_start() -> Column:
    """Return the first day of a request's creation month, aliased as ``month_start``."""
    return F.trunc("full_date", "month").alias("month_start")


def daily_volume(requests: DataFrame) -> DataFrame:
    """Count requests per creation date."""
    return (
        requests.groupBy("full_date")
        .agg(request_total())
        .select(
            "full_date",
            weekday_name("full_date").alias("day_of_week"),
            is_weekend("full_date").alias("is_weekend"),
            "requests",
        )
    )


def top_complaint_types(requests: DataFrame, size: int = 10) -> DataFrame:
    """Return the most frequent complaint types and their overall share, breaking ties by name."""
    counts = _with_share(requests.groupBy("complaint_type").agg(request_total()))
    top = top_n_per_group(counts, [], [F.desc("requests"), "complaint_type"], size)
    return top.select("place", "complaint_type", "requests", "share")


def top_types_by_agency(requests: DataFrame, size: int = 3) -> DataFrame:
    """Return each agency's most frequent complaint types, with their share of its requests."""
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy("agency"))
    counts = requests.groupBy("agency", "complaint_type").agg(request_total())
    order = [F.desc("requests"), "complaint_type"]
    top = top_n_per_group(counts.withColumn("share", share), ["agency"], order, size)
    return top.select("agency", "place", "complaint_type", "requests", "share")


def resolution_by_borough(requests: DataFrame) -> DataFrame:
    """Compute mean resolution hours per borough. Open requests are excluded from the mean."""
    return requests.groupBy("borough").agg(
        request_total(),
        F.count_if("is_resolved").alias("resolved"),
        F.avg("resolution_time_hours").alias("avg_resolution_hours"),
    )


def open_vs_resolved(requests: DataFrame) -> DataFrame:
    """Return the count and share of requests with and without a closing timestamp."""
    return _with_share(requests.groupBy("is_resolved").agg(request_total()))


def scorecards(requests: DataFrame) -> DataFrame:
    """Return one row with total requests, mean resolution hours and the number of agencies."""
    return (
        requests.groupBy("agency")
        .agg(*_additive_measures())
        .agg(
            sum_or_zero("requests").alias("total_requests"),
            _mean_hours(),
            F.count("agency").alias("agencies"),
        )
    )


def kpi_cube(requests: DataFrame) -> DataFrame:
    """Build a KPI cube over month, borough, agency and complaint type; null marks a total.

    Each location is in one borough, so distinct location counts are additive across boroughs. Only
    the other three dimensions are exploded per location, and boroughs are rolled up from that
    small result.
    """
    dimensions = ("month_start", "agency", "complaint_type")
    sums = [
        F.sum(name).alias(name) for name in ("requests", "resolved", "timed", "hours")
    ]

    def add_rollup_rows(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn(name, F.explode(F.array(name, F.lit(None))))

    cells = requests.groupBy(*LOCATION, month_start(), *dimensions[1:]).agg(
        *_additive_measures()
    )
    for name in dimensions:
        cells = add_rollup_rows(cells, name)
    per_borough = (
        cells.groupBy(*LOCATION, *dimensions)
        .agg(*sums)
        .groupBy("borough", *dimensions)
        .agg(*sums, F.count("*").alias("locations"))
    )
    return (
        add_rollup_rows(per_borough, "borough")
        .groupBy("month_start", "borough", "agency", "complaint_type")
        .agg(*sums[:2], _mean_hours(), F.sum("locations").alias("locations"))
    )


def kpi_restatement(
    before: DataFrame, after: DataFrame, reported_until: date
) -> DataFrame:
    """Return daily borough metrics before ``reported_until`` that differ between two snapshots."""
    snapshots = {"before": before, "after": after}
    metrics = {
        "requests": "1",
        "resolved": "int(is_resolved)",
        "hours": "resolution_time_hours",
    }
    combined = union_all(
        requests.filter(F.col("full_date") < reported_until).selectExpr(
            "full_date",
            "borough",
            *[f"{sql} AS {name}_{suffix}" for name, sql in metrics.items()],
        )
        for suffix, requests in snapshots.items()
    )
    columns = [f"{name}_{suffix}" for name in metrics for suffix in snapshots]
    return (
        combined.groupBy("full_date", "borough")
        .agg(*[sum_or_zero(column).alias(column) for column in columns])
        .filter(" OR ".join(f"{name}_before != {name}_after" for name in metrics))
    )


def _with_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "share", F.col("requests") / counts.agg(F.sum("requests")).scalar()
    )


def _additive_measures() -> list[Column]:
    return [
        request_total(),
        F.count_if("is_resolved").alias("resolved"),
        F.count("resolution_time_hours").alias("timed"),
        F.sum("resolution_time_hours").alias("hours"),
    ]


def _mean_hours() -> Column:
    return F.try_divide(F.sum("hours"), F.sum("timed")).alias("avg_resolution_hours")
