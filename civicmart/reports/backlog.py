"""Backlog and aging reports for open requests."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.times import DAY, elapsed_whole_units
from civicmart.operators.calendar import fill_missing_days
from civicmart.reports.kpis import request_total
from civicmart.session import checkpoint

# Maps each age band to its inclusive lower bound in whole days.
AGE_BANDS = {"0-1": 0, "2-7": 2, "8-30": 8, "31-90": 31, "91+": 91}


def daily_backlog(requests: DataFrame) -> DataFrame:
    """Compute opened, closed and backlog counts and the mean backlog age per agency and day.

    Each request's creation day is added to a running sum when it opens and subtracted when it
    closes. This gives the mean age without exploding requests into one row per open day.
    """
    deltas = F.expr("""inline(array(
            struct(full_date, 1 AS opened, 0 AS closed, unix_date(full_date) AS creation_days),
            struct(date(closed_at) AS full_date, 0 AS opened, 1 AS closed,
                   -unix_date(full_date) AS creation_days)
        ))""")
    daily = checkpoint(
        requests.filter("closed_at IS NULL OR closed_at >= created_at")
        .select("agency", deltas)
        .groupBy("agency", "full_date")
        .agg(
            *[F.sum(name).alias(name) for name in ("opened", "closed", "creation_days")]
        )
    )
    [date_range] = (
        daily.filter("opened > 0").agg(F.min("full_date"), F.max("full_date")).collect()
    )
    running_window = Window.partitionBy("agency").orderBy("full_date")
    backlog = F.sum(F.expr("opened - closed")).over(running_window)
    total_age_days = backlog * F.unix_date("full_date") - F.sum("creation_days").over(
        running_window
    )
    return (
        fill_missing_days(daily, ["agency"], *date_range)
        .withColumns(
            {"backlog": backlog, "avg_age_days": F.try_divide(total_age_days, backlog)}
        )
        .drop("creation_days")
    )


def open_request_aging(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Count requests with no ``closed_at`` per agency and age band, with the oldest in each."""
    age = elapsed_whole_units(DAY, "created_at", as_of)
    band = F.coalesce(
        *[F.when(age >= days, name) for name, days in reversed(AGE_BANDS.items())]
    )
    return (
        staged.filter(F.isnull("closed_at") & (F.col("created_at") <= as_of))
        .groupBy("agency", band.alias("age_band"))
        .agg(
            request_total(),
            F.count_if(F.col("due_at") < as_of).alias("overdue"),
            F.min_by("unique_key", F.struct("created_at", "unique_key")).alias(
                "oldest_key"
            ),
            F.min("created_at").alias("oldest_created_at"),
        )
    )
