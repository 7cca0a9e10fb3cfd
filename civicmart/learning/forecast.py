"""Daily request volume forecasts per agency."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.rows import sum_or_zero
from civicmart.session import checkpoint

# The level is an exponentially weighted average of the full history, with this half-life in days.
LEVEL_HALF_LIFE = 7
# Weekly seasonality changes slowly and is noisy, so it uses a longer half-life.
PATTERN_HALF_LIFE = 56
# Agency seasonality is shrunk towards a citywide prior, weighted as this many requests.
PATTERN_PRIOR = 150


def forecast_volume(requests: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Return each agency's forecast and actual request counts for ``days`` days from ``start``.

    The forecast is the agency's recent level times its day-of-week seasonality, and uses only
    requests created before ``start``.
    """
    daily_counts = checkpoint(requests.groupBy("agency", "full_date").count())
    history = daily_counts.filter(F.col("full_date") < start)
    age_days = F.datediff(F.lit(start), "full_date")

    def decay_weight(half_life: int) -> Column:
        """Return a day's weight, decayed in weekly steps to avoid day-of-week bias."""
        return F.pow(F.lit(0.5), F.floor((age_days - 1) / 7) * 7 / half_life)

    weighted_count = F.col("count") * decay_weight(PATTERN_HALF_LIFE)
    per_weekday = F.array(
        *[
            sum_or_zero(F.when(F.weekday("full_date") == day, weighted_count))
            for day in range(7)
        ]
    )
    [(city_counts, history_days)] = history.agg(
        per_weekday, F.coalesce(F.max(age_days), F.lit(1))
    ).collect()
    city_shares = F.lit([(count + 1) / (sum(city_counts) + 7) for count in city_counts])
    weighted_days = sum(
        0.5 ** (day // 7 * 7 / LEVEL_HALF_LIFE) for day in range(history_days)
    )
    agency_stats = history.groupBy("agency").agg(
        (F.sum(F.col("count") * decay_weight(LEVEL_HALF_LIFE)) / weighted_days).alias(
            "level"
        ),
        per_weekday.alias("per_weekday"),
        F.sum(weighted_count).alias("seen"),
    )

    weekday = F.weekday("full_date")
    share = (F.col("per_weekday")[weekday] + PATTERN_PRIOR * city_shares[weekday]) / (
        F.col("seen") + PATTERN_PRIOR
    )
    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    return (
        agency_stats.withColumn("full_date", F.explode(horizon))
        .join(daily_counts, ["agency", "full_date"], "left")
        .select(
            "agency",
            "full_date",
            F.coalesce("count", F.lit(0)).alias("actual_requests"),
            (7 * F.col("level") * share).alias("forecast_requests"),
        )
    )
