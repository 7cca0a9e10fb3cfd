"""Incrementally update the fact table and daily KPIs from the stream of loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.operators.changes import DELETED, filter_by_changed_keys
from civicmart.operators.frames import union_all
from civicmart.plans import facts
from civicmart.plans.staging import required_raw_columns
from civicmart.streaming.job import StreamJob
from civicmart.streaming.state import latest_states

_REQUEST_KEY = ["unique_key"]


class FactUpsert(StreamJob):
    """Upsert fact rows as requests change, and delete them when requests become incomplete."""

    name = "fct_requests_live"
    columns = required_raw_columns(facts.FACT_ATTRIBUTES)
    is_stateful = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        return facts.fact_changes(
            latest_states(stream, facts.FACT_ATTRIBUTES), "_loaded_at"
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self.table.merge(batch, _REQUEST_KEY, label)


class DailyKpis(StreamJob):
    """Maintain request and resolved counts and mean resolution hours by creation date and borough.

    Each request's latest contribution is stored so it can be retracted when a new version arrives.
    """

    name = "daily_kpis"
    columns = required_raw_columns(facts.FACT_ATTRIBUTES)
    is_stateful = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        return latest_states(stream, facts.FACT_ATTRIBUTES).select(
            "unique_key",
            F.to_date("created_at").alias("full_date"),
            "borough",
            *facts.measures(),
            (~facts.is_complete()).alias(DELETED),
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        contributions = self.warehouse.table(f"{self.name}_contributions")
        deltas = [_signed_contributions(batch.filter(~F.col(DELETED)), +1)]
        if contributions.exists():
            deltas.append(
                _signed_contributions(
                    filter_by_changed_keys(contributions.read(), batch, "unique_key"),
                    -1,
                )
            )
        totals = (
            union_all([self.table.read_or_empty(deltas[0].schema), *deltas])
            .groupBy("full_date", "borough")
            .agg(
                *[F.sum(name).alias(name) for name in ("requests", "resolved", "hours")]
            )
            .filter("requests > 0")
        )
        # Publish totals first: a retried batch must still find the old contributions to retract.
        self.table.replace(totals, label)
        contributions.merge(batch, _REQUEST_KEY, label)

    def result(self) -> DataFrame:
        avg_hours = F.try_divide("hours", "resolved")
        return (
            self.table.read()
            .withColumn("avg_resolution_hours", avg_hours)
            .drop("hours")
        )


def _signed_contributions(requests: DataFrame, sign: int) -> DataFrame:
    return requests.selectExpr(
        "full_date",
        "borough",
        f"{sign}L AS requests",
        f"{sign}L * int(is_resolved) AS resolved",
        f"{sign}L * coalesce(resolution_time_hours, 0) AS hours",
    )
