"""Refresh the tables that the dashboard reads."""

from pyspark.sql import DataFrame

from civicmart.operators.frames import union_all
from civicmart.reports import kpis
from civicmart.sources.warehouse import Warehouse

VIEW_TABLE = "dashboard_view"
PANELS_TABLE = "dashboard_panels"

# Panel name -> (report function, SQL expression for the label, SQL expression for the metric).
PANELS = {
    "daily_volume": (kpis.daily_volume, "full_date", "requests"),
    "top_complaint_types": (kpis.top_complaint_types, "complaint_type", "requests"),
    "resolution_by_borough": (
        kpis.resolution_by_borough,
        "borough",
        "avg_resolution_hours",
    ),
    "open_vs_resolved": (
        kpis.open_vs_resolved,
        "if(is_resolved, 'resolved', 'open')",
        "requests",
    ),
    "scorecards": (
        lambda requests_df: kpis.scorecards(requests_df).unpivot(
            [], None, "card", "value"
        ),
        "card",
        "value",
    ),
}


def refresh_dashboard(view_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the denormalized table, then publish and return the five panels' metrics.

    All panels read the same snapshot of the denormalized table and are published atomically.
    """
    requests_df = warehouse.publish_view(
        VIEW_TABLE, warehouse.publish_table(VIEW_TABLE, view_df)
    )
    return warehouse.publish_table(PANELS_TABLE, compute_panel_metrics(requests_df))


def compute_panel_metrics(requests_df: DataFrame) -> DataFrame:
    """Return one row per ``panel`` and ``label``, with the metric value in ``figure``."""
    return union_all(
        report_fn(requests_df).selectExpr(
            f"'{name}' AS panel",
            f"string({label_sql}) AS label",
            f"double({metric_sql}) AS figure",
        )
        for name, (report_fn, label_sql, metric_sql) in PANELS.items()
    )
