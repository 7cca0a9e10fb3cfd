"""Request density per grid cell and hotspot detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.geo import POINT, has_valid_point, grid_cell_columns
from civicmart.functions.rows import all_not_null, most_frequent_value
from civicmart.operators.components import with_component_aggregates
from civicmart.plans.facts import is_complete
from civicmart.schemas import LOCATION
from civicmart.session import checkpoint

ZOOM_LEVELS = (10, 100, 1000)

# Cell IDs are cell_y * _ROW_STRIDE + cell_x, which preserves the (cell_y, cell_x) sort order.
_ROW_STRIDE = 2**32
# Edges are undirected, so only four of the eight neighbour offsets are needed.
_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def geo_density(
    staged: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Count dashboard requests per grid cell at each zoom level (in cells per degree).

    Each request uses the coordinates the location dimension assigns to its address. Requests are
    pre-aggregated by address and complaint type, which avoids a skewed join on address.
    """
    is_included = is_complete()
    # Put the highest-cardinality column first so the window sort rarely compares the others.
    address_window = Window.partitionBy("incident_address", "incident_zip", "borough")
    address_counts = (
        staged.filter(all_not_null(LOCATION))
        .groupBy(*LOCATION, "complaint_type")
        .agg(
            F.max(F.struct(*POINT)).alias("point"),
            F.count_if(is_included).alias("requests"),
            F.count_if(is_included & F.isnull("closed_at")).alias("open_requests"),
        )
        .withColumn("point", F.max("point").over(address_window))
        .select("point.*", "complaint_type", "requests", "open_requests")
        .filter(has_valid_point() & (F.col("requests") > 0))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("requests", "open_requests")]
    zoom_level = F.explode(F.lit(list(zoom_levels)).cast("array<long>"))
    return (
        address_counts.withColumn("cells_per_degree", zoom_level)
        .groupBy(
            "cells_per_degree",
            *grid_cell_columns(F.col("cells_per_degree")),
            "complaint_type"
        )
        .agg(*sum_exprs)
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            *sum_exprs,
            most_frequent_value("complaint_type", "requests").alias(
                "top_complaint_type"
            )
        )
    )


def hotspot_regions(staged: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Cluster adjacent grid cells with at least the mean request count into regions.

    A region is a connected component of any shape or size, identified by its minimum cell.
    """
    cell_counts = checkpoint(
        staged.filter(has_valid_point())
        .groupBy(*grid_cell_columns(cells_per_degree))
        .agg(F.count("*").alias("requests"))
    )
    [(mean_requests,)] = cell_counts.agg(F.avg("requests")).collect()
    dense_cells = cell_counts.filter(
        F.col("requests") >= F.lit(mean_requests)
    ).withColumn("node", F.col("cell_y") * _ROW_STRIDE + F.col("cell_x"))
    neighbour_id = F.explode(
        F.array(*[F.col("node") + offset for offset in _NEIGHBOUR_OFFSETS])
    )
    edges = dense_cells.select(
        F.col("node").alias("source"), neighbour_id.alias("target")
    ).join(dense_cells.select(F.col("node").alias("target")), "target", "left_semi")
    return with_component_aggregates(
        dense_cells,
        edges,
        F.min("cell_y").alias("region_y"),
        F.min_by("cell_x", "node").alias("region_x"),
        F.count("*").alias("region_cells"),
        F.sum("requests").alias("region_requests"),
    )
