"""Entity resolution for location dimension members that refer to the same site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.geo import POINT, has_valid_point
from civicmart.functions.keys import null_safe_composite_key, surrogate_key
from civicmart.functions.rows import all_not_null
from civicmart.functions.text import standard_spelling
from civicmart.operators.components import with_component_aggregates
from civicmart.operators.skew import lookup_join
from civicmart.schemas import LOCATION
from civicmart.session import checkpoint


def location_aliases(staged: DataFrame) -> DataFrame:
    """Return each complete location with its site's key, location count and request count.

    Locations are linked if they share a normalized spelling or have requests at identical
    coordinates. A site is a connected component, identified by its minimum location key.
    """
    counts = checkpoint(
        staged.filter(all_not_null(LOCATION)).groupBy(*LOCATION, *POINT).count()
    )
    node_id = null_safe_composite_key(*LOCATION).alias("node")
    locations = checkpoint(
        counts.groupBy(*LOCATION).agg(F.sum("count").alias("requests"), node_id)
    )

    normalized = locations.select(
        "node", *[standard_spelling(c).alias(c) for c in LOCATION]
    )
    points = counts.filter(has_valid_point()).select(node_id, *POINT)
    edges = _build_star_edges(normalized, LOCATION).union(
        _build_star_edges(points, POINT)
    )
    return with_component_aggregates(
        locations,
        edges,
        F.min(surrogate_key(*LOCATION)).alias("site_key"),
        F.count("*").alias("site_locations"),
        F.sum("requests").alias("site_requests"),
    ).drop("requests")


def _build_star_edges(nodes: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Link each node to the minimum node with the same join keys, avoiding all-pairs edges."""
    hubs = checkpoint(
        nodes.groupBy(*join_keys)
        .agg(F.min("node").alias("target"), F.count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    return lookup_join(nodes, hubs, join_keys).selectExpr("node AS source", "target")
