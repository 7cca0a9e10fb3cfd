"""K-means clustering of request coordinates into compact service zones."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.geo import POINT, has_valid_point
from civicmart.session import checkpoint

Centre = tuple[float, float]

# Clustering has converged once updating the centres would reduce the cost by at most this fraction.
CONVERGENCE_TOLERANCE = 0.005


def cluster_service_zones(
    staged: DataFrame, num_zones: int = 12, seed: int = 1
) -> DataFrame:
    """Assign each request with valid coordinates a zero-based ``zone_id`` and its zone's centre.

    The zones minimise the squared distance in degrees from requests to their nearest centre.
    No zone is empty, so the number of zones is capped at the number of distinct points.
    """
    requests = checkpoint(staged.filter(has_valid_point()).select("unique_key", *POINT))
    points = checkpoint(requests.groupBy(*POINT).agg(F.count("*").alias("weight")))
    centres = [tuple(point) for point in points.select(*POINT).take(num_zones + 1)]
    if len(centres) > num_zones:
        vectors = points.select(
            array_to_vector(F.array(*POINT)).alias("features"), "weight"
        )
        kmeans = KMeans(
            k=num_zones, weightCol="weight", seed=seed, maxIter=10, solver="row"
        )
        initial_centres = [
            tuple(centre.tolist()) for centre in kmeans.fit(vectors).clusterCenters()
        ]
        centres = _refine_centres(points, initial_centres, num_zones)

    centres.sort()
    centre = F.lit(list(map(list, centres))).cast("array<array<double>>")[
        F.col("zone_id")
    ]
    return requests.select(
        "unique_key", _nearest_centre(centres)["zone_id"].alias("zone_id")
    ).withColumns({"centre_latitude": centre[0], "centre_longitude": centre[1]})


def _refine_centres(
    points: DataFrame, centres: list[Centre], num_zones: int
) -> list[Centre]:
    """Run Lloyd's algorithm until the cost converges and no zone is empty.

    MLlib tests convergence by centre movement and may return fewer centres than requested. A
    missing centre is reseeded at the point furthest from its assigned centre.
    """
    while True:
        zone_stats = (
            points.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.zone_id")
            .agg(
                F.sum("weight").alias("weight"),
                F.expr("sum(weight * nearest.cost) AS cost"),
                F.array(
                    *[F.expr(f"sum(weight * {n}) / sum(weight)") for n in POINT]
                ).alias("mean"),
                F.max(F.struct("nearest.cost", *POINT)).alias("furthest"),
            )
            .collect()
        )
        cost_reduction = sum(
            zone.weight * (mean - centre) ** 2
            for zone in zone_stats
            for mean, centre in zip(zone.mean, centres[zone.zone_id], strict=True)
        )
        if len(
            zone_stats
        ) == num_zones and cost_reduction <= CONVERGENCE_TOLERANCE * sum(
            zone.cost for zone in zone_stats
        ):
            return centres
        centres = [tuple(zone.mean) for zone in zone_stats]
        if len(centres) < num_zones:
            centres.append(max(zone.furthest for zone in zone_stats)[1:])


def _nearest_centre(centres: Sequence[Centre]) -> Column:
    """Return a struct of the nearest centre's squared distance (``cost``) and ``zone_id``."""
    candidates = [
        f"struct((latitude - {y}D) * (latitude - {y}D) + (longitude - {x}D) * (longitude - {x}D) "
        f"AS cost, {zone}L AS zone_id)"
        for zone, (y, x) in enumerate(centres or [(0.0, 0.0)])
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")
