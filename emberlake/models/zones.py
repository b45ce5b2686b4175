"""Cluster incidents into compact zones using k-means on their distinct coordinates."""

from math import cos, radians

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, element_at, expr, lit

from emberlake.functions import geo
from emberlake.runtime.scratch import materialize, scratch_scope
from emberlake.schemas import KEY

NUM_ZONES = 12
# Centres have converged when moving them to their cluster means would cut the squared error by at most this fraction.
CONVERGENCE_TOLERANCE = 0.005

Centre = tuple[float, float]


def _with_nearest_centre(
    points: DataFrame, centres: list[Centre], lon_scale: float
) -> DataFrame:
    """Add the 1-based ``zone`` of the nearest centre and the ``squared`` distance to it."""
    offsets = (
        (f"(latitude - {lat!r}D)", f"((longitude - {lon!r}D) * {lon_scale!r}D)")
        for lat, lon in centres
    )
    squared_distances_sql = ", ".join(
        f"{dy} * {dy} + {dx} * {dx}" for dy, dx in offsets
    )
    distances = points.selectExpr("*", f"array({squared_distances_sql}) AS squares")
    nearest = distances.selectExpr(
        "*",
        "array_min(squares) AS squared",
        "int(array_position(squares, squared)) AS zone",
    )
    return nearest.drop("squares")


def _initialize_centres(
    points: DataFrame, zones: int, lon_scale: float, seed: int
) -> list[Centre]:
    projected = points.withColumn(
        "features", array_to_vector(array("latitude", col("longitude") * lon_scale))
    )
    model = KMeans(k=zones, weightCol="weight", seed=seed, maxIter=10).fit(projected)
    return [
        (float(lat), float(scaled_lon) / lon_scale)
        for lat, scaled_lon in model.clusterCenters()
    ]


def _refine_centres(
    points: DataFrame, centres: list[Centre], zones: int, lon_scale: float
) -> list[Centre]:
    """Run Lloyd's algorithm until there are ``zones`` non-empty, converged clusters; KMeans guarantees none of this."""
    while True:
        summaries = (
            _with_nearest_centre(points, centres, lon_scale)
            .groupBy("zone")
            .agg(
                expr("sum(weight) AS weight"),
                expr("sum(weight * latitude) / sum(weight) AS latitude"),
                expr("sum(weight * longitude) / sum(weight) AS longitude"),
                expr("sum(weight * squared) AS cost"),
                expr("max(struct(squared, latitude, longitude)) AS farthest"),
            )
        )
        clusters = sorted(summaries.collect())
        means = [(cluster.latitude, cluster.longitude) for cluster in clusters]
        if len(clusters) < zones:
            farthest_points = sorted(
                (cluster.farthest for cluster in clusters), reverse=True
            )[: zones - len(clusters)]
            if not farthest_points[0].squared:
                return [centres[cluster.zone - 1] for cluster in clusters]
            centres = means + [
                (point.latitude, point.longitude) for point in farthest_points
            ]
            continue
        cost_reduction = sum(
            cluster.weight
            * (
                (cluster.latitude - latitude) ** 2
                + ((cluster.longitude - longitude) * lon_scale) ** 2
            )
            for cluster, (latitude, longitude) in zip(clusters, centres)
        )
        if cost_reduction <= CONVERGENCE_TOLERANCE * sum(
            cluster.cost for cluster in clusters
        ):
            return centres
        centres = means


@scratch_scope()
def demand_zones(
    staging: DataFrame, zones: int = NUM_ZONES, seed: int = 0
) -> DataFrame:
    """Return each geolocated incident's zone and centre. With at most ``zones`` distinct points, each is its own zone.

    Longitudes are scaled by the cosine of the mean latitude, so that distances along both axes are comparable.
    """
    geolocated = staging.where(geo.is_located()).select(KEY, "latitude", "longitude")
    points = materialize(
        geolocated.groupBy("latitude", "longitude").agg(count("*").alias("weight")),
        "points",
    )
    point_count, mean_latitude = points.selectExpr(
        "count(*)", "sum(weight * latitude) / sum(weight)"
    ).first()
    lon_scale = cos(radians(mean_latitude or 0.0))
    if point_count <= zones:
        centres = [(point.latitude, point.longitude) for point in points.collect()] or [
            (0.0, 0.0)
        ]
    else:
        centres = _refine_centres(
            points,
            _initialize_centres(points, zones, lon_scale, seed),
            zones,
            lon_scale,
        )
    centres.sort()
    centre_lat, centre_lon = (
        element_at(lit(list(axis)), col("zone")) for axis in zip(*centres)
    )
    assignments = _with_nearest_centre(geolocated, centres, lon_scale)
    return assignments.select(
        KEY,
        "zone",
        centre_lat.alias("centre_latitude"),
        centre_lon.alias("centre_longitude"),
    )
