"""Compute each station area's standby point: the geometric median of its incidents.

Iterating over all incidents would take dozens of passes. Instead, each pass aggregates an area into a bounded
number of log-polar cells, fine near the current candidate and coarse far from it, and the median of the cell
centroids becomes the next candidate. A centroid's distance to any point is at most the mean distance of its
incidents, so the optimum over centroids is a lower bound used to verify convergence. Two passes usually suffice.
"""

from math import pi

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    count,
    expr,
    floor,
    greatest,
    lit,
    ln,
    percentile_approx,
    radians,
)

from emberlake.functions import geo
from emberlake.operators.joins import lookup_join
from emberlake.operators.reshape import union_all
from emberlake.runtime.scratch import materialize, scratch_scope

# A candidate is accepted when its mean distance is provably within this relative tolerance of the optimum.
TOLERANCE = 0.0005
MAX_ITERATIONS = 12

_AREA = "station_area"
# Cell width in radians, and also cell depth relative to its radius. The innermost ring is the candidate itself.
_CELL_ANGLE = pi / 64
_MIN_RADIUS_M = 1e-30


def _aggregate_polar_cells(
    points: DataFrame, candidates: DataFrame, cell_angle: float
) -> DataFrame:
    offsets = lookup_join(points, candidates, [_AREA], "inner").selectExpr(
        *candidates.columns,
        "weight",
        "(point_longitude - longitude) * metres_east AS x",
        f"(point_latitude - latitude) * {geo.METRES_PER_DEGREE} AS y",
        "sqrt(x * x + y * y) AS distance",
    )
    ring = floor(ln(greatest("distance", lit(_MIN_RADIUS_M))) / cell_angle).alias(
        "ring"
    )
    sector = floor(atan2("y", "x") / cell_angle).alias("sector")
    return offsets.groupBy(*candidates.columns, ring, sector).agg(
        expr("sum(weight) AS weight"),
        *(
            expr(f"sum(weight * {name}) / sum(weight) AS {name}")
            for name in ("x", "y", "distance")
        ),
    )


def _evaluate_candidates(cells: DataFrame) -> DataFrame:
    """Return each area's candidate with its exact mean distance, lower bound and offset to the next candidate."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def minimise(area_pdf):
        """Minimise mean distance with the ellipsoid method, which needs no smoothness and gives an error bound."""
        import numpy as np

        centroids = area_pdf[["x", "y"]].to_numpy()
        weights = (area_pdf.weight / area_pdf.weight.sum()).to_numpy()
        mean_distance = float(weights @ area_pdf.distance)
        centre = np.zeros(2)
        axes = 2 * mean_distance * np.eye(2)
        best, min_cost, lower_bound = centre, np.inf, 0.0
        for _ in range(400):
            distances = np.hypot(*(centre - centroids).T)
            cost = weights @ distances
            subgradient = axes.T @ (
                weights
                / np.where(distances > 0, distances, np.inf)
                @ (centre - centroids)
            )
            if cost < min_cost:
                best, min_cost = centre, cost
            lower_bound = max(lower_bound, cost - np.hypot(*subgradient))
            if min_cost - lower_bound <= 1e-6 * min_cost:
                break
            direction = subgradient / np.hypot(*subgradient)
            centre = centre - axes @ direction / 3
            axes = (2 / 3**0.5) * (
                axes + (3**-0.5 - 1) * np.outer(axes @ direction, direction)
            )
        candidate = area_pdf[
            ["station_area", "incidents", "latitude", "longitude", "metres_east"]
        ].head(1)
        return candidate.assign(
            mean_distance_m=mean_distance,
            bound=lower_bound,
            move_x=best[0],
            move_y=best[1],
        )

    double_cols = (
        "latitude",
        "longitude",
        "metres_east",
        "mean_distance_m",
        "bound",
        "move_x",
        "move_y",
    )
    schema = f"{_AREA} string, incidents bigint, {', '.join(f'{name} double' for name in double_cols)}"
    return cells.groupBy(_AREA).applyInPandas(minimise, schema)


def geometric_medians(staging: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """For each station area, find the point that minimises mean Euclidean distance to its geolocated incidents."""
    geolocated = staging.where(geo.is_located() & col(_AREA).isNotNull())
    with scratch_scope() as scope:
        return scope.keep(
            materialize(
                _solve_geometric_medians(geolocated, tolerance), "standby_points"
            )
        )


def _solve_geometric_medians(geolocated: DataFrame, tolerance: float) -> DataFrame:
    point_counts = geolocated.groupBy(_AREA, "latitude", "longitude").count()
    points = point_counts.toDF(_AREA, "point_latitude", "point_longitude", "weight")
    initial_candidates = geolocated.groupBy(_AREA).agg(
        count("*").alias("incidents"),
        *(
            percentile_approx(axis, 0.5, 200).alias(axis)
            for axis in ("latitude", "longitude")
        ),
        (geo.METRES_PER_DEGREE * cos(radians(avg("latitude")))).alias("metres_east"),
    )
    points = materialize(points, "points")
    candidates = materialize(initial_candidates, "guesses")
    next_coords = {
        "latitude": col("latitude") + col("move_y") / geo.METRES_PER_DEGREE,
        "longitude": col("longitude") + col("move_x") / col("metres_east"),
    }
    within_tolerance = col("mean_distance_m") <= col("bound") * (1 + tolerance)
    below_precision = (next_coords["latitude"] == col("latitude")) & (
        next_coords["longitude"] == col("longitude")
    )
    results = []
    has_converged = within_tolerance | below_precision
    for iteration in range(MAX_ITERATIONS):
        # Use finer cells for the few areas that need more than two passes.
        evaluated = materialize(
            _evaluate_candidates(
                _aggregate_polar_cells(
                    points, candidates, _CELL_ANGLE / min(max(iteration, 1), 4)
                )
            ),
            "guesses",
        )
        results.append(
            evaluated.where(has_converged).select(
                _AREA, "incidents", *next_coords, "mean_distance_m"
            )
        )
        candidates = (
            evaluated.where(~has_converged)
            .withColumns(next_coords)
            .select(*candidates.columns)
        )
        if not candidates.count():
            return union_all(results)
    raise RuntimeError(
        f"some standby points are not within {tolerance:.2%} of the best after {MAX_ITERATIONS} passes"
    )
