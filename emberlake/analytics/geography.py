"""Backfill missing location data and detect incident hotspots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, min_by, zeroifnull

from emberlake.analytics.addresses import most_frequent, filter_known_addresses
from emberlake.functions import geo, times
from emberlake.operators.components import with_component
from emberlake.operators.joins import lookup_join
from emberlake.operators.proximity import nearest_sites
from emberlake.operators.ranking import keep_first
from emberlake.runtime.scratch import materialize
from emberlake.schemas import KEY

POINT = ("latitude", "longitude")

BACKFILL_RADIUS_M = 250.0
DISTANCE_TOLERANCE_M = 0.001
CELL_MICRODEGREES = 2_000

# Exceeds the number of cells in any grid column, so x * _CELL_STRIDE + y is a unique cell id that sorts by x, then y.
_CELL_STRIDE = 1 << 30


def coordinate_backfill(staging: DataFrame) -> DataFrame:
    """Impute missing or invalid coordinates from the address's most frequent point, with its count as ``donors``."""
    point_counts = (
        filter_known_addresses(staging)
        .where(geo.is_located())
        .groupBy("address", *POINT)
        .agg(count("*").alias("donors"))
    )
    top_points = keep_first(point_counts, ["address"], [desc("donors"), *POINT])
    missing_coords = staging.where(~geo.is_located().eqNullSafe(True)).select(
        KEY, "address"
    )
    return lookup_join(missing_coords, top_points, ["address"]).select(
        KEY, *POINT, zeroifnull("donors").alias("donors")
    )


def neighborhood_backfill(
    staging: DataFrame, radius_m: float = BACKFILL_RADIUS_M
) -> DataFrame:
    """Impute the missing neighborhood of each geolocated incident from the nearest incident that has one.

    Distance ties are resolved by vote. The search runs on distinct points, so duplicate coordinates add no cost.
    """
    located = staging.where(geo.is_located())
    is_missing = col("neighborhood_district").isNull()
    votes = materialize(
        located.groupBy(*POINT, "neighborhood_district").count(), "votes"
    )
    donors = votes.where(~is_missing)
    probes = votes.where(is_missing).select(*POINT)
    sites = donors.select(*POINT).distinct()
    nearest = nearest_sites(probes, sites, radius_m, DISTANCE_TOLERANCE_M).select(
        "probe", "nearest_m", "site.*"
    )
    candidates = lookup_join(materialize(nearest, "nearest"), donors, POINT, "inner")
    vote_counts = candidates.groupBy("probe", "nearest_m", "neighborhood_district").agg(
        F.sum("count").alias("votes")
    )
    best_matches = vote_counts.groupBy("probe", "nearest_m").agg(
        most_frequent("neighborhood_district", "votes").alias("winner")
    )
    imputed = best_matches.selectExpr(
        "probe.*", "winner AS neighborhood_district", "nearest_m AS distance_m"
    )
    return lookup_join(
        located.where(is_missing).select(KEY, *POINT),
        materialize(imputed, "answers"),
        POINT,
    ).drop(*POINT)


def hotspot_regions(
    staging: DataFrame, cell_microdegrees: int = CELL_MICRODEGREES
) -> DataFrame:
    """Find grid cells with at least the mean incident count, and group adjacent ones into regions."""

    def cell_index(axis: str) -> Column:
        return times.floor_div(
            (col(axis).cast("decimal(9,6)") * 1_000_000).cast("bigint"),
            cell_microdegrees,
        )

    located = staging.where(geo.is_located())
    by_cell = located.groupBy(
        cell_index("longitude").alias("cell_x"), cell_index("latitude").alias("cell_y")
    )
    cells = materialize(by_cell.agg(count("*").alias("incidents")), "cells")
    cell_count, total_incidents = cells.agg(count("*"), F.sum("incidents")).first()
    mean_rounded_up = -(-total_incidents // cell_count) if cell_count else 0
    cell_id = col("cell_x") * _CELL_STRIDE + col("cell_y")
    dense_cells = cells.where(col("incidents") >= mean_rounded_up).withColumn(
        "cell", cell_id
    )

    # Adjacency is symmetric, so checking four of the eight directions finds every edge.
    offsets = lit([1, _CELL_STRIDE - 1, _CELL_STRIDE, _CELL_STRIDE + 1])
    neighbors = dense_cells.select("cell", explode(offsets).alias("step")).selectExpr(
        "cell", "cell + step AS neighbour"
    )
    edges = neighbors.join(
        dense_cells.selectExpr("cell AS neighbour"), "neighbour", "left_semi"
    )
    labelled = materialize(with_component(dense_cells, "cell", edges), "regions")
    regions = labelled.groupBy("component").agg(
        min_by("cell_x", "cell").alias("region_x"),
        min_by("cell_y", "cell").alias("region_y"),
        count("*").alias("region_cells"),
        F.sum("incidents").alias("region_incidents"),
    )
    return lookup_join(labelled, regions, ["component"]).drop("cell", "component")
