"""Exact nearest-neighbour and radius searches on the sphere that avoid all-pairs comparisons in dense areas.

*Probes* are the query points and *sites* are the points being searched. Both have ``latitude`` and
``longitude``, and sites must be distinct. Sites are indexed in a hierarchical grid of cubic blocks. For each
probe, a nearby block's bounding box determines whether it is pruned, accepted whole or, if it is dense,
subdivided in the next iteration. Individual sites are compared only in blocks with few sites. Sparse data
needs only one iteration.
"""

from collections.abc import Callable, Mapping, Sequence
from math import ceil, log2, sin
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    transform,
)

from emberlake.functions import geo
from emberlake.operators.joins import lookup_join
from emberlake.operators.reshape import union_all
from emberlake.runtime.scratch import release_materialized, materialize

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
# Safety margin for bounding box comparisons, far larger than any floating-point error in them.
_MARGIN_M = 1e-6


class _Grid(NamedTuple):
    """A grid of nested cubes, partitioned by the ``on`` columns. Sides are powers of two, so nesting is exact."""

    radius_m: float
    on: Sequence[str]

    @property
    def chord_m(self) -> float:
        return 2 * geo.EARTH_RADIUS_M * sin(self.radius_m / (2 * geo.EARTH_RADIUS_M))

    def side_m(self, depth: int) -> float:
        return 2.0 ** ceil(log2(4 * self.radius_m)) / _SPLITS_PER_AXIS**depth

    def key(self, depth: int, indexes: Sequence[str]) -> str:
        fields = (
            *self.on,
            f"{depth} AS depth",
            *(f"{index} AS {axis}" for index, axis in zip(indexes, _AXES)),
        )
        return f"struct({', '.join(fields)})"

    def block(self, depth: int) -> str:
        return self.key(
            depth, [f"floor({axis} / {self.side_m(depth)!r}D)" for axis in _AXES]
        )


def _with_cartesian_coordinates(
    df: DataFrame, struct_name: str, on: Sequence[str]
) -> DataFrame:
    position = geo.cartesian(col("latitude"), col("longitude"))
    return df.select(
        struct("*").alias(struct_name),
        *on,
        *(position[axis].alias(axis) for axis in _AXES),
    )


def _assign_root_blocks(probes: DataFrame, grid: _Grid) -> DataFrame:
    """Pair each probe with the root blocks (at most eight) that its search radius overlaps."""
    radius = grid.chord_m + _MARGIN_M
    side = grid.side_m(0)
    for axis in _AXES:
        first, last = (
            f"floor(({axis} {sign} {radius!r}D) / {side!r}D)" for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS index_{axis}"
        )
    return probes.selectExpr(
        "probe", *_AXES, f"{grid.key(0, [f'index_{axis}' for axis in _AXES])} AS parent"
    )


def _box_distance(axis_template: str) -> Column:
    return expr(
        f"sqrt({' + '.join(f'pow({axis_template.format(axis)}, 2)' for axis in _AXES)})"
    )


def _traverse_grid(
    probes: DataFrame,
    sites: DataFrame,
    grid: _Grid,
    prune: Callable[[DataFrame], DataFrame],
    stop_condition: Column,
    block_aggs: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Subdivide blocks until every (``probe``, ``block``) pair meets ``stop_condition`` or the minimum block size.

    Return the remaining pairs and the ``site`` rows of their blocks. ``prune`` and ``stop_condition`` can
    reference a block's ``sites`` count, its ``block_aggs``, and the minimum and maximum distance from the
    probe to its bounding box (``near`` and ``far``).
    """
    sites = _with_cartesian_coordinates(sites, "site", grid.on)
    frontier = _assign_root_blocks(
        _with_cartesian_coordinates(probes, "probe", grid.on), grid
    )
    bounds = [
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in _AXES
        for agg in ("min", "max")
    ]
    aggs = [
        count("*").alias("sites"),
        *bounds,
        *(value.alias(name) for name, value in block_aggs.items()),
    ]
    distances = {
        "near": _box_distance("greatest(min_{0} - {0}, {0} - max_{0}, 0)"),
        "far": _box_distance("greatest({0} - min_{0}, max_{0} - {0})"),
    }
    active_sites = sites.withColumn("parent", expr(grid.block(0)))
    pairs_by_depth = []
    dense_blocks = []
    while True:
        depth = len(pairs_by_depth)
        blocks = materialize(
            active_sites.groupBy("parent", expr(grid.block(depth)).alias("block")).agg(
                *aggs
            ),
            "blocks",
        )
        pairs = lookup_join(frontier, blocks, ["parent"], "inner").withColumns(
            distances
        )
        pairs = prune(pairs.where(col("near") <= grid.chord_m + _MARGIN_M))
        is_terminal = stop_condition | lit(grid.side_m(depth) < _MARGIN_M)
        pairs = materialize(
            pairs.select("probe", *_AXES, "block", "far", is_terminal.alias("settled")),
            "pairs",
        )
        release_materialized(blocks, *dense_blocks)
        pairs_by_depth.append(pairs.where("settled").select("probe", "block", "far"))
        frontier = pairs.where("NOT settled").selectExpr(
            "probe", *_AXES, "block AS parent"
        )
        if not frontier.count():
            break
        indexed_sites = sites.withColumn("parent", expr(grid.block(depth)))
        dense_blocks = [materialize(frontier.select("parent").distinct(), "crowded")]
        active_sites = lookup_join(indexed_sites, dense_blocks[0], ["parent"], "inner")
    pairs = union_all(pairs_by_depth)
    site_blocks = sites.selectExpr(
        "site",
        f"explode(array({', '.join(map(grid.block, range(len(pairs_by_depth))))})) AS block",
    )
    return pairs, materialize(
        lookup_join(site_blocks, pairs.select("block").distinct(), ["block"], "inner"),
        "members",
    )


def nearest_sites(
    probes: DataFrame,
    sites: DataFrame,
    radius_m: float,
    tolerance_m: float = 0.0,
    leaf_sites: int = 128,
) -> DataFrame:
    """Find the nearest sites for each distinct ``probe`` that has a site within ``radius_m``.

    Return every ``site`` whose distance is within ``tolerance_m`` of the minimum distance, ``nearest_m``.
    """
    probe_window = Window.partitionBy("probe")

    def prune_distant_blocks(pairs: DataFrame) -> DataFrame:
        bounded_pairs = pairs.withColumn("at_most", F.min("far").over(probe_window))
        return bounded_pairs.where(
            col("near") <= col("at_most") + tolerance_m + _MARGIN_M
        )

    grid = _Grid(radius_m + tolerance_m, ())
    pairs, members = _traverse_grid(
        probes, sites, grid, prune_distant_blocks, col("sites") <= leaf_sites, {}
    )
    # Leaf blocks are small, so join each as a single array and shuffle only its nearest sites downstream.
    leaves = members.groupBy("block").agg(collect_list("site").alias("sites"))
    site_distances = transform(
        "sites",
        lambda site: struct(
            geo.distance_m(col("probe"), site).alias("distance_m"), site.alias("site")
        ),
    )
    candidates = (
        lookup_join(pairs, leaves, ["block"], "inner")
        .select("probe", site_distances.alias("measured"))
        .withColumn("cutoff", array_min("measured.distance_m") + tolerance_m)
        .select(
            "probe",
            inline(
                F.filter("measured", lambda site: site["distance_m"] <= col("cutoff"))
            ),
        )
    )
    min_distance = col("nearest_m")
    return (
        candidates.withColumn("nearest_m", F.min("distance_m").over(probe_window))
        .where(
            (min_distance <= radius_m)
            & (col("distance_m") <= min_distance + tolerance_m)
        )
        .select("probe", "site", "nearest_m")
    )


class RadiusMatches(NamedTuple):
    """Radius search results, grouped to avoid enumerating every probe-site pair.

    ``reach`` maps a ``probe`` to each ``group`` fully contained in its radius, and ``members`` maps a ``group``
    to each ``site`` in it. Every site within a probe's radius belongs to exactly one of that probe's groups.
    """

    reach: DataFrame
    members: DataFrame


def sites_within(
    probes: DataFrame,
    sites: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    block_aggs: Mapping[str, Column] | None = None,
    skip_block: Column | None = None,
    leaf_sites: int = 16,
) -> RadiusMatches:
    """Find the sites within ``radius_m`` of each probe that match its ``on`` columns.

    ``skip_block`` is an optional predicate for pruning blocks early. It can reference ``probe``, ``near`` and
    the aggregates named in ``block_aggs``.
    """
    grid = _Grid(radius_m, on)
    is_contained = col("far") <= grid.chord_m - _MARGIN_M

    def prune(pairs: DataFrame) -> DataFrame:
        return pairs if skip_block is None else pairs.where(~skip_block)

    pairs, members = _traverse_grid(
        probes,
        sites,
        grid,
        prune,
        is_contained | (col("sites") <= leaf_sites),
        block_aggs or {},
    )
    block_group = expr(
        "struct(block, double(NULL) AS latitude, double(NULL) AS longitude)"
    )
    site_group = struct("block", "site.latitude", "site.longitude")
    boundary_candidates = lookup_join(
        pairs.where(~is_contained), members, ["block"], "inner"
    )
    is_within_radius = geo.distance_m(col("probe"), col("site")) <= radius_m
    boundary_matches = boundary_candidates.where(is_within_radius).select(
        "probe", site_group
    )
    probe_groups = (
        pairs.where(is_contained)
        .select("probe", block_group.alias("group"))
        .union(boundary_matches)
    )
    return RadiusMatches(
        probe_groups,
        members.select(explode(array(block_group, site_group)).alias("group"), "site"),
    )
