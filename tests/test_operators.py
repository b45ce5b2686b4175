"""Test that skew-resistant operators match brute-force results and distribute hot keys across partitions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    spark_partition_id,
    when,
    zeroifnull,
)

from emberlake.functions.geo import EARTH_RADIUS_M
from emberlake.operators import constraints, ordered, profiling, ranking
from emberlake.operators.components import connected_components
from emberlake.operators.joins import lookup_join
from emberlake.operators.percentiles import exact_percentiles
from emberlake.operators.proximity import nearest_sites, sites_within
from tests.building import collect_as_map, records, staging, table

pytestmark = pytest.mark.usefixtures("like_a_cluster")

POINT = {"latitude": "double", "longitude": "double"}


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows: a third with one hot key, a third with a null key, and the rest in small groups."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    return spark.range(6000).selectExpr(
        "id", key_expr, "pmod(hash(id), 1000) - 100 AS value"
    )


def largest_partition_share(df) -> float:
    sizes = Counter(
        row["task"] for row in records(df.withColumn("task", spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize(
    ("how", "match_nulls"), [("left", False), ("inner", False), ("left", True)]
)
def test_lookup_join_matches_plain_join_and_distributes_hot_keys(
    spark, skewed, how, match_nulls
):
    names = {"hot": "H", None: "N", "1": "one", "unused": "U"}
    joined_df = lookup_join(
        skewed,
        table(spark, {"key": "string", "name": "string"}, names.items()),
        ["key"],
        how,
        match_nulls,
    )
    matchable_names = {
        key: name for key, name in names.items() if match_nulls or key is not None
    }
    expected_rows = (
        row for row in records(skewed) if how == "left" or row["key"] in matchable_names
    )
    assert collect_as_map(joined_df, "id", "name") == {
        row["id"]: matchable_names.get(row["key"]) for row in expected_rows
    }
    assert largest_partition_share(joined_df) < 0.3


def test_lookup_join_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(6000).selectExpr("IF(id < 0, 'cold', 'hot') AS key")
    joined_df = lookup_join(
        duplicates_df,
        table(spark, {"key": "string", "name": "string"}, [("hot", "H")]),
        ["key"],
    )
    assert Counter(row["name"] for row in records(joined_df)) == {"H": 6000}
    assert largest_partition_share(joined_df) < 0.3


def test_sliced_window_functions_match_native_windows(skewed):
    value = col("value")
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    functions = {
        "previous": (ordered.previous(value), lag(value).over(window)),
        "following": (ordered.following(value), lead(value).over(window)),
        "sum": (
            ordered.sum_before(value),
            zeroifnull(F.sum(value).over(preceding_window)),
        ),
        "max": (
            ordered.max_before(when(value > 890, value)),
            F.max(when(value > 890, value)).over(preceding_window),
        ),
        "min": (
            ordered.group_aggregate(F.min, value),
            F.min(value).over(Window.partitionBy("key")),
        ),
    }
    groups = ordered.OrderedGroups.of(skewed, ["key"], ["id"])
    sliced_df = groups.with_columns(
        **{name: pair[0] for name, pair in functions.items()}
    ).rows
    native_df = skewed.withColumns({name: pair[1] for name, pair in functions.items()})
    assert collect_as_map(sliced_df, "id", *functions) == collect_as_map(
        native_df, "id", *functions
    )
    assert largest_partition_share(sliced_df) < 0.2


def test_exact_percentiles_match_numpy(skewed):
    quantiles = {"least": 0.0, "median": 0.5, "tail": 0.99, "most": 1.0}
    values_by_key = defaultdict(list)
    for row in records(skewed):
        values_by_key[row["key"]].append(row["value"])
    result = collect_as_map(
        exact_percentiles(skewed, ["key"], "value", quantiles), "key", *quantiles
    )
    assert result == {
        key: pytest.approx(tuple(np.quantile(values, [*quantiles.values()])))
        for key, values in values_by_key.items()
    }


def test_row_numbers_are_consecutive_across_partitions(skewed):
    numbered_df = ranking.number_rows(
        skewed, [desc("value"), "id"], "number", start=2**40
    )
    sorted_rows = sorted(records(skewed), key=lambda row: (-row["value"], row["id"]))
    assert collect_as_map(numbered_df, "number", "id") == dict(
        enumerate((row["id"] for row in sorted_rows), start=2**40)
    )


@pytest.mark.parametrize("count", [0, 1, 100, 5999, 7000])
def test_head_rows_match_sort_and_limit(skewed, count):
    result = records(ranking.head_rows_at_scale(skewed, ["value", "id"], count))
    sorted_rows = sorted((row["value"], row["id"]) for row in records(skewed))
    assert sorted((row["value"], row["id"]) for row in result) == sorted_rows[:count]


def test_connected_components_of_long_chain_star_and_pairs(spark):
    nodes = random.Random(1).sample(range(-1000, 1000), 1000)
    chain = nodes[:300]
    star = nodes[300:900]
    pairs = list(zip(nodes[900::2], nodes[901::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], spoke) for spoke in star),
        *pairs,
        *pairs,
        (5000, 5000),
    ]
    labels_df = connected_components(
        table(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_as_map(labels_df, "node", "component").items():
        nodes_by_component[component].add(node)
    assert all(
        component in members for component, members in nodes_by_component.items()
    )
    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, [chain, star, *pairs])
    )


def generate_points(count: int, seed: int) -> list[tuple[float, float]]:
    """Generate points in a dense cluster, scattered around it, across the antimeridian and near the North Pole."""
    rng = random.Random(seed)
    areas = [
        (33.2, -41.5, 1e-4, 1e-4),
        (33.2, -41.5, 2e-3, 2e-3),
        (0, 180, 1e-3, 1e-3),
        (89.999, 0, 1e-3, 180),
    ]
    return [
        (
            lat + rng.uniform(-lat_spread, lat_spread),
            (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )
        for lat, lon, lat_spread, lon_spread in rng.choices(areas, k=count)
    ]


def pairwise_distances_m(probes, sites) -> np.ndarray:
    def to_unit_vectors(points):
        lat, lon = np.radians(points).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(
            np.linalg.norm(
                to_unit_vectors(probes)[:, None] - to_unit_vectors(sites), axis=2
            )
            / 2
        )
    )


def collect_point_pairs(df) -> list[tuple]:
    return sorted(
        (tuple(row["probe"].values()), tuple(row["site"].values()))
        for row in records(df)
    )


def test_nearest_sites_match_brute_force(spark):
    probes = generate_points(150, seed=1)
    sites = generate_points(600, seed=2)
    nearest_df = nearest_sites(
        table(spark, POINT, probes),
        table(spark, POINT, sites),
        20,
        tolerance_m=0.5,
        leaf_sites=40,
    )
    distances = pairwise_distances_m(probes, sites)
    min_distances = distances.min(axis=1, keepdims=True)
    expected = np.argwhere((distances <= min_distances + 0.5) & (min_distances <= 20))
    assert collect_point_pairs(nearest_df) == sorted(
        (probes[probe], sites[site]) for probe, site in expected
    )


def test_radius_search_covers_each_pair_once_without_materialising_all_pairs(spark):
    probes = generate_points(150, seed=3)
    sites = generate_points(600, seed=4)
    cover = sites_within(table(spark, POINT, probes), table(spark, POINT, sites), 100)
    expected = np.argwhere(pairwise_distances_m(probes, sites) <= 100)
    assert collect_point_pairs(cover.reach.join(cover.members, "group")) == sorted(
        (probes[p], sites[s]) for p, s in expected
    )
    assert cover.reach.count() < len(expected) / 2


def test_reports_each_constraint_violation(spark):
    rows = [
        {
            "battalion": "🔥" * 20,
            "property_loss": 9999999999.994,
            "civilian_injuries": -(2**31),
        },
        {"battalion": "x" * 20 + " ", "property_loss": 9999999999.995},
        {"actions_taken": ["Tow", "y" * 201], "civilian_injuries": 2**31},
        {"incident_number": "04"},
    ]
    assert collect_as_map(
        constraints.with_violation_reasons(staging(spark, rows)),
        "incident_number",
        "reason",
    ) == {
        "1": None,
        "2": "battalion: length, property_loss: decimal",
        "3": "actions_taken: length, civilian_injuries: integer",
        "04": "incident_number: integer",
    }


def test_duplicate_key_count_counts_keys_not_rows(spark):
    keys_df = table(spark, {"key": "int"}, ([key] for key in (1, 1, 1, 2, None, None)))
    assert records(profiling.duplicate_key_count(keys_df, "key")) == [
        {"duplicate_keys": 2}
    ]


def test_column_profile_handles_arbitrary_column_names_and_types(spark):
    schema = {"it's {odd}.`": "double", "count": "array<string>", "pos": "date"}
    df = table(
        spark,
        schema,
        [(0.0, ["a", "b"], None), (-0.0, ["b", "a"], None), (None, [], None)],
    )
    profile = collect_as_map(
        profiling.column_profile(df),
        "column_name",
        "position",
        "null_pct",
        "distinct_count",
    )
    assert profile == {
        "it's {odd}.`": (1, "33.33%", 1),
        "count": (2, "0.00%", 3),
        "pos": (3, "100.00%", 0),
    }
    estimates = collect_as_map(
        profiling.approx_column_profile(df), "column_name", "distinct_estimate"
    )
    assert estimates == {name: distinct for name, (_, _, distinct) in profile.items()}
