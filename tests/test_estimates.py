"""Tests that sketches and samples stay within their error bounds, using exact results from DuckDB."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from emberlake.analytics import sketches
from emberlake.queries import duckdb_sql, estimates, workspace
from tests.building import make_extract_df, collect_as_map, records
from tests.comparing import run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_dataset")


def is_count_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_estimates_are_within_tolerance_and_null_counts_are_exact(
    spark, folder
):
    actual = collect_as_map(
        estimates.approx_distinct_profile(spark, folder),
        "column_name",
        "null_count",
        "distinct_estimate",
    )
    exact_counts = run_sql(
        folder,
        f"SELECT column_name, null_count, distinct_count FROM ({duckdb_sql('column_profile')})",
    )
    assert len(actual) == len(exact_counts)
    for name, null_count, distinct_count in exact_counts:
        assert actual[name][0] == null_count
        assert is_count_within_tolerance(actual[name][1], distinct_count) and bool(
            actual[name][1]
        ) == bool(distinct_count)


def test_approx_quantiles_are_observed_losses_within_rank_tolerance(spark, folder):
    losses_by_group = defaultdict(list)
    for battalion, loss in run_sql(
        folder, "SELECT battalion, property_loss FROM staged_incidents ORDER BY 2"
    ):
        losses_by_group["all", None].append(loss)
        losses_by_group["battalion", battalion].append(loss)
    actual = records(estimates.approx_loss_quantiles(spark, folder))
    assert len(actual) == 3 * len(losses_by_group)
    for row in actual:
        losses = losses_by_group[row["scope"], row["battalion"]]
        min_rank = bisect_left(losses, row["loss"]) + 1
        max_rank = bisect_right(losses, row["loss"])
        tolerance = 0.001 * len(losses) + 1
        assert row["incidents"] == len(losses)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(losses) * row["percentile"] / 100
            <= max_rank + tolerance
        )


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    row_count = 50 * sketches.QUANTILE_SKETCH_SIZE
    df = spark.range(row_count).selectExpr(
        "'B1' AS battalion", f"double(id * 7919 % {row_count}) AS property_loss"
    )
    actual = records(sketches.loss_quantiles(df))
    assert len(actual) == 6
    assert all(
        abs(row["loss"] - row_count * row["percentile"] / 100) <= 0.001 * row_count
        for row in actual
    )


def test_frequent_addresses_are_included_and_rare_addresses_excluded(spark, folder):
    exact_counts = dict(
        run_sql(
            folder,
            f"SELECT address, count(*) FROM ({duckdb_sql('null_tokens')}) GROUP BY 1",
        )
    )
    exact_counts.pop(None, None)
    row_count = sum(exact_counts.values())
    actual = collect_as_map(
        estimates.approx_frequent_addresses(spark, folder), "address", "row_estimate"
    )
    assert {
        address for address, count in exact_counts.items() if count >= 0.005 * row_count
    } <= set(actual)
    for address, estimate in actual.items():
        assert exact_counts[address] >= 0.004 * row_count
        assert abs(estimate - exact_counts[address]) <= 0.001 * row_count


def test_frequent_addresses_when_cardinality_exceeds_sketch_capacity(spark):
    addresses = (
        ["on the line"] * 300
        + ["just below"] * 239
        + [f"{number} Oak St" for number in range(59_461)]
    )
    df = make_extract_df(
        spark, ({"address": address} for address in addresses)
    ).repartition(3)
    actual = collect_as_map(sketches.frequent_addresses(df), "address", "row_estimate")
    assert actual == {"on the line": pytest.approx(300, abs=60)}


def test_address_rollup_counts_distinct_addresses_at_every_level(spark, folder):
    exact_counts = run_sql(
        folder,
        """SELECT neighborhood_district, year(incident_datetime), count(*), count(DISTINCT address)
           FROM staged_incidents
           WHERE incident_datetime IS NOT NULL AND neighborhood_district IS NOT NULL AND address <> ''
           GROUP BY CUBE (1, 2) HAVING count(*) > 0""",
    )
    rows = records(estimates.approx_address_rollup(spark, folder))
    actual = {(row["neighborhood_district"], row["year"]): row for row in rows}
    assert len(rows) == len(exact_counts)
    for neighborhood, year, incident_count, address_count in exact_counts:
        row = actual[neighborhood, year]
        grouped_by = [
            name
            for name, value in (("neighborhood", neighborhood), ("year", year))
            if value is not None
        ]
        assert (row["level"], row["incidents"]) == (
            "_".join(grouped_by) or "total",
            incident_count,
        )
        assert is_count_within_tolerance(row["address_estimate"], address_count)


def ks_statistic(sample: list, population: list) -> float:
    sample, population = (
        sorted(value for value in values if value is not None)
        for values in (sample, population)
    )
    return max(
        abs(
            bisect_right(sample, value) / len(sample)
            - bisect_right(population, value) / len(population)
        )
        for value in population
    )


def test_stratified_sample_has_expected_size_weights_and_distribution(spark, folder):
    population_by_level = defaultdict(dict)
    sample_by_level = defaultdict(list)
    incidents_sql = f"""SELECT severity_level, incident_number, incident_datetime, s.property_loss
                    FROM ({duckdb_sql("severity_level")}) JOIN staged_incidents s USING (incident_number)"""
    for level, incident_number, timestamp, loss in run_sql(folder, incidents_sql):
        population_by_level[level][incident_number] = (timestamp, loss)
    for row in records(estimates.units_loss_sample(spark, folder)):
        sample_by_level[row["severity_level"]].append(row)
    assert set(sample_by_level) == set(population_by_level)
    for level, rows in sample_by_level.items():
        sample = {
            row["incident_number"]: (row["incident_datetime"], row["property_loss"])
            for row in rows
        }
        assert len(sample) == len(rows) == min(500, len(population_by_level[level]))
        assert sample.items() <= population_by_level[level].items()
        assert sum(row["weight"] for row in rows) == pytest.approx(
            len(population_by_level[level])
        )
        for sample_values, population_values in zip(
            zip(*sample.values()), zip(*population_by_level[level].values())
        ):
            assert ks_statistic(sample_values, population_values) <= 0.12


def test_sample_does_not_depend_on_row_order(spark, sample_dataset):
    staging_df = workspace.staged(spark, sample_dataset)
    sample_dfs = (
        sketches.units_loss_sample(df)
        for df in (staging_df, staging_df.repartition(5, "address"))
    )
    original, repartitioned = (
        collect_as_map(sample_df, "incident_number", "weight")
        for sample_df in sample_dfs
    )
    assert original == repartitioned
