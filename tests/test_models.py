"""Test models on held-out incidents and check optimisers against a brute-force search."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from emberlake.models import forecast, oddness, outcomes, standby, zones
from emberlake.queries import estimates, workspace
from emberlake.schemas import KEY
from emberlake.sources import datasets
from tests.building import (
    collect_as_map,
    records,
    make_staged_rows,
    staging,
    get_plan_metrics,
    write_dataset,
)

CUTOFF = datetime(2022, 1, 1)
AFTER_CUTOFF = {"incident_datetime": datetime(2022, 6, 1)}


def read_staged_pandas(folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/staged_incidents.parquet").set_index(KEY)


def filter_valid_coordinates(incidents: pd.DataFrame) -> pd.DataFrame:
    return incidents.query(
        "abs(latitude) <= 90 and abs(longitude) <= 180 and (latitude != 0 or longitude != 0)"
    )


def to_pandas_by_incident(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(KEY, verify_integrity=True)


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_dataset")


@pytest.mark.parametrize(
    "query",
    [
        estimates.injury_risk_model,
        estimates.loss_estimate_model,
        estimates.situation_classifier,
        estimates.battalion_demand_forecast,
        estimates.demand_zones,
        estimates.station_median_points,
        estimates.unusual_incident_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dataset, query):
    assert records(query(spark, empty_dataset)) == []


def test_injury_risk_meets_auc_threshold_and_is_calibrated(spark, sample_dataset):
    incidents = read_staged_pandas(sample_dataset)
    scored = to_pandas_by_incident(estimates.injury_risk_model(spark, sample_dataset))
    injured = (incidents.civilian_injuries > 0) | (incidents.firefighter_injuries > 0)
    assert (
        scored.injured.to_dict()
        == injured[incidents.incident_datetime >= CUTOFF].to_dict()
    )
    positive_scores = scored.risk[scored.injured].to_numpy()
    negative_scores = scored.risk[~scored.injured].to_numpy()
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.72
    assert scored.risk.mean() == pytest.approx(
        injured[incidents.incident_datetime < CUTOFF].mean(), rel=0.25
    )


def test_loss_estimates_beat_median_baseline(spark, sample_dataset):
    incidents = read_staged_pandas(sample_dataset)
    scored = to_pandas_by_incident(estimates.loss_estimate_model(spark, sample_dataset))
    train = incidents[
        (incidents.incident_datetime < CUTOFF) & (incidents.property_loss > 0)
    ]
    assert set(scored.index) == set(incidents.index) - set(train.index)
    losses = scored[scored.property_loss > 0]
    error = np.log(losses.estimated_loss / losses.property_loss).abs().mean()
    assert (
        error
        <= 0.8
        * np.log(train.property_loss.median() / losses.property_loss).abs().mean()
    )


def test_situation_classifier_meets_accuracy_threshold(spark, sample_dataset):
    incidents = read_staged_pandas(sample_dataset)
    scored = to_pandas_by_incident(
        estimates.situation_classifier(spark, sample_dataset)
    )
    train = incidents[
        (incidents.incident_datetime < CUTOFF) & incidents.prime_situation.notna()
    ]
    assert set(scored.index) == set(incidents.index) - set(train.index)
    assert set(scored.suggested_situation) <= set(train.prime_situation)
    labelled = scored[scored.prime_situation.notna()]
    assert (labelled.suggested_situation == labelled.prime_situation).mean() >= 0.4


@pytest.mark.parametrize(
    ("model", "output", "target", "other_value", "is_valid"),
    [
        (
            outcomes.injury_risk,
            "risk",
            "civilian_injuries",
            9,
            lambda risk: 0 <= risk <= 1,
        ),
        (
            outcomes.estimate_losses,
            "estimated_loss",
            "property_loss",
            1e9,
            lambda loss: 0 < loss < math.inf,
        ),
        (
            outcomes.suggest_situations,
            "suggested_situation",
            "prime_situation",
            "New",
            lambda name: name is not None,
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_training(
    spark, awkward_dataset, model, output, target, other_value, is_valid
):
    incidents = workspace.staged(spark, awkward_dataset)
    altered_target = when(
        F.year("incident_datetime") >= CUTOFF.year, other_value
    ).otherwise(col(target))
    before, after = (
        collect_as_map(model(df), KEY, output)
        for df in (incidents, incidents.withColumn(target, altered_target))
    )
    assert before and all(map(is_valid, before.values()))
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    ("model", "output", "from_one_incident"),
    [
        (outcomes.injury_risk, "risk", pytest.approx(0, abs=0.01)),
        (outcomes.estimate_losses, "estimated_loss", pytest.approx(50.0)),
        (outcomes.suggest_situations, "suggested_situation", "Fire"),
    ],
)
def test_models_handle_empty_and_single_row_training_sets(
    spark, model, output, from_one_incident
):
    assert collect_as_map(model(staging(spark, [AFTER_CUTOFF])), KEY, output) == {
        "1": None
    }
    df = staging(
        spark, [AFTER_CUTOFF, {"prime_situation": "Fire", "property_loss": 50.0}]
    )
    assert collect_as_map(model(df), KEY, output) == {"1": from_one_incident}


@pytest.mark.parametrize(
    ("harmless", "lowest", "highest"), [("Fire", 0.49, 0.51), ("Alarm", 0.9, 1)]
)
def test_injury_risk_with_uninformative_or_perfectly_predictive_situation(
    spark, harmless, lowest, highest
):
    history = [
        {"prime_situation": "Fire", "civilian_injuries": 1},
        {"prime_situation": harmless},
    ] * 50
    df = staging(spark, [{**AFTER_CUTOFF, "prime_situation": "Fire"}, *history])
    assert (
        lowest <= collect_as_map(outcomes.injury_risk(df), KEY, "risk")["1"] <= highest
    )


def test_loss_estimate_distinguishes_rare_situation_at_high_cardinality(spark):
    common_rows = [
        {"prime_situation": f"Kind {i}", "property_loss": 100.0 + i} for i in range(520)
    ] * 31
    rare_rows = [{"prime_situation": "Rare", "property_loss": 1e6}] * 30
    df = staging(
        spark, [{**AFTER_CUTOFF, "prime_situation": "Rare"}, *common_rows, *rare_rows]
    )
    assert collect_as_map(outcomes.estimate_losses(df), KEY, "estimated_loss") == {
        "1": pytest.approx(1e6, rel=0.1)
    }


def test_classifier_learns_rarest_class_at_high_cardinality(spark, like_a_cluster):
    class_rows = [
        {"prime_situation": f"Kind {i}", "actions_taken": [f"Action {i}"]}
        for i in range(301)
    ]
    df = staging(
        spark,
        [
            {**AFTER_CUTOFF, "actions_taken": ["Action 300"]},
            *class_rows * 20,
            *class_rows[:300],
        ],
    )
    assert collect_as_map(
        outcomes.suggest_situations(df), KEY, "suggested_situation"
    ) == {"1": "Kind 300"}


def test_classifier_predicts_from_combined_features(spark, like_a_cluster):
    def make_labelled_row(situation: str, *actions: str) -> dict:
        return {"prime_situation": situation, "actions_taken": list(actions)}

    mixed_row = make_labelled_row("Mixed", "Hose", "Vent", "Search")
    single_match_rows = [
        make_labelled_row("A", "Hose", "a", "a"),
        make_labelled_row("B", "b", "Vent", "b"),
        make_labelled_row("C", "c", "c", "Search"),
    ]
    df = staging(
        spark,
        [{**mixed_row, **AFTER_CUTOFF}, *[mixed_row] * 20, *single_match_rows * 100],
    )
    assert collect_as_map(
        outcomes.suggest_situations(df), KEY, "suggested_situation"
    ) == {"1": "Mixed"}


def test_classifier_considers_classes_with_no_matching_features(spark):
    def make_incident(variant: int, year: int, **overrides) -> dict:
        measures = {"number_units_responding": variant, "property_loss": 10.0**variant}
        return {
            "incident_datetime": datetime(year, 3 * variant, 1),
            "actions_taken": [str(variant)] * 3,
            **measures,
            **overrides,
        }

    common_row = make_incident(2, 2020, prime_situation="Common", acres_burned=1.0)
    rare_row = make_incident(
        3, 2020, prime_situation="Rare", acres_burned=1.0, civilian_injuries=1
    )
    df = staging(spark, [make_incident(1, 2022), *[common_row] * 50, rare_row])
    assert collect_as_map(
        outcomes.suggest_situations(df), KEY, "suggested_situation"
    ) == {"1": "Rare"}


def test_classifier_avoids_cross_join_of_incidents_and_classes(spark, monkeypatch):
    class_rows = [
        {"prime_situation": f"Kind {i}", "actions_taken": [f"Action {i}"]}
        for i in range(300)
    ]
    df = staging(spark, [*({**row, **AFTER_CUTOFF} for row in class_rows), *class_rows])
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    predictions_df = outcomes.suggest_situations(df)
    max_output_rows = max(
        count
        for step_df in [*written_dfs, predictions_df]
        for count in get_plan_metrics(step_df, "numOutputRows")
    )
    assert max_output_rows < len(class_rows) ** 2 / 10
    assert collect_as_map(predictions_df, KEY, "suggested_situation") == {
        str(n + 1): f"Kind {n}" for n in range(300)
    }


@pytest.mark.parametrize(
    ("spells", "january"),
    [
        ([("2015-01-01", "2018-12-31", 1), ("2019-05-01", "2021-12-31", 10)], 310),
        ([("2008-01-01", "2010-12-31", 2)], 62),
    ],
)
def test_forecast_uses_latest_history_despite_long_gaps(spark, spells, january):
    timestamps = [
        day
        for start, end, daily_count in spells
        for day in list(pd.date_range(start, end)) * daily_count
    ]
    forecast_df = forecast.battalion_forecast(
        staging(
            spark, ({"battalion": "B1", "incident_datetime": ts} for ts in timestamps)
        )
    )
    assert collect_as_map(forecast_df, "month", "forecast")[
        CUTOFF.date()
    ] == pytest.approx(january, rel=0.03)


def test_forecast_extrapolates_seasonality_and_trend(spark):
    days = pd.date_range("2018-01-01", "2022-12-31")
    years = np.arange(len(days)) / 365.25
    daily_counts = np.round(
        20 * 1.1**years * (1 + 0.3 * np.sin(2 * np.pi * years))
    ).astype(int)
    df = staging(
        spark,
        (
            {"battalion": "B1", "incident_datetime": ts}
            for ts in days.repeat(daily_counts)
        ),
    )
    result = forecast.battalion_forecast(df).toPandas()
    assert list(result.forecast) == pytest.approx(list(result.incidents), rel=0.04)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dataset):
    incidents = read_staged_pandas(sample_dataset).dropna(
        subset=["battalion", "incident_datetime"]
    )
    counts = Counter(
        zip(
            incidents.battalion,
            incidents.incident_datetime.dt.year,
            incidents.incident_datetime.dt.month,
        )
    )
    result = records(estimates.battalion_demand_forecast(spark, sample_dataset))
    assert (
        len(result)
        == 12 * incidents[incidents.incident_datetime < CUTOFF].battalion.nunique()
    )
    assert all(
        row["incidents"] == counts[row["battalion"], 2022, row["month"].month]
        for row in result
    )
    naive_error = sum(
        abs(row["incidents"] - counts[row["battalion"], 2021, row["month"].month])
        for row in result
    )
    assert sum(abs(row["incidents"] - row["forecast"]) for row in result) < naive_error


def test_forecast_excludes_outlier_dates_and_holdout_year_from_training(spark):
    days = [datetime(2019, 1, 1) + timedelta(days=offset) for offset in range(1096)]
    timestamps = (
        days
        + [datetime(1970, 1, 1)] * 500
        + [datetime(2015, 5, 5)]
        + [datetime(2022, 2, 2)] * 900
    )
    forecast_df = forecast.battalion_forecast(
        staging(
            spark, ({"battalion": "B1", "incident_datetime": ts} for ts in timestamps)
        )
    )
    by_month = {
        month.month: values
        for month, values in collect_as_map(
            forecast_df, "month", "incidents", "forecast"
        ).items()
    }
    assert by_month[1] == (0, pytest.approx(31, rel=0.02))
    assert by_month[2] == (900, pytest.approx(28, rel=0.02))


def test_forecast_is_finite_on_sparse_history(spark, awkward_dataset):
    result = records(estimates.battalion_demand_forecast(spark, awkward_dataset))
    assert result and all(0 <= row["forecast"] < math.inf for row in result)


def test_zones_are_non_empty_use_nearest_centroid_and_converge(spark, folder):
    incidents = filter_valid_coordinates(read_staged_pandas(folder))
    assignments = to_pandas_by_incident(estimates.demand_zones(spark, folder))
    assert set(assignments.index) == set(incidents.index)
    assignments = assignments.loc[incidents.index]
    centroids = assignments.drop_duplicates().set_index("zone").sort_index()
    assert list(centroids.index) == list(range(1, 13))

    scale = [1, np.cos(np.radians(incidents.latitude.mean()))]
    points = incidents[["latitude", "longitude"]] * scale
    sq_distances = (
        (points.to_numpy()[:, None] - centroids.to_numpy() * scale) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), assignments.zone - 1]
    assert np.allclose(
        assigned_sq_distances, sq_distances.min(axis=1), rtol=1e-9, atol=1e-18
    )
    assert (
        (points - points.groupby(assignments.zone).transform("mean")) ** 2
    ).to_numpy().sum() >= 0.99 * assigned_sq_distances.sum()


@pytest.mark.parametrize(("points", "expected_zones"), [(1, 1), (12, 12), (13, 12)])
def test_zone_count_is_capped_by_distinct_points(spark, points, expected_zones):
    rows = [{"latitude": 10.0 + i, "longitude": 5.0} for i in range(points)]
    assignments = collect_as_map(
        zones.demand_zones(staging(spark, rows + rows[:1] * 500)), KEY, "zone"
    )
    assert set(assignments.values()) == set(range(1, expected_zones + 1))


def brute_force_min_mean_distance(
    points: np.ndarray, metres_per_degree: np.ndarray
) -> float:
    """Return the minimum mean distance by trying each point, then refining a grid search around the best candidate."""
    grid_offsets = np.stack(np.meshgrid(*[np.linspace(-1, 1, 9)] * 2), axis=-1).reshape(
        -1, 2
    )
    candidates = points
    radius = np.ptp(points, axis=0).max()
    for _ in range(40):
        costs = np.linalg.norm(
            (candidates[:, None] - points) * metres_per_degree, axis=2
        ).mean(axis=1)
        candidates = candidates[costs.argmin()] + radius * grid_offsets
        radius = radius / 2
    return costs.min()


def make_edge_case_station_layouts() -> dict[str, list[tuple[float, float]]]:
    rng = random.Random(2)
    points = [(33 + rng.random() / 100, -41 + rng.random() / 100) for _ in range(40)]
    return {
        "two points": points[:2],
        "on a line": [(33.0, -41.0 + step**2 / 1000) for step in range(10)],
        "half on one point": points + points[:1] * 38,
        "two towns": points
        + [(-latitude, -longitude) for latitude, longitude in points[1:]],
        "one far off": [*points, (-80.0, 179.0)],
        "blunt triangle": [(33.0, -41.0), (33.0001, -40.99), (32.9999, -40.98)],
        "nanometres apart": [
            (33 + (lat - 33) / 1e11, -41 + (lon + 41) / 1e11) for lat, lon in points
        ],
        "at the pole": [(90.0, rng.uniform(-180, 180)) for _ in range(600)],
    }


@pytest.fixture(scope="module")
def stations_dataset(spark, tmp_path_factory) -> str:
    rows = (
        {"station_area": area, "latitude": latitude, "longitude": longitude}
        for area, points in make_edge_case_station_layouts().items()
        for latitude, longitude in points
    )
    return write_dataset(
        tmp_path_factory.mktemp("stations"), {datasets.STAGED: make_staged_rows(rows)}
    )


@pytest.mark.parametrize("folder", ["sample", "awkward", "stations"], indirect=True)
def test_geometric_medians_match_brute_force_within_tolerance(spark, folder):
    medians = {
        row["station_area"]: row
        for row in records(estimates.station_median_points(spark, folder))
    }
    areas = filter_valid_coordinates(read_staged_pandas(folder)).groupby("station_area")
    assert set(medians) == set(areas.groups)
    for area, incidents in areas:
        row, scale = medians[area], 111_195 * np.array(
            [1, np.cos(np.radians(incidents.latitude.mean()))]
        )
        points = incidents[["latitude", "longitude"]].to_numpy()
        offsets = (points - [row["latitude"], row["longitude"]]) * scale
        assert row["incidents"] == len(incidents)
        assert row["mean_distance_m"] == pytest.approx(
            np.linalg.norm(offsets, axis=1).mean()
        )
        assert row["mean_distance_m"] <= 1.001 * brute_force_min_mean_distance(
            points, scale
        )


def test_geometric_median_of_identical_points_is_that_point(spark):
    df = staging(
        spark, [{"station_area": "07", "latitude": 33.1, "longitude": -41.7}] * 3
    )
    medians = collect_as_map(
        standby.geometric_medians(df),
        "station_area",
        "latitude",
        "longitude",
        "mean_distance_m",
    )
    assert medians == {"07": (33.1, -41.7, 0.0)}


def test_anomaly_score_is_conditional_on_situation(spark):
    alarm = {
        "prime_situation": "False alarm",
        "actions_taken": ["Reset"],
        "number_units_responding": 1,
    }
    fire = {
        "prime_situation": "Fire",
        "actions_taken": ["Hose"],
        "number_units_responding": 9,
        "property_loss": 5e4,
    }
    anomalies = [
        {**alarm, "property_loss": 5e4},
        {**alarm, "number_units_responding": 9},
        {**fire, "actions_taken": []},
    ]
    ranked_df = oddness.rank_anomalous_incidents(
        staging(spark, anomalies + [alarm] * 300 + [fire] * 100)
    )
    result = collect_as_map(ranked_df, "position", KEY, "oddest_aspect")
    assert set(result) == set(range(1, 404))
    assert {result[1], result[2], result[3]} == {
        ("1", "loss"),
        ("2", "units"),
        ("3", "actions"),
    }


def test_every_edge_case_incident_gets_finite_anomaly_score(
    spark, awkward_dataset, like_a_cluster
):
    scored = to_pandas_by_incident(
        estimates.unusual_incident_scores(spark, awkward_dataset)
    ).sort_values("position")
    assert set(scored.index) == set(read_staged_pandas(awkward_dataset).index)
    assert np.isfinite(scored.score).all() and scored.score.is_monotonic_decreasing
