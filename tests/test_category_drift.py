"""Tests that the drift audit shuffles compact value counts and applies staging rules to edge-case rows."""

import pytest

from emberlake.plans.staging import build_staging
from emberlake.quality import extracts
from emberlake.schemas import KEY
from tests.building import make_extract_df, collect_as_map, staging, get_plan_metrics


@pytest.fixture
def in_one_plan(monkeypatch):
    monkeypatch.setattr(extracts, "materialize", lambda df, label: df)


def test_value_counts_are_aggregated_before_shuffle(spark, in_one_plan):
    rows = [{KEY: str(key), "city": "Aston"} for key in range(10_000)]
    drift_df = extracts.category_drift(
        build_staging(make_extract_df(spark, rows)), staging(spark, [{}]), ["city"]
    )
    assert sum(get_plan_metrics(drift_df, "shuffleRecordsWritten")) < len(rows) / 20


def test_shuffle_size_is_independent_of_column_name_length(spark, in_one_plan):
    def get_max_shuffle_size(column_name: str) -> int:
        df = spark.range(2000).selectExpr(f"string(id) AS {column_name}")
        return max(
            get_plan_metrics(extracts.category_drift(df, df, [column_name]), "dataSize")
        )

    assert get_max_shuffle_size("neighborhood_district") == get_max_shuffle_size("city")


def test_counts_null_as_category_and_ignores_null_keys_and_duplicates(spark):
    cities = [
        ("1", "Aston"),
        ("01", "Later"),
        (None, "Keyless"),
        ("2", None),
        ("3", "NA"),
        ("4", "Brook"),
    ]
    incoming_df = build_staging(
        make_extract_df(spark, ({KEY: key, "city": city} for key, city in cities))
    )

    def compute_drift(baseline_rows: list[dict]) -> dict:
        drift_df = extracts.category_drift(
            incoming_df, staging(spark, baseline_rows), ["city", "address"]
        )
        return collect_as_map(
            drift_df, "column_name", "new_values", "lost_values", "distance"
        )

    assert compute_drift([{"city": "Aston"}, {"city": None}]) == {
        "city": (1, 0, 0.25),
        "address": (1, 1, 1.0),
    }
    assert compute_drift([]) == {"city": (3, 0, None), "address": (1, 0, None)}
