"""Analytics tests with hand-computed expectations and values exactly on each rule's boundary."""

from datetime import date, datetime, timedelta

import pytest

from emberlake.analytics import (
    actions,
    addresses,
    duplicates,
    geography,
    losses,
    overview,
    response,
    workload,
)
from emberlake.queries import places
from emberlake.schemas import KEY
from emberlake.sources import datasets
from tests.building import (
    NOON,
    collect_as_map,
    make_staged_rows,
    staging,
    table,
    write_dataset,
)

TIMES_SCHEMA = datasets.SCHEMAS[datasets.TIMES]


def seconds_after_noon(seconds: float) -> dict:
    return {"incident_datetime": NOON + timedelta(seconds=seconds)}


def metres_north(metres: float) -> dict:
    return {"latitude": 33 + metres / 111_194.9266, "longitude": -41.0}


def test_top_categories_breaks_ties_by_name_with_nulls_last(spark):
    df = staging(spark, ({"battalion": name} for name in ["b", "b", None, "a", "B"]))
    top_df = overview.top_categories(df, "battalion", count=3)
    assert collect_as_map(top_df, "position", "category") == {1: "b", 2: "B", 3: "a"}


def test_loss_bins_round_down(spark):
    df = staging(
        spark,
        ({"property_loss": loss} for loss in [-1000.0, -125.0, 0.0, 999.99, 1000.0]),
    )
    assert collect_as_map(
        overview.units_loss_density(df), "loss_from", "incidents"
    ) == {-1000: 2, 0: 2, 1000: 1}


@pytest.mark.parametrize(("highest", "expected"), [(10.0, {}), (10.5, {"5": 10.0})])
def test_outliers_are_strictly_above_upper_fence(spark, highest, expected):
    df = staging(
        spark,
        ({"property_loss": loss} for loss in [1.0, 2.0, 3.0, 4.0, highest, 0.0, -5.0]),
    )
    assert collect_as_map(losses.outliers(df), KEY, "fence") == expected


def test_actions_count_once_per_incident(spark):
    df = staging(
        spark,
        (
            {"actions_taken": action_list}
            for action_list in [["Hose", "Vent", "Hose"], ["Hose"], [], []]
        ),
    )
    rules = collect_as_map(
        actions.association_rules(df),
        "action",
        "together",
        "support",
        "confidence",
        "lift",
    )
    assert rules == {"Hose": (1, 0.25, 0.5, 2.0), "Vent": (1, 0.25, 1.0, 2.0)}


@pytest.mark.parametrize(
    ("incidents", "surge"), [(6, {}), (7, {date(2021, 1, 29): "surge"})]
)
def test_surge_alert_requires_more_than_three_times_baseline(spark, incidents, surge):
    days = [*range(1, 29)] * 2 + [29] * incidents + [31]
    df = staging(spark, ({"incident_datetime": datetime(2021, 1, day)} for day in days))
    assert collect_as_map(workload.daily_volume_alerts(df), "day", "alert") == {
        **surge,
        date(2021, 1, 30): "gap",
    }


def test_back_to_back_calls_do_not_overlap(spark):
    df = staging(
        spark,
        (
            {"station_area": "07", **seconds_after_noon(seconds)}
            for seconds in [0, 1800, 3599, 3599, 9000]
        ),
    )
    overlap_df = workload.station_call_overlap(df, table(spark, TIMES_SCHEMA, []))
    assert collect_as_map(
        overlap_df, "station_area", "incidents", "overlapping", "peak_calls"
    ) == {"07": (5, 2, 3)}
    late_close_df = table(
        spark,
        TIMES_SCHEMA,
        [
            (1, None, NOON + timedelta(seconds=9000)),
            (2, None, NOON + timedelta(days=2)),
        ],
    )
    overlap_df = workload.station_call_overlap(df, late_close_df)
    assert collect_as_map(
        overlap_df, "station_area", "incidents", "overlapping", "peak_calls"
    ) == {"07": (5, 3, 4)}


def test_only_plausible_response_times_are_measured(spark):
    delays = [100, 300, 301, 86_400, 86_401, 0]
    times_df = table(
        spark,
        TIMES_SCHEMA,
        (
            (n, NOON + timedelta(seconds=delay), None)
            for n, delay in enumerate(delays, start=1)
        ),
    )
    df = staging(
        spark, [*[{"battalion": "B1"}] * 6, {KEY: "01"}, {"incident_datetime": None}]
    )
    result_df = response.response_times(df, times_df).where("level = 'battalion'")
    assert collect_as_map(
        result_df, "area", "incidents", "measured", "median_seconds", "on_time_share"
    ) == {
        "B1": (6, 4, 300.5, 0.5),
        None: (1, 0, None, None),
    }


def test_repeat_addresses_measures_gaps_between_visits(spark):
    month_seconds = 30 * 24 * 3600
    visits = [
        {"address": "1 Oak St", **seconds_after_noon(seconds)}
        for seconds in [0, 0, 10, 10 + month_seconds, 11 + 2 * month_seconds]
    ]
    result_df = addresses.repeat_addresses(
        staging(spark, [*visits, {"address": "2 Oak St"}])
    )
    assert collect_as_map(
        result_df, "address", "quick_returns", "median_gap_seconds"
    ) == {"1 Oak St": (3, (10 + month_seconds) / 2)}


def test_address_and_call_number_links_form_one_connected_component(spark):
    rows = [
        {KEY: "9", "address": "A", **seconds_after_noon(0)},
        {KEY: "8", "address": "A", **seconds_after_noon(600)},
        {KEY: "7", "address": "A", **seconds_after_noon(1200), "call_number": "c"},
        {KEY: "10", "incident_datetime": None, "call_number": "c"},
        {KEY: "6", "address": "A", **seconds_after_noon(1800.000001)},
        {KEY: "5", "address": ""},
        {KEY: "4", "address": ""},
    ]
    actual = collect_as_map(
        duplicates.link_incidents_to_events(staging(spark, rows)),
        KEY,
        "group_number",
        "group_size",
    )
    assert actual == {
        **dict.fromkeys(["7", "8", "9", "10"], ("10", 4)),
        **{key: (key, 1) for key in "456"},
    }


def test_long_chain_of_string_keys_forms_one_group(spark, tmp_path):
    linked_rows = (
        {
            KEY: f"T-{n}",
            "call_number": f"call {n // 2}",
            "address": f"{(n + 1) // 2} Oak St",
        }
        for n in range(400)
    )
    dataset_dir = write_dataset(
        tmp_path, {datasets.STAGED: make_staged_rows(linked_rows)}
    )
    groups = collect_as_map(
        places.linked_incident_groups(spark, dataset_dir),
        KEY,
        "group_number",
        "group_size",
    )
    assert len(groups) == 400 and set(groups.values()) == {("T-0", 400)}


def test_earlier_reports_must_be_within_time_and_distance_thresholds(spark):
    reports = [(0, 0), (0, 0), (600, 99.9), (600.5, 0), (601, 200.1)]
    df = staging(
        spark,
        (
            {**seconds_after_noon(seconds), **metres_north(metres)}
            for seconds, metres in reports
        ),
    )
    actual = collect_as_map(
        duplicates.nearby_earlier_reports(df),
        KEY,
        "earlier_number",
        "seconds_apart",
        "candidates",
    )
    assert actual == {"2": ("1", 0, 1), "3": ("2", 600, 2), "4": ("3", 0.5, 1)}


def test_neighborhood_backfill_breaks_distance_ties_by_majority_vote(spark):
    neighbors = [
        (-50, "South"),
        (50.0005, "Upper"),
        (50.0005, "Upper"),
        *[(50.01, "Far")] * 3,
    ]
    rows = [
        metres_north(0),
        metres_north(300.1),
        *(
            {**metres_north(metres), "neighborhood_district": name}
            for metres, name in neighbors
        ),
    ]
    actual = collect_as_map(
        geography.neighborhood_backfill(staging(spark, rows)),
        KEY,
        "neighborhood_district",
        "distance_m",
    )
    assert actual == {"1": ("Upper", pytest.approx(50)), "2": (None, None)}


def test_dense_cells_connect_diagonally_but_not_through_sparse_cells(spark):
    cells = [(-1, 5), (0, 4), (2, 4)] * 2 + [(1, 4)]
    df = staging(
        spark,
        ({"longitude": x * 0.002 + 0.001, "latitude": y * 0.002} for x, y in cells),
    )
    actual = collect_as_map(
        geography.hotspot_regions(df),
        "cell_x",
        "region_x",
        "region_y",
        "region_incidents",
    )
    assert actual == {-1: (-1, 5, 4), 0: (-1, 5, 4), 2: (2, 4, 2)}
