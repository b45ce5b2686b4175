"""Tests that deduplication shuffles few rows with unique keys and gives the same result as a full shuffle."""

import pytest

from emberlake.operators import joins
from emberlake.plans.staging import build_staging, deduplicate_extract
from emberlake.schemas import KEY
from tests.building import (
    collect_sorted,
    make_extract_df,
    collect_as_map,
    get_plan_metrics,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_most_rows_with_unique_keys_skip_shuffle(spark):
    unique_rows = [{KEY: str(key), "city": "first"} for key in range(1, 5001)]
    duplicate_rows = [
        {KEY: key, "city": "later"} for key in ["007.0", "8", *["9"] * 1500]
    ]
    staging_df = build_staging(make_extract_df(spark, unique_rows + duplicate_rows))
    assert (
        sum(get_plan_metrics(staging_df, "shuffleRecordsWritten"))
        < len(unique_rows) / 20
    )
    assert collect_as_map(staging_df, KEY, "city") == {
        row[KEY]: "first" for row in unique_rows
    }


@pytest.mark.parametrize("most_words", [joins.MAX_SIEVE_WORDS, 1])
def test_bloom_filter_preserves_dedup_edge_cases_even_when_saturated(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", most_words)
    keys = [
        None,
        None,
        "",
        "NA",
        "007.0",
        "7",
        " 7",
        "0",
        "00",
        *map(str, [*range(600), *range(0, 600, 3)]),
    ]
    rows = [
        {KEY: key, "city": str(line_no)} for line_no, key in enumerate(keys, start=1)
    ]
    null_line_no_row = {KEY: "9", "line_no": None, "city": "no line"}
    duplicate_row = {KEY: "X", "line_no": 5}
    raw_df = make_extract_df(
        spark, [*rows, null_line_no_row, duplicate_row, duplicate_row, {}]
    )
    deduplicated_df = deduplicate_extract(raw_df, sift=True)
    assert deduplicated_df.dtypes == raw_df.dtypes
    assert collect_sorted(deduplicated_df) == collect_sorted(
        deduplicate_extract(raw_df)
    )
    city_by_key = collect_as_map(deduplicated_df, KEY, "city")
    assert [city_by_key[key] for key in ("7", " 7", "0", "9", "X")] == [
        "5",
        "7",
        "8",
        "no line",
        None,
    ]


@pytest.mark.parametrize("numbers", [[], [None, "NA"], ["1", "2"]])
def test_drops_only_null_keys_when_extract_has_no_duplicates(spark, numbers):
    staging_df = build_staging(make_extract_df(spark, ({KEY: key} for key in numbers)))
    assert collect_as_map(staging_df, KEY, "address") == {
        key: "" for key in numbers if key not in (None, "NA")
    }
