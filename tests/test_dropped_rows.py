"""Tests that the dropped-row audit shuffles few full rows and distributes skewed keys across tasks."""

import pytest

from emberlake.operators import joins
from emberlake.quality import extracts
from emberlake.schemas import KEY
from tests.building import make_extract_df, collect_as_map, get_plan_metrics

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_most_rows_with_unique_keys_skip_shuffle(spark):
    unique_rows = [{KEY: str(key), "address": "1 Main St"} for key in range(1, 5001)]
    rows_to_drop = [
        {KEY: "007.0", "address": "1 Main St", "city": "NA"},
        {KEY: "8", "address": "2 Main St"},
        {KEY: "nan"},
    ]
    dropped_df = extracts.dropped_rows(
        make_extract_df(spark, unique_rows + rows_to_drop)
    )
    assert (
        sum(get_plan_metrics(dropped_df, "shuffleRecordsWritten"))
        < len(unique_rows) / 20
    )
    assert collect_as_map(
        dropped_df, "line_no", KEY, "read_number", "address", "reason", "kept_line_no"
    ) == {
        5001: ("007.0", "7", "1 Main St", "copy", 7),
        5002: ("8", "8", "2 Main St", "conflict", 8),
        5003: ("nan", None, None, "no_key", None),
    }


def test_skewed_key_comparison_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(extracts, "ROWS_PER_PIECE", 20)
    dropped_df = extracts.dropped_rows(
        make_extract_df(
            spark, ({KEY: "0", "city": str(line_no % 3)} for line_no in range(1, 1001))
        )
    )
    expected = {
        line_no: ("copy" if line_no % 3 == 1 else "conflict", 1)
        for line_no in range(2, 1001)
    }
    assert collect_as_map(dropped_df, "line_no", "reason", "kept_line_no") == expected
    rows_per_task = collect_as_map(
        dropped_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "task",
        "count",
    )
    assert max(rows_per_task.values()) < len(expected) / 3


@pytest.mark.parametrize(
    ("most_words", "most_others"), [(joins.MAX_SIEVE_WORDS, 200), (1, 9000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_others
):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", most_words)
    candidate_ids = [
        row.id
        for row in joins.sieve(
            spark.range(10_000), spark.range(0, 10_000, 10), ["id"]
        ).collect()
    ]
    assert sorted(key for key in candidate_ids if key % 10 == 0) == list(
        range(0, 10_000, 10)
    )
    assert len(candidate_ids) <= 1000 + most_others
