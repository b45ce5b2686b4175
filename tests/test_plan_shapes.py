"""Test physical plan properties that drive cost at scale: shuffles, column pruning, pushdown and broadcast joins."""

import re

import pytest

from emberlake import schemas
from emberlake.operators.constraints import filter_valid_rows
from emberlake.operators.joins import lookup_join
from emberlake.plans.report import ExportFolder, export_report
from emberlake.plans.staging import build_staging
from emberlake.plans.star import build_facts
from emberlake.queries import report, workspace
from emberlake.runtime.session import fits_broadcast
from emberlake.sources import datasets
from tests.building import get_executed_plan, settings


def test_staging_load_shuffles_once_prunes_columns_and_avoids_python_udfs(
    spark, sample_dataset
):
    plan = get_executed_plan(
        build_staging(workspace.read_raw_extract(spark, sample_dataset))
    )
    assert len(re.findall(r"\bExchange\b", plan)) == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("Python|Arrow|ignition_cause", plan)


def test_staging_load_with_limit_pushes_down_cutoff_filter(
    spark, sample_dataset, capsys
):
    build_staging(workspace.read_raw_extract(spark, sample_dataset), limit=100).explain(
        "formatted"
    )
    assert re.search(
        r"PushedFilters: \[[^]]*LessThanOrEqual\(line_no", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (report.hourly_pattern, 1),
        (report.severity_distribution, 1),
        (report.top_battalions_and_districts, 2),
    ],
)
def test_report_query_uses_single_column_pruned_scan(
    spark, sample_dataset, query, columns
):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)]", get_executed_plan(query(spark, sample_dataset))
    )
    assert len(scanned_columns.split(",")) == columns


def test_column_profile_scans_table_once(spark, sample_dataset):
    plan = get_executed_plan(report.column_profile(spark, sample_dataset))
    assert plan.count("FileScan") == 1 and "Expand" not in plan


def test_small_batch_prunes_dimension_with_broadcast_semi_join(spark):
    dimension_df = spark.range(1_000_000).selectExpr("id", "id * 2 AS doubled")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        joined_df = lookup_join(spark.range(-2, 50), dimension_df, ["id"])
        assert re.search(r"BroadcastHashJoin .* LeftSemi", get_executed_plan(joined_df))
    assert dict(joined_df.collect()) == {
        key: 2 * key if key >= 0 else None for key in range(-2, 50)
    }


def test_exploded_dataframe_is_not_broadcastable(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(
        spark.range(10)
        .selectExpr("explode(sequence(0, id * 1000000)) AS id")
        .distinct()
    )


def test_report_scans_staging_four_times(spark, sample_dataset, tmp_path):
    staging_df = workspace.staged(spark, sample_dataset)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    export_report(
        staging_df.mapInArrow(count_rows, staging_df.schema),
        spark.range(1),
        ExportFolder(str(tmp_path)),
    )
    assert rows_read.value == 4 * staging_df.count()


def test_dimension_over_broadcast_threshold_uses_salted_join(spark, sample_dataset):
    dimensions = datasets.read_dimensions(
        spark, sample_dataset, *schemas.STAGED_DIMENSIONS
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        plan = get_executed_plan(
            build_facts(
                filter_valid_rows(workspace.staged(spark, sample_dataset)), dimensions
            )
        )
    assert plan.count("BroadcastHashJoin") == len(schemas.CODE_DIMENSIONS)
    assert re.search(r"SortMergeJoin \[address#\d+, _salt", plan)
