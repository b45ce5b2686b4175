"""Tests that streaming jobs produce correct tables despite out-of-order input and replayed micro-batches."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from emberlake import schemas
from emberlake.plans.upserts import fact_table
from emberlake.queries import workspace
from emberlake.runtime.concurrency import run_concurrently
from emberlake.sources import datasets
from emberlake.sources.keyed import KeyedTable
from emberlake.sources.warehouse import Warehouse
from emberlake.streaming import activity, csv_ingest, monitoring, runner, tables
from tests.building import NOON, collect_as_map, records, write_parquet
from tests.comparing import assert_matches_sql

# SQL statement name -> (streaming job, result reader).
JOBS = {
    "stream_staging_first_wins": (
        tables.stage_first_versions,
        tables.staged_deliveries,
    ),
    "stream_fact_upsert": (
        tables.upsert_facts,
        lambda warehouse: fact_table(warehouse).read(),
    ),
    "stream_monthly_trend": (tables.maintain_trend, tables.live_trend),
    "stream_battalion_windows": (
        activity.count_battalion_windows,
        lambda warehouse: activity.battalion_windows(warehouse).read(),
    ),
    "stream_address_episodes": (activity.gather_episodes, activity.address_episodes),
    "stream_quality_monitor": (
        monitoring.monitor_quality,
        lambda warehouse: monitoring.feed_quality(warehouse).read(),
    ),
    "stream_late_deliveries": (
        monitoring.route_by_lateness,
        monitoring.routed_deliveries,
    ),
}


def delete_checkpoint_commits(warehouse: Warehouse) -> None:
    """Delete checkpoint commit files to simulate a crash after a batch is written but before it is committed."""
    commits = list(Path(warehouse.location).glob("stream_checkpoints/*/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()


@pytest.fixture(scope="module")
def streamed(spark, awkward_dataset, tmp_path_factory) -> Warehouse:
    """Return a warehouse populated by running all feed jobs concurrently on the edge-case feed in random order."""
    base_dir = tmp_path_factory.mktemp("streamed")
    landing_dir = base_dir / "landing"
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    dimensions = datasets.read_dimensions(
        spark, awkward_dataset, *schemas.STAGED_DIMENSIONS
    )
    warehouse.replace_all({dimension.table: df for dimension, df in dimensions.items()})
    warehouse.replace(schemas.FACT_TABLE, workspace.facts(spark, awkward_dataset))
    deliveries = pq.read_table(
        datasets.table_path(awkward_dataset, datasets.FEED)
    ).to_pylist()
    random.Random(3).shuffle(deliveries)

    def run_job(job: runner.StreamJob) -> None:
        runner.start(
            job, runner.read_feed(spark, str(landing_dir)), warehouse
        ).awaitTermination()

    def ingest_batch(name: str, rows: list[dict]) -> None:
        write_parquet(landing_dir / f"{name}.parquet", schemas.FEED, rows)
        run_concurrently(spark, (partial(run_job, job) for job, _ in JOBS.values()))

    ingest_batch("first", deliveries[::2])
    delete_checkpoint_commits(warehouse)
    ingest_batch("second", deliveries[1::2])
    return warehouse


@pytest.mark.parametrize("name", JOBS)
def test_restarted_job_has_no_data_loss_or_duplicates(streamed, awkward_dataset, name):
    _, read_result = JOBS[name]
    assert_matches_sql(read_result(streamed), name, awkward_dataset)


def test_rejected_deliveries_are_stored_once_with_reason(streamed):
    reasons = collect_as_map(
        tables.refused_deliveries(streamed).read(), "delivery_id", "reason"
    )
    assert {"no_key", "incident_number: integer"} <= set(reasons.values())


def test_trend_recovers_from_failure_after_range_partition_split(
    spark, warehouse, tmp_path, monkeypatch
):
    def ingest_batch(name: str, numbers: range) -> None:
        rows = (
            {"delivery_id": number, "delivered_at": NOON, schemas.KEY: str(number)}
            for number in numbers
        )
        write_parquet(tmp_path / "landing" / f"{name}.parquet", schemas.FEED, rows)
        feed_df = runner.read_feed(spark, str(tmp_path / "landing"))
        runner.start(tables.maintain_trend, feed_df, warehouse).awaitTermination()

    ingest_batch("first", range(300))
    monkeypatch.setattr(tables, "KeyedTable", partial(KeyedTable, rows_per_range=100))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(KeyedTable, "read_ranges", lambda *_: 1 / 0)
        ingest_batch("second", range(300, 301))
    ingest_batch("third", range(0))
    assert collect_as_map(tables.live_trend(warehouse), "month", "incidents") == {
        None: 301
    }


def test_each_export_is_ingested_exactly_once(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_file(name: str, text: str) -> None:
        (landing_dir / name).write_text(text)
        exports_df = csv_ingest.read_exports(spark, str(landing_dir))
        runner.start(
            csv_ingest.ingest_exports, exports_df, warehouse
        ).awaitTermination()

    # The last line is intentionally malformed.
    ingest_file(
        "a.csv", 'Estimated Property Loss,Incident Number\n10,1\n5.5,1\n7,NA\n"1,2\n'
    )
    delete_checkpoint_commits(warehouse)
    ingest_file("b.csv", "Number\n1\n")
    assert sorted(csv_ingest.read_ledger(warehouse).collect()) == [
        ("a.csv", "loaded", 4, 1, 1, 2, 15.5),
        ("b.csv", "rejected", 1, 0, 0, 0, 0.0),
    ]
    assert collect_as_map(
        warehouse.read(csv_ingest.LANDED_TABLE), "property_loss", schemas.KEY
    ) == {10.0: "1", 5.5: "1"}
    assert records(warehouse.read(csv_ingest.MALFORMED_TABLE)) == [
        {"file_name": "a.csv", "line_text": '"1,2'}
    ]
