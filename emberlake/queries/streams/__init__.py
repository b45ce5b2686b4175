"""Queries that replay archived input through each streaming job in batches, restarting the stream between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberlake.plans.upserts import fact_table
from emberlake.queries import workspace
from emberlake.runtime.concurrency import run_concurrently
from emberlake.schemas import STAGED_DIMENSIONS
from emberlake.sources import datasets
from emberlake.sources.warehouse import Warehouse
from emberlake.streaming import activity, csv_ingest, monitoring, tables
from emberlake.streaming.replay import replay_exports, replay_feed
from emberlake.streaming.runner import StreamJob


def _replay_stream(spark: SparkSession, folder: str, job: StreamJob) -> Warehouse:
    warehouse = workspace.new_warehouse(spark)
    replay_feed(workspace.read_archived_feed(spark, folder), job, warehouse)
    return warehouse


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the archived CSV exports as a file stream and return the ingestion ledger."""
    warehouse = workspace.new_warehouse(spark)
    replay_exports(workspace.read_archived_exports(spark, folder), warehouse)
    return csv_ingest.read_ledger(warehouse)


def stream_staging_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the feed into an empty staging table, keeping the first delivery of each incident."""
    return tables.staged_deliveries(
        _replay_stream(spark, folder, tables.stage_first_versions)
    )


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into a copy of the stored fact table."""
    warehouse = workspace.new_warehouse(spark)
    facts = fact_table(warehouse)
    dimension_dfs = {
        dimension.table: datasets.read_dimension(spark, folder, dimension)
        for dimension in STAGED_DIMENSIONS
    }
    run_concurrently(
        spark,
        [
            partial(facts.replace, workspace.facts(spark, folder)),
            partial(warehouse.replace_all, dimension_dfs),
        ],
    )
    replay_feed(
        workspace.read_archived_feed(spark, folder), tables.upsert_facts, warehouse
    )
    return facts.read()


def stream_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly trend from the feed, using the latest delivery of each incident."""
    return tables.live_trend(_replay_stream(spark, folder, tables.maintain_trend))


def stream_battalion_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents per battalion over 24-hour sliding windows."""
    return activity.battalion_windows(
        _replay_stream(spark, folder, activity.count_battalion_windows)
    ).read()


def stream_address_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize incident reports into episodes per address."""
    return activity.address_episodes(
        _replay_stream(spark, folder, activity.gather_episodes)
    )


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily metrics on duplicates and data quality issues in the feed."""
    return monitoring.feed_quality(
        _replay_stream(spark, folder, monitoring.monitor_quality)
    ).read()


def stream_late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Route deliveries by lateness and return each with its lag and assigned route."""
    return monitoring.routed_deliveries(
        _replay_stream(spark, folder, monitoring.route_by_lateness)
    )
