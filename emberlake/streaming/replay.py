"""Replay archived input through a streaming job for backfills or testing.

The archive is delivered to a landing directory in batches called waves. For each wave, the job resumes from its
checkpoint and stops after processing all available data, just as it does in a scheduled run.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64

from emberlake.runtime import files
from emberlake.runtime.scratch import scratch_folder
from emberlake.sources.line_archive import restore_exports
from emberlake.sources.warehouse import Warehouse
from emberlake.streaming import csv_ingest, runner

NUM_WAVES = 3


def replay_feed(
    feed: DataFrame,
    job: runner.StreamJob,
    warehouse: Warehouse,
    num_waves: int = NUM_WAVES,
) -> None:
    """Replay a stored feed through ``job`` in arrival order, in waves of roughly equal size."""
    waves_dir = scratch_folder(warehouse.spark, "waves")
    lower_bounds = feed.agg(
        percentile_approx(
            "delivered_at", [i / num_waves for i in range(num_waves)], 100
        )
    ).scalar()
    wave_id = sum(
        (col("delivered_at") >= lower_bounds[i]).cast("int") for i in range(num_waves)
    )
    feed.withColumn("wave", wave_id).write.partitionBy("wave").parquet(waves_dir)
    _replay_waves(waves_dir, runner.read_feed, job, warehouse)


def replay_exports(
    archive: DataFrame, warehouse: Warehouse, num_waves: int = NUM_WAVES
) -> None:
    """Replay archived CSV exports through the ingest job, keeping each file within a single wave."""
    waves_dir = scratch_folder(warehouse.spark, "waves")
    restore_exports(
        archive.withColumn("wave", pmod(xxhash64("file_name"), lit(num_waves))),
        waves_dir,
        "wave",
    )
    _replay_waves(
        waves_dir, csv_ingest.read_exports, csv_ingest.ingest_exports, warehouse
    )


def _replay_waves(
    waves_dir: str,
    read_stream: Callable[[SparkSession, str], DataFrame],
    job: runner.StreamJob,
    warehouse: Warehouse,
) -> None:
    spark = warehouse.spark
    landing_dir = scratch_folder(spark, "landing")
    for entry in files.children(spark, waves_dir):
        if entry.startswith("wave="):
            files.move(spark, f"{waves_dir}/{entry}", f"{landing_dir}/{entry}")
            runner.start(
                job, read_stream(spark, landing_dir), warehouse
            ).awaitTermination()
