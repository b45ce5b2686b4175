"""Shared utilities for streaming jobs: sources, checkpointing and deduplication.

No job uses a watermark. Corrections arrive years late and some records are dated years in the future, so one
such record would cause all later data to be dropped as late. State is stored in RocksDB or in warehouse tables.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from emberlake import schemas
from emberlake.runtime.session import is_single_machine, shuffle_partitions
from emberlake.sources.keyed import MergeRule
from emberlake.sources.warehouse import Warehouse

BYTES_PER_CORE_AND_BATCH = 128 << 20
BATCH_COLUMN = "_batch"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_start_lock = Lock()

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def landing_reader(spark: SparkSession) -> DataStreamReader:
    """Return a landing directory reader that processes a backlog in micro-batches sized to the cluster."""
    batch_bytes = BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def read_feed(spark: SparkSession, landing: str) -> DataFrame:
    """Stream deliveries from the Parquet files in a landing directory."""
    return landing_reader(spark).schema(schemas.to_ddl(schemas.FEED)).parquet(landing)


def foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer whose checkpoint is stored alongside the warehouse tables.

    After a failure, Spark replays the last batch with the same batch ID, so ``process_batch`` must be idempotent.
    """
    checkpoint = f"{warehouse.path('stream_checkpoints')}/{job_name}"
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )


def append_batch(
    warehouse: Warehouse, table: str, rows: DataFrame, batch_id: int, *partition_by: str
) -> None:
    """Append rows partitioned by batch ID, so that a replayed batch overwrites its earlier output."""
    warehouse.replace_partitions(
        table,
        rows.withColumn(BATCH_COLUMN, lit(batch_id)),
        [*partition_by, BATCH_COLUMN],
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it, with its count in that batch as ``copies``.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. A row is new if all of its occurrences have the same batch timestamp.
    """
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        grouped.agg(count("*").alias("copies"), is_new.alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def sum_counts_rule(*count_columns: str) -> MergeRule:
    """Return a merge rule that adds a batch's counts to the stored counts."""

    def add_counts(old: Column, new: Column) -> Column:
        summed = new
        for name in count_columns:
            summed = summed.withField(name, old[name] + new[name])
        return summed

    return add_counts


def _state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions: one per core, and on a cluster at least the shuffle partition count.

    The number is fixed when a job first starts, and a cluster may scale up later.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_single_machine(spark) else max(cores, shuffle_partitions(spark))


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for large state, without overriding settings the session already has."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        "spark.sql.shuffle.partitions": _state_partitions(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    job: StreamJob,
    stream_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a job. Without a trigger ``interval``, it stops after processing all available data."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = job(stream_df, warehouse).trigger(**trigger)
    # A query copies the session config on start, so the config can be restored immediately afterwards.
    with _start_lock, _use_state_store_defaults(stream_df.sparkSession):
        return writer.start()
