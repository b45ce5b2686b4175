"""Monitor the feed's data quality and delivery lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from emberlake.functions import cells, times
from emberlake.operators.cleaning import clean
from emberlake.quality.extracts import is_unreadable
from emberlake.schemas import ARRIVAL_ORDER, KEY
from emberlake.sources.keyed import KeyedTable
from emberlake.sources.warehouse import Warehouse
from emberlake.streaming.runner import (
    sum_counts_rule,
    append_batch,
    foreach_batch_writer,
    deduplicate_stream,
)

ON_TIME_SECONDS = 24 * 3600

ROUTED_TABLE = "routed_deliveries"
ROUTED_SCHEMA = {
    "delivery_id": "bigint",
    KEY: "string",
    "incident_datetime": "timestamp_ntz",
    "lag_seconds": "bigint",
    "route": "string",
}

_QUALITY_COUNTS = (
    "rows_read",
    "deliveries",
    "keyless",
    "undated",
    "unplaced",
    "unreadable_loss",
)


def feed_quality(warehouse: Warehouse) -> KeyedTable:
    """Return the table of counts per delivery date: rows read, distinct deliveries and failures per quality check."""
    schema = {"day": "date", **dict.fromkeys(_QUALITY_COUNTS, "bigint")}
    return KeyedTable(warehouse, "feed_quality", schema, ["day"], unix_date("day"))


def monitor_quality(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally update the ``feed_quality`` metrics."""
    table = feed_quality(warehouse)
    error_flags = {
        "keyless": cells.value(KEY).isNull(),
        "undated": cells.time("incident_date").isNull()
        | cells.time("alarm_dttm").isNull(),
        "unplaced": cells.point("point").isNull(),
        "unreadable_loss": is_unreadable("estimated_property_loss"),
    }

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows_read = F.sum(when(col("read_at").isNotNull(), col("copies")))
        counts_df = batch_df.groupBy("day").agg(
            rows_read, count("delivery_id"), *map(count_if, error_flags)
        )
        table.merge(
            counts_df.toDF(*table.schema),
            updated_row=sum_counts_rule(*_QUALITY_COUNTS),
            merge_id=f"batch-{batch_id}",
        )

    day = col("delivered_at").cast("date").alias("day")
    deliveries_df = feed.select(
        day, "delivery_id", *(flag.alias(name) for name, flag in error_flags.items())
    )
    # The batch timestamp prevents deduplication across batches, so "copies" counts the rows read per day and batch.
    reads_df = feed.select(day, current_timestamp().alias("read_at"))
    deduplicated_df = deduplicate_stream(
        deliveries_df.unionByName(reads_df, allowMissingColumns=True)
    )
    return foreach_batch_writer(deduplicated_df, warehouse, table.name, upsert_batch)


def route_by_lateness(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate deliveries and append each to its route: ``on_time``, ``late``, ``future`` or ``undated``."""
    lag = col("lag_seconds")
    route = (
        when(lag.isNull(), "undated")
        .when(lag < 0, "future")
        .when(lag <= ON_TIME_SECONDS, "on_time")
    )
    lag_interval = times.truncate_to_seconds(col("delivered_at")) - col(
        "incident_datetime"
    )
    routed_df = (
        clean(feed, *ARRIVAL_ORDER)
        .withColumn("lag_seconds", lag_interval.cast("bigint"))
        .withColumn("route", route.otherwise("late"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            warehouse, ROUTED_TABLE, batch_df.select(*ROUTED_SCHEMA), batch_id, "route"
        )

    return foreach_batch_writer(
        deduplicate_stream(routed_df.select(*ROUTED_SCHEMA)),
        warehouse,
        ROUTED_TABLE,
        write_batch,
    )


def routed_deliveries(warehouse: Warehouse) -> DataFrame:
    """Read the deliveries from all routes."""
    return warehouse.read_or_empty(ROUTED_TABLE, ROUTED_SCHEMA)
