"""Streaming aggregations of incidents by location and time. Redelivered reports are deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    make_dt_interval,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from emberlake.functions import addresses, times
from emberlake.operators.cleaning import clean
from emberlake.operators.ordered import OrderedGroups, previous, sum_before
from emberlake.plans.deliveries import numbered
from emberlake.schemas import KEY
from emberlake.sources.keyed import KeyedTable
from emberlake.sources.warehouse import Warehouse
from emberlake.streaming.runner import (
    sum_counts_rule,
    foreach_batch_writer,
    deduplicate_stream,
)

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
EPISODE_GAP_MINUTES = 60


def _select_dated_incidents(feed: DataFrame, attribute: str) -> DataFrame:
    return (
        clean(numbered(feed))
        .select(KEY, attribute, "incident_datetime")
        .where("incident_datetime IS NOT NULL")
    )


def battalion_windows(warehouse: Warehouse) -> KeyedTable:
    """Return the table of incident counts per battalion and sliding window."""
    window_schema = {"window_start": "timestamp_ntz", "window_end": "timestamp_ntz"}
    schema = {"battalion": "string", **window_schema, "incidents": "bigint"}
    start_micros = times.epoch_micros(col("window_start"))
    return KeyedTable(
        warehouse,
        "battalion_windows",
        schema,
        ["battalion", "window_start"],
        start_micros,
    )


def count_battalion_windows(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Update ``battalion_windows`` by event time. Corrections count as new reports and do not retract earlier ones."""
    table = battalion_windows(warehouse)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(
            "battalion", window("incident_datetime", WINDOW_LENGTH, WINDOW_SLIDE)
        ).count()
        counts_df = counts_df.select(
            "battalion", "window.start", "window.end", "count"
        ).toDF(*table.schema)
        table.merge(
            counts_df,
            updated_row=sum_counts_rule("incidents"),
            merge_id=f"batch-{batch_id}",
        )

    return foreach_batch_writer(
        deduplicate_stream(_select_dated_incidents(feed, "battalion")),
        warehouse,
        table.name,
        upsert_batch,
    )


def _address_slots_table(warehouse: Warehouse) -> KeyedTable:
    stats_schema = {
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "reports": "bigint",
    }
    schema = {"address": "string", "slot": "timestamp_ntz", **stats_schema}
    return KeyedTable(
        warehouse,
        "address_slots",
        schema,
        ["address", "slot"],
        times.epoch_micros(col("slot")),
    )


def gather_episodes(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the report count and first and last event times per address and hour for ``address_episodes``.

    Reports in the same hour are always within the session gap, so pre-aggregating is lossless and a late report can
    still merge two episodes. Unlike a session window, this never shuffles all of an address's reports to one task.
    """
    table = _address_slots_table(warehouse)

    def merge_slot_stats(old: Column, new: Column) -> Column:
        merged = sum_counts_rule("reports")(old, new).withField(
            "first_at", least(old["first_at"], new["first_at"])
        )
        return merged.withField("last_at", greatest(old["last_at"], new["last_at"]))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(
            "address",
            window("incident_datetime", f"{EPISODE_GAP_MINUTES} minutes")["start"],
        )
        stats_df = grouped.agg(
            F.min("incident_datetime"), F.max("incident_datetime"), count("*")
        )
        table.merge(
            stats_df.toDF(*table.schema),
            updated_row=merge_slot_stats,
            merge_id=f"batch-{batch_id}",
        )

    reports_df = _select_dated_incidents(feed, "address").where(
        addresses.is_known(col("address"))
    )
    return foreach_batch_writer(
        deduplicate_stream(reports_df), warehouse, table.name, upsert_batch
    )


def address_episodes(warehouse: Warehouse) -> DataFrame:
    """Sessionize reports by address, starting a new episode after a gap of more than an hour."""
    gap = col("first_at") - col("last_before")
    starts_episode = when(
        gap > make_dt_interval(mins=lit(EPISODE_GAP_MINUTES)), 1
    ).otherwise(0)
    slots = (
        OrderedGroups.of(_address_slots_table(warehouse).read(), ["address"], ["slot"])
        .with_columns(last_before=previous(col("last_at")))
        .with_columns(starts_before=sum_before(starts_episode))
    )
    return (
        slots.rows.groupBy(
            "address", (col("starts_before") + starts_episode).alias("episode")
        )
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("reports").alias("reports"),
        )
        .drop("episode")
    )
