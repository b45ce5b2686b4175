"""Streaming jobs that incrementally update staging, facts and the monthly trend from the feed.

Each stored row tracks its source delivery and is only overwritten by a delivery that takes precedence. The
result is therefore independent of batch boundaries, read order and duplicate deliveries.
"""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import DataStreamWriter

from emberlake import schemas
from emberlake.functions.times import month_start
from emberlake.operators import constraints
from emberlake.operators.cleaning import clean
from emberlake.operators.ranking import keep_first
from emberlake.plans import deliveries, upserts
from emberlake.plans.deliveries import (
    ARRIVAL,
    ARRIVAL_SCHEMA,
    arrived_earlier,
    not_outdated,
    with_arrival,
)
from emberlake.plans.star import build_facts, read_dimensions
from emberlake.runtime.concurrency import run_concurrently
from emberlake.runtime.scratch import materialize, scratch_scope
from emberlake.schemas import ARRIVAL_ORDER, KEY
from emberlake.sources.keyed import KeyedTable, serial_key_position
from emberlake.sources.warehouse import Warehouse
from emberlake.streaming.runner import foreach_batch_writer

LIVE_TREND_TABLE = "live_monthly_trend"
LIVE_TREND_SCHEMA = {
    "month": "timestamp_ntz",
    "incidents": "bigint",
    "total_loss": "double",
    "avg_units": "double",
}

_SUBTOTALS_TABLE = "live_trend_subtotals"
_SUBTOTALS_SCHEMA = {
    "month": "timestamp_ntz",
    "incidents": "bigint",
    "loss": "double",
    "units": "double",
}


def stage_first_versions(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Stage each incident's earliest record, as the batch load does. Rows from a full load are never overwritten."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        upserts.staging_table(warehouse).merge(
            deliveries.earliest_versions(batch_df), arrived_earlier
        )

    return foreach_batch_writer(
        feed.select(*ARRIVAL_ORDER, *schemas.LOAD_FIELDS),
        warehouse,
        "first_versions",
        merge_batch,
    )


def staged_deliveries(warehouse: Warehouse) -> DataFrame:
    """Read the staging table with each row's source ``delivery_id``."""
    table = upserts.staging_table(warehouse)
    return warehouse.read_or_empty(table.name, table.schema).selectExpr(
        *schemas.STAGING, f"{ARRIVAL}.delivery_id"
    )


def refused_deliveries(warehouse: Warehouse) -> KeyedTable:
    """Return the table of cleaned deliveries rejected from the facts, one row per delivery with its ``reason``."""
    schema = {
        "delivery_id": "bigint",
        "delivered_at": "timestamp_ntz",
        **schemas.STAGING,
        "reason": "string",
    }
    return KeyedTable(
        warehouse,
        "refused_deliveries",
        schema,
        ["delivery_id"],
        serial_key_position("delivery_id"),
    )


def upsert_facts(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each incident's latest valid delivery into the fact table, looking up IDs in the dimension tables."""

    @scratch_scope()
    def merge_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df, "deliveries")
        dimensions = read_dimensions(warehouse, *schemas.STAGED_DIMENSIONS)
        latest_df = keep_first(
            batch_df.where("reason IS NULL"), [KEY], deliveries.newest_first()
        )
        facts_df = build_facts(with_arrival(latest_df), dimensions, ARRIVAL)
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    upserts.fact_table(warehouse).merge,
                    facts_df,
                    not_outdated,
                    upserts.keep_call_type,
                ),
                partial(
                    refused_deliveries(warehouse).merge,
                    batch_df.where("reason IS NOT NULL").distinct(),
                ),
            ],
        )

    checked_df = constraints.with_violation_reasons(clean(feed, *ARRIVAL_ORDER))
    checked_df = checked_df.withColumn(
        "reason", when(col(KEY).isNull(), "no_key").otherwise(col("reason"))
    )
    return foreach_batch_writer(checked_df, warehouse, "facts", merge_batch)


def maintain_trend(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain a monthly trend that counts only the latest delivery of each incident.

    The trend is aggregated from subtotals per key range. Each batch recomputes the subtotals of the ranges it
    affects, so a correction replaces the previous version without having to subtract it.
    """
    schema = {
        KEY: "string",
        "month": "timestamp_ntz",
        "property_loss": "double",
        "number_units_responding": "double",
    }
    incidents = KeyedTable(
        warehouse,
        "live_trend_incidents",
        {**schema, **ARRIVAL_SCHEMA},
        [KEY],
        serial_key_position(KEY),
    )

    def update_trend(batch_df: DataFrame, _: int) -> None:
        merge_result = incidents.merge(
            with_arrival(keep_first(batch_df, [KEY], deliveries.newest_first())),
            not_outdated,
        )
        # A replayed batch may have split ranges on its first attempt, and the repeated merge does not report those.
        aggregated_ranges = set(warehouse.partitions(_SUBTOTALS_TABLE, "key_range"))
        split_ranges = {
            start
            for pair in pairwise(incidents.starts())
            if pair[1] not in aggregated_ranges
            for start in pair
        }
        grouped = incidents.read_ranges({*merge_result.ranges, *split_ranges}).groupBy(
            "key_range", "month"
        )
        subtotals_df = grouped.agg(
            count("*"), F.sum("property_loss"), F.sum("number_units_responding")
        )
        subtotals_df = subtotals_df.toDF("key_range", *_SUBTOTALS_SCHEMA).repartition(
            "key_range"
        )
        warehouse.replace_partitions(_SUBTOTALS_TABLE, subtotals_df, ["key_range"])
        grouped = warehouse.read_or_empty(_SUBTOTALS_TABLE, _SUBTOTALS_SCHEMA).groupBy(
            "month"
        )
        trend_df = grouped.agg(
            F.sum("incidents"), F.sum("loss"), F.sum("units") / F.sum("incidents")
        )
        warehouse.replace(LIVE_TREND_TABLE, trend_df.toDF(*LIVE_TREND_SCHEMA))

    month = month_start(col("incident_datetime"))
    cleaned_df = clean(deliveries.numbered(feed), *ARRIVAL_ORDER).withColumn(
        "month", month
    )
    return foreach_batch_writer(
        cleaned_df.select(*schema, *ARRIVAL_ORDER), warehouse, "trend", update_trend
    )


def live_trend(warehouse: Warehouse) -> DataFrame:
    """Read the monthly trend as of the last processed batch."""
    return warehouse.read_or_empty(LIVE_TREND_TABLE, LIVE_TREND_SCHEMA)
