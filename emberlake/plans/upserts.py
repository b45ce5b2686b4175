"""Incremental updates to warehouse tables. All merges are idempotent."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, struct, when

from emberlake import schemas
from emberlake.analytics.overview import monthly_trend
from emberlake.functions.times import epoch_micros, month_start
from emberlake.operators import constraints
from emberlake.operators.joins import lookup_join
from emberlake.operators.ranking import number_rows
from emberlake.operators.reshape import union_all
from emberlake.plans import deliveries, dimensions
from emberlake.plans.dimensions import DESCRIBED_BY
from emberlake.plans.star import build_facts, read_dimensions
from emberlake.runtime.concurrency import run_concurrently
from emberlake.runtime.scratch import materialize, scratch_scope
from emberlake.schemas import CALL_TYPES, KEY, LOCATIONS, Dimension
from emberlake.sources.keyed import KeyedTable, MergeResult, serial_key_position
from emberlake.sources.warehouse import Warehouse

KEYLESS_TABLE = "keyless_deliveries"

TREND_SCHEMA = {
    "month": "timestamp_ntz",
    "incidents_before": "bigint",
    "incidents": "bigint",
    "total_loss": "double",
    "avg_units": "double",
}

# Source incident ID for an address with no remaining incidents. Any future incident has a lower ID and replaces it.
_INCIDENT_ID_SENTINEL = (1 << 63) - 1


def staging_table(warehouse: Warehouse) -> KeyedTable:
    """Return the staging table as a merge target."""
    schema = {**schemas.STAGING, **deliveries.ARRIVAL_SCHEMA}
    return KeyedTable(
        warehouse, schemas.STAGING_TABLE, schema, [KEY], serial_key_position(KEY)
    )


def fact_table(warehouse: Warehouse) -> KeyedTable:
    """Return the fact table as a merge target."""
    schema = {**schemas.FACT, **deliveries.ARRIVAL_SCHEMA}
    return KeyedTable(
        warehouse,
        schemas.FACT_TABLE,
        schema,
        ["incident_id"],
        serial_key_position("incident_id"),
    )


def location_table(warehouse: Warehouse) -> KeyedTable:
    """Return the location dimension as a merge target."""
    schema = {**schemas.LOCATION, DESCRIBED_BY: "bigint"}
    return KeyedTable(
        warehouse,
        LOCATIONS.table,
        schema,
        [LOCATIONS.id],
        serial_key_position(LOCATIONS.id),
    )


def quarantine_table(warehouse: Warehouse) -> KeyedTable:
    """Return the quarantine table for invalid staging rows as a merge target."""
    return KeyedTable(
        warehouse,
        schemas.QUARANTINE_TABLE,
        schemas.QUARANTINE,
        [KEY],
        serial_key_position(KEY),
    )


def keyless_table(warehouse: Warehouse) -> KeyedTable:
    """The deliveries of all feeds that had no incident number, once each."""
    schema = {**schemas.FEED, "reason": "string"}
    return KeyedTable(
        warehouse,
        KEYLESS_TABLE,
        schema,
        ["delivery_id"],
        serial_key_position("delivery_id"),
    )


def trend_table(warehouse: Warehouse) -> KeyedTable:
    """Return the monthly trend table as a merge target."""
    return KeyedTable(
        warehouse, "monthly_trend", TREND_SCHEMA, ["month"], epoch_micros(col("month"))
    )


def upsert_staging(feed: DataFrame, warehouse: Warehouse) -> MergeResult:
    """Upsert each incident's latest delivery into staging, and quarantine deliveries without an incident number.

    Older deliveries never overwrite newer ones, so feeds can be merged in any order.
    """
    merge = partial(
        staging_table(warehouse).merge,
        deliveries.latest_versions(feed),
        deliveries.not_outdated,
    )
    quarantine = partial(keyless_table(warehouse).merge, deliveries.keyless(feed))
    return run_concurrently(warehouse.spark, [merge, quarantine])[0]


def read_stored_codes(warehouse: Warehouse) -> DataFrame:
    """Union the four code dimensions into one DataFrame of ``dimension``, ``id`` and ``name``."""
    return union_all(
        df.select(lit(dim.label), dim.id, dim.name).toDF("dimension", "id", "name")
        for dim, df in read_dimensions(warehouse, *schemas.CODE_DIMENSIONS).items()
    )


@scratch_scope()
def upsert_code_dimensions(staging: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Append new names to the code dimensions and return each one's previous max ID. New IDs start above it."""
    existing_df = read_stored_codes(warehouse)
    max_ids = dict(existing_df.groupBy("dimension").max("id").collect())
    new_names_df = dimensions.distinct_code_names(
        constraints.filter_valid_rows(staging)
    ).join(existing_df, ["dimension", "name"], "left_anti")
    inserts_by_dim = dimensions.assign_code_ids(new_names_df, max_ids)
    run_concurrently(
        warehouse.spark,
        (
            partial(warehouse.append, dim.table, df)
            for dim, df in inserts_by_dim.items()
        ),
    )
    return {dim.label: max_ids.get(dim.label, 0) for dim in inserts_by_dim}


@scratch_scope()
def upsert_calendar(staging: DataFrame, warehouse: Warehouse) -> None:
    """Append missing dates to the date dimension."""
    existing_df = warehouse.read_or_empty(schemas.CALENDAR_TABLE, schemas.CALENDAR)
    new_dates_df = dimensions.build_calendar_dimension(
        constraints.filter_valid_rows(staging)
    ).join(existing_df, "date_key", "left_anti")
    warehouse.append(schemas.CALENDAR_TABLE, materialize(new_dates_df, "days"))


@scratch_scope()
def upsert_locations(staging: DataFrame, warehouse: Warehouse) -> MergeResult:
    """Upsert locations, preserving existing surrogate keys and assigning new ones above the current maximum.

    Unchanged addresses are excluded from the merge to avoid rewriting their key ranges.
    """
    table = location_table(warehouse)
    incoming_df = materialize(
        dimensions.location_attributes(constraints.filter_valid_rows(staging)),
        "locations",
    )
    attributes = struct(*incoming_df.drop(DESCRIBED_BY).columns)
    existing_df = _read_stored_locations(warehouse).select(
        LOCATIONS.name,
        LOCATIONS.id,
        attributes.alias("stored"),
        col(DESCRIBED_BY).alias("stored_incident"),
    )
    has_changed = ~attributes.eqNullSafe(col("stored")) | (
        col("stored_incident") != col(DESCRIBED_BY)
    )
    diff_df = lookup_join(incoming_df, existing_df, [LOCATIONS.name]).where(has_changed)
    changes_df = materialize(diff_df.drop("stored", "stored_incident"), "changes")
    is_new = col(LOCATIONS.id).isNull()
    next_id = (existing_df.agg(F.max(LOCATIONS.id)).first()[0] or 0) + 1
    inserts_df = number_rows(
        changes_df.where(is_new).drop(LOCATIONS.id),
        [LOCATIONS.name],
        LOCATIONS.id,
        next_id,
    )
    return table.merge(inserts_df.unionByName(changes_df.where(~is_new)))


@scratch_scope()
def relocate(delivered: DataFrame, warehouse: Warehouse) -> None:
    """Update the location dimension after the ``delivered`` rows have been merged into staging.

    Each location tracks the source incident of its attributes, so the delivery alone determines whether to
    replace them. Staging is scanned only for addresses whose source incident is stale or was never tracked.
    """
    existing_df = _read_stored_locations(warehouse).select(
        LOCATIONS.name, LOCATIONS.id, DESCRIBED_BY
    )
    incoming_df = lookup_join(
        constraints.filter_valid_rows(delivered), existing_df, [LOCATIONS.name]
    )
    source_id = col(DESCRIBED_BY)
    candidates_df = materialize(
        incoming_df.where(source_id.isNull() | (_incident_id() <= source_id)),
        "describing",
    )
    untracked_df = candidates_df.where(
        col(LOCATIONS.id).isNotNull() & source_id.isNull()
    )
    to_recompute_df = union_all(
        df.select(LOCATIONS.name)
        for df in (untracked_df, _find_stale_locations(delivered, warehouse))
    )
    addresses_df = materialize(to_recompute_df.distinct(), "addresses")
    if addresses_df.isEmpty():
        upsert_locations(candidates_df, warehouse)
        return
    matched_df = lookup_join(
        staging_table(warehouse).read(), addresses_df, [LOCATIONS.name], "inner"
    )
    upsert_locations(
        matched_df.unionByName(candidates_df.select(*schemas.STAGING)), warehouse
    )
    location_table(warehouse).merge(
        _find_stale_locations(delivered, warehouse).withColumn(
            DESCRIBED_BY, lit(_INCIDENT_ID_SENTINEL)
        )
    )


def _find_stale_locations(delivered: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return stored locations whose source incident was delivered with a different address or is now invalid."""
    current_address = when(col("reason").isNull(), col(LOCATIONS.name)).alias("now_at")
    addresses_df = constraints.with_violation_reasons(delivered).select(
        _incident_id().alias(DESCRIBED_BY), current_address
    )
    joined_df = _read_stored_locations(warehouse).join(addresses_df, DESCRIBED_BY)
    return joined_df.where(~col(LOCATIONS.name).eqNullSafe(col("now_at")))


def _incident_id() -> Column:
    """Cast the staging key to a fact ID, or null if the key is not a canonical integer string."""
    incident_id = col(KEY).try_cast("bigint")
    return when(incident_id.cast("string") == col(KEY), incident_id)


def _read_stored_locations(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_or_empty(LOCATIONS.table, location_table(warehouse).schema)


def keep_call_type(old: Column, new: Column) -> Column:
    """Return the new fact row with the existing call type, which is not available in staging."""
    return new.withField(CALL_TYPES.id, old[CALL_TYPES.id])


def upsert_facts(
    staging: DataFrame,
    dim_tables: Mapping[Dimension, DataFrame],
    warehouse: Warehouse,
    retire_misfits: bool = False,
) -> MergeResult:
    """Upsert staging rows into the fact table, resolving foreign keys from the given dimensions.

    Invalid rows are quarantined, and rows that are valid again are removed from quarantine. With ``retire_misfits``,
    existing facts for invalid rows are deleted, so each incident is in exactly one of the two tables.
    """
    valid_df = constraints.filter_valid_rows(staging)
    invalid_df = constraints.filter_invalid_rows(staging)
    invalid_ids_df = invalid_df.select(_incident_id().alias("incident_id")).dropna()
    merge_options = {
        "updated_row": keep_call_type,
        "removals": invalid_ids_df if retire_misfits else None,
    }
    merge = partial(
        fact_table(warehouse).merge, build_facts(valid_df, dim_tables), **merge_options
    )
    quarantine = partial(
        quarantine_table(warehouse).merge, invalid_df, removals=valid_df.select(KEY)
    )
    return run_concurrently(warehouse.spark, [merge, quarantine])[0]


@scratch_scope()
def apply_feed(feed: DataFrame, warehouse: Warehouse) -> MergeResult:
    """Apply a feed to the staging, dimension, fact and quarantine tables, and return the fact merge result.

    Only the delivered incidents and their addresses are processed. Dimensions are written before facts to
    preserve referential integrity, and a run interrupted at any point can be completed by rerunning it.
    """
    delivered = materialize(
        staging_table(warehouse).read_written(upsert_staging(feed, warehouse)),
        "delivered",
    )
    steps = (upsert_calendar, upsert_code_dimensions, relocate)
    run_concurrently(
        warehouse.spark, (partial(step, delivered, warehouse) for step in steps)
    )
    dim_tables = read_dimensions(warehouse, *schemas.STAGED_DIMENSIONS)
    return upsert_facts(delivered, dim_tables, warehouse, retire_misfits=True)


@scratch_scope()
def store_trend(staging: DataFrame, warehouse: Warehouse) -> None:
    """Write the monthly trend of a staging table as the baseline for later restatements."""
    trend_df = monthly_trend(staging).withColumn("incidents_before", col("incidents"))
    trend_table(warehouse).replace(materialize(trend_df, "trend"))


@scratch_scope()
def restate_trend(
    staging: DataFrame, feed: DataFrame, warehouse: Warehouse
) -> MergeResult:
    """Recompute the stored trend for the months that merging ``feed`` into ``staging`` would affect.

    Affected months are identified first so the scan can skip the rest. They are recomputed from source rows
    rather than adjusted by deltas, to avoid accumulating rounding error.
    """
    month = month_start(col("incident_datetime")).alias("month")
    trend_cols = [KEY, month, "property_loss", "number_units_responding"]
    latest_df = materialize(
        deliveries.latest_versions(feed).select(*trend_cols), "winners"
    )
    feed_keys_df = latest_df.select(KEY, lit(False).alias("stays"))
    superseded_df = lookup_join(
        staging.select(KEY, month), feed_keys_df, [KEY], "inner"
    )
    affected_months = [
        start
        for (start,) in superseded_df.select("month")
        .union(latest_df.select("month"))
        .distinct()
        .collect()
    ]
    existing_df = lookup_join(
        staging.where(_month_range_predicate(affected_months)).select(*trend_cols),
        feed_keys_df,
        [KEY],
    ).fillna(True, "stays")
    incoming_df = latest_df.withColumns({"stays": lit(True), "was_staged": lit(False)})
    is_current = col("stays")
    by_month = (
        existing_df.withColumn("was_staged", lit(True))
        .unionByName(incoming_df)
        .groupBy("month")
    )
    restated_df = by_month.agg(
        count_if("was_staged").alias("incidents_before"),
        count_if(is_current).alias("incidents"),
        F.sum(when(is_current, col("property_loss")).otherwise(0.0)).alias(
            "total_loss"
        ),
        avg(when(is_current, col("number_units_responding"))).alias("avg_units"),
    )
    return trend_table(warehouse).merge(restated_df)


def _month_range_predicate(month_starts: Sequence[datetime | None]) -> str:
    """Build a SQL filter on ``incident_datetime`` for the given months that supports Parquet predicate pushdown."""

    def build_month_predicate(start: datetime | None) -> str:
        if start is None:
            return "incident_datetime IS NULL"
        lower_bound = f"TIMESTAMP_NTZ '{start}'"
        return f"incident_datetime >= {lower_bound} AND incident_datetime < {lower_bound} + INTERVAL 1 MONTH"

    return " OR ".join(map(build_month_predicate, month_starts)) or "false"
