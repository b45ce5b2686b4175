"""Queries for full and incremental loads of the star schema."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberlake import schemas
from emberlake.functions.columns import literal_map
from emberlake.operators.constraints import filter_valid_rows
from emberlake.operators.joins import lookup_join
from emberlake.plans import deliveries, dimensions, refresh, star, upserts
from emberlake.plans.staging import deduplicate_extract
from emberlake.queries import workspace
from emberlake.queries.workspace import new_warehouse, staged, stored
from emberlake.runtime.scratch import materialize
from emberlake.schemas import CALL_TYPES, CODE_DIMENSIONS, KEY, LOCATIONS
from emberlake.sources import datasets
from emberlake.sources.extracts import Source
from emberlake.sources.warehouse import Warehouse

# Newer exports also contain timestamps without seconds and day-first dates.
EXPORT_TIME_FORMATS = ("yyyy-MM-dd HH:mm", "d/M/yyyy")


def warehouse_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a copy of the stored warehouse and list the columns of its nine empty tables."""
    warehouse = workspace.copy_warehouse(spark, folder)
    refresh.reset_warehouse(warehouse)
    return refresh.describe_warehouse(warehouse)


def star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema from the stored staging table and return the facts with their dimension values."""
    warehouse = new_warehouse(spark)
    star.load_star(staged(spark, folder), warehouse)
    return star.read_facts_with_names(warehouse)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full warehouse refresh from the extract and return the row count of each table."""
    return refresh.full_refresh(workspace.extract_source(folder), new_warehouse(spark))


def csv_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from the restored CSV exports and return the facts with call type and ignition details."""
    options = {
        "time_formats": EXPORT_TIME_FORMATS,
        "detail_headers": schemas.UNSTAGED_HEADERS,
    }
    source = Source(
        workspace.restore_csv_exports(spark, folder),
        "csv",
        allow_all_rejected=True,
        **options,
    )
    warehouse = new_warehouse(spark)
    refresh.full_refresh(source, warehouse)
    facts_df = star.read_facts_with_names(
        warehouse, (*schemas.STAGED_DIMENSIONS, CALL_TYPES)
    )
    details_df = warehouse.read(schemas.DETAILS_TABLE).drop(CALL_TYPES.name)
    return facts_df.join(
        details_df, col("incident_id").cast("string") == col(KEY)
    ).drop(KEY)


@dataclass(frozen=True)
class _FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails the first attempt to commit new data to each table in ``unavailable``."""

    unavailable: set[str] = field(default_factory=set)

    def take_in(self, table: str, folder: str) -> None:
        if table in self.unavailable:
            self.unavailable.remove(table)
            raise OSError(f"restart drill: stopped before writing {table}")
        super().take_in(table, folder)


def daily_refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate failure recovery on a copy of the stored warehouse and return the facts with their dimension values.

    The first attempt fails at the worst point: after writing the dimensions but before the facts. One retry recovers.
    """
    location = workspace.copy_warehouse(spark, folder).location
    warehouse = _FaultInjectingWarehouse(
        spark, location, unavailable={schemas.FACT_TABLE}
    )
    refresh.full_refresh(
        workspace.extract_source(folder),
        warehouse,
        retry=refresh.RetryPolicy(delay_seconds=0),
    )
    return star.read_facts_with_names(warehouse)


def calendar_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the date dimension from the valid staging rows."""
    return stored(
        schemas.CALENDAR_TABLE,
        dimensions.build_calendar_dimension(filter_valid_rows(staged(spark, folder))),
    )


def code_dimensions_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the battalion, station, situation and action dimensions from the valid staging rows."""
    warehouse = new_warehouse(spark)
    dimension_dfs = dimensions.build_code_dimensions(
        filter_valid_rows(staged(spark, folder))
    )
    warehouse.replace_all({dim.table: df for dim, df in dimension_dfs.items()})
    return upserts.read_stored_codes(warehouse)


def location_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the location dimension from the valid staging rows."""
    return stored(
        LOCATIONS.table,
        dimensions.build_location_dimension(filter_valid_rows(staged(spark, folder))),
    )


def call_type_dimension_load(
    spark: SparkSession, folder: str, source_column: str = "call_type"
) -> DataFrame:
    """Load the call type dimension from an extract column and look up each incident's call type ID."""
    deduped_df = materialize(
        deduplicate_extract(workspace.read_raw_extract(spark, folder)).select(
            KEY, source_column
        ),
        "call_types",
    )
    dimension_df = stored(
        CALL_TYPES.table,
        dimensions.build_call_type_dimension(deduped_df, source_column),
    )
    joined_df = lookup_join(
        deduped_df.select(KEY, dimensions.call_type(source_column)),
        dimension_df,
        [CALL_TYPES.name],
    )
    return joined_df.select(KEY, CALL_TYPES.id, CALL_TYPES.name)


def incident_action_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bridge table that links each staged incident to all its actions."""
    actions_df = datasets.read_dimension(spark, folder, schemas.ACTIONS)
    return stored(
        dimensions.BRIDGE_TABLE,
        dimensions.build_action_bridge(staged(spark, folder), actions_df),
    )


def staging_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into a copy of the stored staging table and return each row with its change type."""
    table = upserts.staging_table(new_warehouse(spark))
    table.replace(staged(spark, folder))
    return table.read_with_changes(
        upserts.upsert_staging(
            workspace.read_archived_feed(spark, folder), table.warehouse
        )
    )


def code_dimensions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new values from staging into copies of the stored code dimensions and flag them with ``is_new``."""
    warehouse = new_warehouse(spark)
    warehouse.replace_all(
        {
            dim.table: datasets.read_dimension(spark, folder, dim)
            for dim in CODE_DIMENSIONS
        }
    )
    previous_max_ids = upserts.upsert_code_dimensions(staged(spark, folder), warehouse)
    return upserts.read_stored_codes(warehouse).withColumn(
        "is_new", col("id") > literal_map(previous_max_ids)[col("dimension")]
    )


def location_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged addresses into a copy of the location dimension and return each row with its change type."""
    table = upserts.location_table(new_warehouse(spark))
    table.replace(datasets.read_dimension(spark, folder, LOCATIONS))
    return table.read_with_changes(
        upserts.upsert_locations(staged(spark, folder), table.warehouse)
    )


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staging into a copy of the stored fact table and return each row with its change type."""
    table = upserts.fact_table(new_warehouse(spark))
    table.replace(workspace.facts(spark, folder))
    dimension_dfs = datasets.read_dimensions(spark, folder, *schemas.STAGED_DIMENSIONS)
    return table.read_with_changes(
        upserts.upsert_facts(staged(spark, folder), dimension_dfs, table.warehouse)
    )


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed to a copy of the stored warehouse and return the upserted facts with their dimension values."""
    warehouse = workspace.copy_warehouse(spark, folder)
    merge_result = upserts.apply_feed(
        workspace.read_archived_feed(spark, folder), warehouse
    )
    upserted_df = (
        upserts.fact_table(warehouse)
        .read_with_changes(merge_result)
        .where("change != 'kept'")
    )
    enriched_df = star.with_dimensions(
        upserted_df, star.read_dimensions(warehouse, *schemas.STAGED_DIMENSIONS)
    )
    name_columns = (dimension.name for dimension in schemas.STAGED_DIMENSIONS)
    return enriched_df.select(
        "incident_id", "change", "date_time_key", "property_loss_amount", *name_columns
    )


def incident_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history of all incident versions in the feed."""
    return stored(
        deliveries.HISTORY_TABLE,
        deliveries.revision_history(workspace.read_archived_feed(spark, folder)),
    )


def monthly_trend_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly trend from staging, then recompute the months affected by the feed."""
    staging_df = staged(spark, folder)
    warehouse = new_warehouse(spark)
    upserts.store_trend(staging_df, warehouse)
    merge_result = upserts.restate_trend(
        staging_df, workspace.read_archived_feed(spark, folder), warehouse
    )
    trend_df = upserts.trend_table(warehouse).read_with_changes(merge_result)
    return trend_df.selectExpr(*upserts.TREND_SCHEMA, "change != 'kept' AS touched")
