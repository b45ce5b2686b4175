"""Data ingestion and export: staging loads, CSV files and SQL databases."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from emberlake import schemas
from emberlake.operators.cleaning import rename_columns
from emberlake.plans import inferred
from emberlake.plans.staging import TRIAL_ROWS, load_staging
from emberlake.queries import workspace
from emberlake.runtime.scratch import scratch_folder
from emberlake.runtime.session import is_single_machine
from emberlake.sources import csv_table
from emberlake.sources.extracts import Source


def _run_staging_load(
    spark: SparkSession, source: Source, limit: int | None = None
) -> DataFrame:
    warehouse = workspace.new_warehouse(spark)
    load_staging(source, warehouse, limit)
    return warehouse.read(schemas.STAGING_TABLE)


def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw extract into a typed staging table, keeping the first row per incident."""
    return _run_staging_load(spark, workspace.extract_source(folder))


def staging_load_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Run a trial load of the extract's first 10,000 rows."""
    return _run_staging_load(spark, workspace.extract_source(folder), TRIAL_ROWS)


def csv_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the archived exports as CSV files, and load that folder into a staging table."""
    return _run_staging_load(
        spark,
        Source(
            workspace.restore_csv_exports(spark, folder), "csv", allow_all_rejected=True
        ),
    )


def csv_inferred_load(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the archived exports as CSV files, load them with inferred types, and list every stored cell."""
    warehouse = workspace.new_warehouse(spark)
    inferred.load_inferred(workspace.restore_csv_exports(spark, folder), warehouse)
    return inferred.read_stored_cells(warehouse)


def staging_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a newly created staging table with the stored table's data and schema."""
    warehouse = workspace.new_warehouse(spark)
    warehouse.recreate(
        schemas.STAGING_TABLE, schemas.WAREHOUSE_SCHEMAS[schemas.STAGING_TABLE]
    )
    warehouse.replace(schemas.STAGING_TABLE, workspace.staged(spark, folder))
    return warehouse.read(schemas.STAGING_TABLE)


def _round_trip_via_csv(
    spark: SparkSession, folder: str, infer_types: bool
) -> DataFrame:
    header_map = {
        header: schemas.field_name(header)
        for header in schemas.LOAD_HEADERS + schemas.UNSTAGED_HEADERS
    }
    export_dir = scratch_folder(spark, "export")
    csv_table.write_csv(
        rename_columns(
            workspace.read_raw_extract(spark, folder),
            dict(zip(header_map.values(), header_map)),
        ),
        export_dir,
    )
    df = csv_table.read_csv(
        spark,
        export_dir,
        {"line_no": "bigint"},
        multiline=True,
        infer_types=infer_types,
    )
    return rename_columns(df, header_map)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the extract as CSV with the source system's headers, and read it back keeping codes as strings."""
    return _round_trip_via_csv(spark, folder, infer_types=False)


def inferred_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export the extract as CSV, and read it back with inferred column types."""
    return _round_trip_via_csv(spark, folder, infer_types=True)
