"""Input dataset readers and scratch warehouses for queries that write data."""

from pyspark.sql import DataFrame, SparkSession

from emberlake import schemas
from emberlake.runtime.scratch import scratch_folder
from emberlake.sources import datasets, line_archive
from emberlake.sources.extracts import Source
from emberlake.sources.warehouse import Warehouse


def staged(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored staging table."""
    return datasets.read_table(spark, folder, datasets.STAGED)


def read_staging_as_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored staging table with an inferred schema, for profiling."""
    return datasets.read_table_inferred(spark, folder, datasets.STAGED)


def facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored fact table."""
    return datasets.read_table(spark, folder, datasets.FACTS)


def read_raw_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read the incoming extract without parsing its values."""
    return datasets.read_table(spark, folder, datasets.EXTRACT)


def read_archived_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived record-level feed."""
    return datasets.read_table(spark, folder, datasets.FEED)


def read_call_times(spark: SparkSession, folder: str) -> DataFrame:
    """Read the arrival and close times recorded by dispatch."""
    return datasets.read_table(spark, folder, datasets.TIMES)


def read_archived_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived CSV exports."""
    return datasets.read_table(spark, folder, datasets.EXTRACT_LINES)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived CSV exports in the format that ``csv_lines`` expects."""
    return line_archive.archive_to_lines(read_archived_exports(spark, folder))


def restore_csv_exports(spark: SparkSession, folder: str) -> str:
    """Restore the archived exports as CSV files in a new scratch folder and return its path."""
    export_folder = scratch_folder(spark, "exports")
    line_archive.restore_exports(read_archived_exports(spark, folder), export_folder)
    return export_folder


def extract_source(folder: str) -> Source:
    """Return a ``Source`` for loading the incoming extract."""
    return Source(datasets.table_path(folder, datasets.EXTRACT))


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def copy_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Copy the dataset's staging, fact and dimension tables into a new scratch warehouse."""
    dimension_dfs = datasets.read_dimensions(spark, folder, *schemas.DIMENSIONS)
    tables = {
        schemas.STAGING_TABLE: staged(spark, folder),
        schemas.FACT_TABLE: facts(spark, folder),
    }
    warehouse = new_warehouse(spark)
    warehouse.replace_all(
        {**tables, **{dimension.table: df for dimension, df in dimension_dfs.items()}}
    )
    return warehouse


def stored(table_name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to the named table in a new scratch warehouse and read it back."""
    warehouse = new_warehouse(df.sparkSession)
    warehouse.replace(table_name, df)
    return warehouse.read(table_name)
