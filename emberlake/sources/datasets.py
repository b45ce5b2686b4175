"""Input datasets: directories of named Parquet tables.

A warehouse directory can also be read as a dataset. It contains staging, fact and dimension tables, but no raw inputs.
"""

from pyspark.sql import DataFrame, SparkSession

from emberlake import schemas
from emberlake.runtime import files
from emberlake.schemas import Dimension, Schema, quoted

EXTRACT = "incident_extract"
EXTRACT_LINES = "extract_lines"
FEED = "incident_feed"
STAGED = "staged_incidents"
FACTS = "prior_facts"
TIMES = "incident_times"
DIMENSION_TABLES = {
    schemas.LOCATIONS: "prior_locations",
    schemas.BATTALIONS: "prior_battalions",
    schemas.STATIONS: "prior_stations",
    schemas.CALL_TYPES: "prior_call_types",
    schemas.SITUATIONS: "prior_situations",
    schemas.ACTIONS: "prior_actions",
}
SCHEMAS = {
    EXTRACT: {"line_no": "bigint", **dict.fromkeys(schemas.EXTRACT_FIELDS, "string")},
    EXTRACT_LINES: {"line_no": "bigint", "file_name": "string", "line_text": "string"},
    FEED: schemas.FEED,
    STAGED: schemas.STAGING,
    FACTS: schemas.FACT,
    TIMES: {
        "incident_id": "bigint",
        "arrived_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
    },
    **{
        name: schemas.WAREHOUSE_SCHEMAS[dimension.table]
        for dimension, name in DIMENSION_TABLES.items()
    },
}
_WAREHOUSE_TABLES = {
    STAGED: schemas.STAGING_TABLE,
    FACTS: schemas.FACT_TABLE,
    **{name: dimension.table for dimension, name in DIMENSION_TABLES.items()},
}


def table_path(dataset_dir: str, name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{str(dataset_dir).rstrip('/')}/{name}.parquet"


def _resolve_table_path(spark: SparkSession, dataset_dir: str, name: str) -> str:
    if name in _WAREHOUSE_TABLES and files.exists(
        spark, warehouse_path := f"{dataset_dir}/{_WAREHOUSE_TABLES[name]}"
    ):
        return warehouse_path
    return table_path(dataset_dir, name)


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop the underscore-prefixed metadata columns used by merges and streaming jobs."""
    metadata_columns = [name for name in df.columns if name.startswith("_")]
    return df.drop(*metadata_columns) if metadata_columns else df


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema, avoiding a schema inference job."""
    return drop_metadata_columns(
        spark.read.schema(schemas.to_ddl(SCHEMAS[name])).parquet(
            _resolve_table_path(spark, dataset_dir, name)
        )
    )


def read_table_inferred(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read a dataset table, inferring the schema from its files."""
    return drop_metadata_columns(
        spark.read.parquet(_resolve_table_path(spark, dataset_dir, name))
    )


def read_dimension(
    spark: SparkSession, dataset_dir: str, dimension: Dimension
) -> DataFrame:
    """Read a dimension table from a dataset."""
    return read_table(spark, dataset_dir, DIMENSION_TABLES[dimension])


def read_dimensions(
    spark: SparkSession, dataset_dir: str, *dimensions: Dimension
) -> dict[Dimension, DataFrame]:
    """Read multiple dimension tables from a dataset."""
    return {
        dimension: read_dimension(spark, dataset_dir, dimension)
        for dimension in dimensions
    }


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items())
    )
