"""Individual load steps, each run on the full input to show its row-level effect."""

from pyspark.sql import DataFrame, SparkSession

from emberlake import schemas
from emberlake.operators import cleaning, ranking
from emberlake.plans.staging import TRIAL_ROWS, deduplicate_extract
from emberlake.queries.workspace import read_export_lines, read_raw_extract, staged
from emberlake.sources import csv_lines
from emberlake.sources.extracts import LINE_ORDER


def _read_export_cells(spark: SparkSession, folder: str) -> DataFrame:
    lines_df = read_export_lines(spark, folder)
    data_lines_df = csv_lines.data_lines(
        lines_df, csv_lines.map_headers_to_fields(csv_lines.read_headers(lines_df))
    )
    return csv_lines.map_cells_to_fields(
        data_lines_df.where("NOT malformed"), "file_name", "line_no"
    )


def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Replace empty values and null tokens in the extract with null."""
    return cleaning.null_missing(read_raw_extract(spark, folder))


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename extract columns to their staging names without parsing the values."""
    fields = {**schemas.TEXT_FIELDS, **schemas.AMOUNT_FIELDS, **schemas.COUNT_FIELDS}
    return cleaning.rename_columns(
        read_raw_extract(spark, folder), {field: name for name, field in fields.items()}
    )


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that have an incident number, with that number in its standard spelling."""
    keys_df = cleaning.read_identifiers(
        read_raw_extract(spark, folder).select("line_no", schemas.KEY), schemas.KEY
    )
    return cleaning.drop_null_keys(keys_df, schemas.KEY)


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The raw row that the load keeps for each incident number."""
    return deduplicate_extract(read_raw_extract(spark, folder))


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ``TRIAL_ROWS`` raw rows, as read by a trial load."""
    return ranking.head_rows_at_scale(
        read_raw_extract(spark, folder), LINE_ORDER, TRIAL_ROWS
    )


def add_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored staging table with the reserved columns from its declared schema added."""
    return cleaning.add_missing_columns(
        staged(spark, folder), schemas.WAREHOUSE_SCHEMAS[schemas.STAGING_TABLE]
    )


def project_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Project every extract row to the staging schema, including rows with null or duplicate keys."""
    return cleaning.clean(read_raw_extract(spark, folder), "line_no")


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each row's incident date and alarm time as timestamps."""
    fields = ("incident_date", "alarm_dttm")
    return cleaning.parse_times(read_raw_extract(spark, folder), *fields).select(
        "line_no", *fields
    )


def combine_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """Combine each row's incident date with its alarm time of day."""
    return cleaning.with_incident_datetime(read_raw_extract(spark, folder)).select(
        "line_no", "incident_datetime"
    )


def date_only_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the incident timestamp for each well-formed export row, including exports without a time column."""
    parsed_df = cleaning.with_incident_datetime(_read_export_cells(spark, folder))
    return parsed_df.select("file_name", "line_no", "incident_datetime")


def point_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each row's coordinates from its point string."""
    return cleaning.with_coordinates(read_raw_extract(spark, folder)).select(
        "line_no", "longitude", "latitude"
    )


def latlon_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Derive coordinates for each well-formed export row, including exports without the point column."""
    parsed_df = cleaning.with_coordinates(_read_export_cells(spark, folder))
    return parsed_df.select("file_name", "line_no", "longitude", "latitude")


def address_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each row's address into block and street."""
    return cleaning.with_address_parts(read_raw_extract(spark, folder)).select(
        "line_no", "address", "block", "street"
    )


def intersection_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each row's address is an intersection."""
    return cleaning.with_address_parts(read_raw_extract(spark, folder)).select(
        "line_no", "address", "intersection_directions"
    )


def actions_array(spark: SparkSession, folder: str) -> DataFrame:
    """Combine each row's actions into an array."""
    return cleaning.with_actions(read_raw_extract(spark, folder)).select(
        "line_no", "actions_taken"
    )


def coerce_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Coerce each row's loss and burned area to numbers."""
    return cleaning.with_amounts(read_raw_extract(spark, folder)).select(
        "line_no", *schemas.AMOUNT_FIELDS
    )


def coerce_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Coerce each row's unit and casualty counts to integers."""
    return cleaning.with_counts(read_raw_extract(spark, folder)).select(
        "line_no", *schemas.COUNT_FIELDS
    )
