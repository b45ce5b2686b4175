"""Queries for the full validation report and its individual sections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit

from emberlake.analytics import overview
from emberlake.functions import measures, times
from emberlake.operators import profiling
from emberlake.operators.cleaning import drop_null_keys, read_identifiers
from emberlake.operators.percentiles import exact_percentiles
from emberlake.operators.reshape import union_all
from emberlake.plans import refresh, report
from emberlake.plans.staging import load_staging
from emberlake.queries.workspace import (
    read_raw_extract,
    extract_source,
    facts,
    new_warehouse,
    staged,
    read_staging_as_stored,
)
from emberlake.runtime.concurrency import run_concurrently
from emberlake.runtime.scratch import scratch_folder
from emberlake.schemas import FACT_TABLE, KEY, STAGING_TABLE
from emberlake.sources import datasets

# Report table -> (row label expression, primary metric column).
_HEADLINE_COLUMNS = {
    "summary": ("metric", "value"),
    "nulls": ("column_name", "null_count"),
    "top_battalions": ("category", "incidents"),
    "top_districts": ("category", "incidents"),
    "temporal_analysis": ("left(string(month), 7)", "incidents"),
    "geographic_statistics": ("neighborhood_district", "incidents"),
    "severity_levels": ("severity_level", "incidents"),
}


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the report and its chart data, and return the label and primary metric of each exported report row."""
    output = report.ExportFolder(scratch_folder(spark, "report"))
    report.export_report(staged(spark, folder), facts(spark, folder), output)

    def read_headline_metrics(table_name: str) -> DataFrame:
        label_expr, value_col = _HEADLINE_COLUMNS[table_name]
        df = output.read(spark, table_name).selectExpr(
            "int(position)", f"{label_expr} AS label", f"string({value_col}) AS value"
        )
        return df.select(lit(report.TITLES[table_name]).alias("report_table"), "*")

    return union_all(
        run_concurrently(
            spark, (partial(read_headline_metrics, name) for name in report.TITLES)
        )
    )


def load_then_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a warehouse, load only staging from the extract, then write and return the validation summary."""
    warehouse = new_warehouse(spark)
    refresh.reset_warehouse(warehouse)
    load_staging(extract_source(folder), warehouse)
    warehouse.replace(
        "summary",
        report.validation_summary(
            warehouse.read(STAGING_TABLE), warehouse.read(FACT_TABLE)
        ),
    )
    return warehouse.read("summary")


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nine summary metrics for the stored staging and fact tables."""
    return report.validation_summary(staged(spark, folder), facts(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the extract, staging and fact tables."""
    table_names = (datasets.EXTRACT, datasets.STAGED, datasets.FACTS)
    return profiling.row_counts(
        {name: datasets.read_table(spark, folder, name) for name in table_names}
    )


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging and fact row counts, with their difference and ratio."""
    return profiling.reconcile_counts(staged(spark, folder), facts(spark, folder))


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest incident dates in staging."""
    return profiling.date_range(staged(spark, folder), "incident_datetime")


def duplicate_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many incident numbers the extract repeats, before the load removes the repeats."""
    return profiling.duplicate_key_count(
        drop_null_keys(read_identifiers(read_raw_extract(spark, folder), KEY), KEY), KEY
    )


def catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the stored staging table's columns and data types, along with its row count."""
    return profiling.list_columns(read_staging_as_stored(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each staging column."""
    return profiling.null_profile(read_staging_as_stored(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count and exact distinct count of each staging column."""
    return profiling.column_profile(read_staging_as_stored(spark, folder))


def top_battalions_and_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five battalions and top five supervisor districts by incident count."""
    return overview.top_categories(
        staged(spark, folder), "battalion", "supervisor_district"
    )


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incident count, property loss and mean responding units per month."""
    return overview.monthly_trend(staged(spark, folder))


def neighborhood_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incident count, mean property loss and injuries per neighborhood."""
    return overview.neighborhood_stats(staged(spark, folder))


def top_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten neighborhoods by incident count."""
    return overview.top_neighborhoods(staged(spark, folder))


def severity_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's property loss and severity level."""
    level = measures.severity_level(col("property_loss"))
    return staged(spark, folder).select(
        KEY, "property_loss", level.alias("severity_level")
    )


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of incidents per severity level."""
    return overview.severity_distribution(staged(spark, folder))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's date, month, hour and weekday, as used for grouping in the report."""
    timestamp = col("incident_datetime")
    parts = (
        timestamp.cast("date"),
        times.month_start(timestamp),
        hour(timestamp),
        times.padded_weekday_name(timestamp),
    )
    return (
        staged(spark, folder)
        .select(KEY, *parts)
        .toDF(KEY, "date", "month", "hour", "day_of_week")
    )


def hourly_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents by hour of day."""
    return overview.hourly_pattern(staged(spark, folder))


def weekday_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents by day of week."""
    return overview.weekday_pattern(staged(spark, folder))


def response_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean responding units, exact median property loss and injury rate."""
    return overview.response_metrics(staged(spark, folder))


def average_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean number of responding units."""
    return overview.response_rates(staged(spark, folder)).select("avg_units")


def median_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact median property loss."""
    return exact_percentiles(
        staged(spark, folder), [], "property_loss", {"median_loss": 0.5}
    ).select("median_loss")


def injury_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of incidents with at least one injury."""
    return overview.response_rates(staged(spark, folder)).select("injury_rate")


def units_loss_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each incident's responding unit count and property loss."""
    return overview.units_loss_points(staged(spark, folder))


def units_loss_density(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents by number of responding units and property loss bucket (width 1,000)."""
    return overview.units_loss_density(staged(spark, folder))
