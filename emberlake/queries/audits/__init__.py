"""Data quality audits for raw inputs and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.operators import constraints
from emberlake.operators.cleaning import read_identifiers
from emberlake.plans.staging import build_staging
from emberlake.quality import exports, extracts, reconciliation
from emberlake.queries.workspace import (
    read_export_lines,
    read_raw_extract,
    facts,
    read_archived_feed,
    staged,
    stored,
)
from emberlake.schemas import BATTALIONS, DIMENSIONS, KEY, LOCATIONS
from emberlake.sources import datasets


def extract_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values in each extract column before the load fills in defaults."""
    return extracts.missing_profile(read_raw_extract(spark, folder))


def unreadable_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Write an audit table of unparseable values that the load would coerce to zero or null."""
    return stored(
        extracts.UNREADABLE_TABLE,
        extracts.unreadable_cells(read_raw_extract(spark, folder)),
    )


def dropped_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows that the load drops, and list each with its reason and the line kept instead."""
    quarantine_df = stored(
        extracts.DROPPED_TABLE, extracts.dropped_rows(read_raw_extract(spark, folder))
    )
    return quarantine_df.selectExpr(
        "line_no", f"read_number AS {KEY}", "reason", "kept_line_no"
    )


def alarm_date_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find incidents whose alarm date differs from their incident date."""
    return extracts.alarm_date_mismatches(read_raw_extract(spark, folder))


def extract_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure category drift between the new extract and the stored staging table."""
    return extracts.category_drift(
        build_staging(read_raw_extract(spark, folder)), staged(spark, folder)
    )


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the missing and unexpected headers in each export."""
    return exports.header_drift(read_export_lines(spark, folder))


def csv_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types for each export, and count the values that would lose leading zeros."""
    return exports.inferred_types(read_export_lines(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report null and duplicate keys in the inputs and the warehouse."""
    locations_table = datasets.DIMENSION_TABLES[LOCATIONS]
    return constraints.key_violations(
        {
            (datasets.EXTRACT, KEY): read_identifiers(
                read_raw_extract(spark, folder), KEY
            ),
            (datasets.FEED, "delivery_id"): read_archived_feed(spark, folder),
            (datasets.STAGED, KEY): staged(spark, folder),
            (datasets.FACTS, "incident_id"): facts(spark, folder),
            (locations_table, LOCATIONS.name): datasets.read_dimension(
                spark, folder, LOCATIONS
            ),
        }
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report foreign keys in the fact table that have no matching dimension row."""
    parent_tables = {
        dimension.id: datasets.read_dimension(spark, folder, dimension)
        for dimension in DIMENSIONS
    }
    return constraints.orphan_keys(facts(spark, folder), parent_tables)


def type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged values that violate each declared length, precision or integer type."""
    return constraints.type_violations(staged(spark, folder))


def staging_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staging with the fact table, listing mismatched incidents and their differences."""
    locations, battalions = datasets.read_dimensions(
        spark, folder, LOCATIONS, BATTALIONS
    ).values()
    return reconciliation.reconcile(
        staged(spark, folder), facts(spark, folder), locations, battalions
    )
