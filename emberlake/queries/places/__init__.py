"""Address, geospatial and incident linkage queries."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.analytics import addresses, duplicates, geography
from emberlake.analytics.places import resolve_places
from emberlake.queries.workspace import staged


def repeat_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses with repeat incidents, with their frequency and the time between incidents."""
    return addresses.repeat_addresses(staged(spark, folder))


def address_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses recorded in more than one area."""
    return addresses.attribute_conflicts(staged(spark, folder))


def address_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical spelling of addresses that differ only in case, whitespace or street order."""
    return addresses.spelling_groups(staged(spark, folder))


def address_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each address to a canonical place, allowing for misspellings, abbreviations and notes."""
    return resolve_places(staged(spark, folder))


def coordinate_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing coordinates from other incidents at the same address."""
    return geography.coordinate_backfill(staged(spark, folder))


def neighborhood_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each missing neighborhood from the nearest incident that has one."""
    return geography.neighborhood_backfill(staged(spark, folder))


def hotspot_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous regions with high incident density."""
    return geography.hotspot_regions(staged(spark, folder))


def nearby_earlier_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find incidents within 10 minutes and 100 metres of an earlier incident."""
    return duplicates.nearby_earlier_reports(staged(spark, folder))


def linked_incident_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each incident to an event by transitively linking shared calls and duplicate reports."""
    return duplicates.link_incidents_to_events(staged(spark, folder))
