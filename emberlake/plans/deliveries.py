"""Deduplicate the incident delivery feed or build its full version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, struct

from emberlake.functions import cells
from emberlake.operators.cleaning import clean, drop_null_keys, read_identifiers
from emberlake.operators.ordered import OrderedGroups, following, previous, sum_before
from emberlake.operators.ranking import keep_first
from emberlake.schemas import ARRIVAL_ORDER, KEY, STAGING

HISTORY_TABLE = "incident_history"

# Arrival-order key of a row's delivery, stored in tables that must reject stale updates.
ARRIVAL = "_arrival"
ARRIVAL_SCHEMA = {ARRIVAL: "struct<delivered_at: timestamp_ntz, delivery_id: bigint>"}


def with_arrival(deliveries_df: DataFrame) -> DataFrame:
    """Add the ``ARRIVAL`` column."""
    return deliveries_df.withColumn(ARRIVAL, struct(*ARRIVAL_ORDER))


def arrived_earlier(old: Column, new: Column) -> Column:
    """Return a merge condition that keeps the earliest delivery and never overwrites rows from a full load."""
    return new[ARRIVAL] < old[ARRIVAL]


def not_outdated(old: Column, new: Column) -> Column:
    """Return a merge condition that keeps the latest delivery and also overwrites rows from a full load."""
    return old[ARRIVAL].isNull() | (new[ARRIVAL] >= old[ARRIVAL])


def newest_first() -> list[Column]:
    """Return sort expressions for descending arrival order."""
    return [desc(name) for name in ARRIVAL_ORDER]


def numbered(feed_df: DataFrame) -> DataFrame:
    """The raw deliveries that have an incident number, with that number in its standard spelling."""
    return drop_null_keys(read_identifiers(feed_df, KEY), KEY)


def keyless(feed_df: DataFrame) -> DataFrame:
    """The raw deliveries without an incident number, once each, with that ``reason``."""
    return (
        feed_df.where(cells.value(KEY).isNull())
        .distinct()
        .withColumn("reason", lit("no_key"))
    )


def latest_versions(feed_df: DataFrame) -> DataFrame:
    """Return the latest delivery for each incident, as a staging row with ``ARRIVAL`` appended."""
    return clean(
        with_arrival(keep_first(numbered(feed_df), [KEY], newest_first())), ARRIVAL
    )


def earliest_versions(feed_df: DataFrame) -> DataFrame:
    """Return the earliest delivery for each incident, as a staging row with ``ARRIVAL`` appended."""
    return clean(
        with_arrival(keep_first(numbered(feed_df), [KEY], ARRIVAL_ORDER)), ARRIVAL
    )


def revision_history(feed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every version of each incident and its validity period.

    A delivery starts a new version if its cleaned values differ from the previous delivery's. Placeholder incident
    numbers can be heavily skewed, so the comparison runs over slices rather than in one task per key.
    """
    record = expr(
        f"struct({', '.join(name for name in STAGING if name != KEY)})"
    ).alias("record")
    deliveries_df = clean(numbered(feed_df), *ARRIVAL_ORDER).select(
        KEY, *ARRIVAL_ORDER, record
    )
    deduplicated_df = keep_first(deliveries_df, ["delivery_id"], ["delivered_at"])
    versions = (
        OrderedGroups.of(deduplicated_df, [KEY], ARRIVAL_ORDER)
        .with_columns(record_before=previous(col("record")))
        .where(~col("record").eqNullSafe(col("record_before")))
        .with_columns(
            versions_before=sum_before(lit(1)), valid_to=following(col("delivered_at"))
        )
    )
    return versions.rows.selectExpr(
        KEY,
        "int(versions_before + 1) AS version",
        "delivery_id",
        "delivered_at AS valid_from",
        "valid_to",
        "record.*",
    )
