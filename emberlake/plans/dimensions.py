"""Build dimensions from staging rows. Surrogate keys are assigned in name order, so they are deterministic."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    length,
    lit,
    month,
    posexplode,
    quarter,
    when,
    year,
)

from emberlake import schemas
from emberlake.functions import addresses, cells, times
from emberlake.functions.columns import casts
from emberlake.operators.joins import lookup_join
from emberlake.operators.ranking import keep_first, number_rows
from emberlake.operators.reshape import explode_records
from emberlake.schemas import (
    ACTIONS,
    BATTALIONS,
    CALL_TYPES,
    KEY,
    LOCATIONS,
    SITUATIONS,
    STATIONS,
    Dimension,
)

BRIDGE_TABLE = "bridge_incident_action"
MAX_CALL_TYPE_LENGTH = 100
# Lineage column of the location dimension: the incident that supplied the location's attributes.
DESCRIBED_BY = "_described_by"

_LOCATION_NAMES = {
    "intersection_directions": "intersection_dirs",
    "neighborhood_district": "neighborhood",
}


def dimension_name_columns() -> dict[Dimension, Column]:
    """Map each dimension sourced from staging to the expression for its natural key."""
    address = col("address")
    return {
        LOCATIONS: when(addresses.is_known(address), address),
        BATTALIONS: col("battalion"),
        STATIONS: col("station_area"),
        SITUATIONS: col("prime_situation"),
        ACTIONS: get("actions_taken", 0),
    }


def build_calendar_dimension(
    incidents_df: DataFrame, timestamp_col: str = "incident_datetime"
) -> DataFrame:
    """Return one row per incident date. ``hour`` and ``minute`` are in the schema but null, as the grain is daily."""
    day = col("date_key")
    dates_df = (
        incidents_df.select(col(timestamp_col).cast("date").alias("date_key"))
        .dropna()
        .distinct()
    )
    null_int = lit(None).cast("int")
    fields = (
        year(day),
        quarter(day),
        month(day),
        F.day(day),
        times.weekday_name(day),
        null_int,
        null_int,
    )
    return dates_df.select(day, *fields).toDF(*schemas.CALENDAR)


def distinct_code_names(staging: DataFrame) -> DataFrame:
    """Return the distinct ``dimension`` and ``name`` pairs for all code dimensions in a single scan."""
    names = {
        dim: array(name)
        for dim, name in dimension_name_columns().items()
        if dim in schemas.CODE_DIMENSIONS
    }
    names[ACTIONS] = col("actions_taken")
    unpivoted_df = staging.select(
        explode_records({"dimension": dim.label, "names": names[dim]} for dim in names)
    )
    return (
        unpivoted_df.select("dimension", explode("names").alias("name"))
        .dropna()
        .distinct()
    )


def assign_code_ids(
    names_df: DataFrame, max_ids: Mapping[str, int] | None = None
) -> dict[Dimension, DataFrame]:
    """Split ``distinct_code_names`` output into dimension tables. IDs start after ``max_ids[dimension]``, or at 1."""
    numbered_df = number_rows(names_df, ["dimension", "name"], "number")
    min_row_numbers = dict(numbered_df.groupBy("dimension").min("number").collect())

    def build_dimension(dim: Dimension) -> DataFrame:
        offset = (
            (max_ids or {}).get(dim.label, 0) + 1 - min_row_numbers.get(dim.label, 1)
        )
        dim_df = numbered_df.where(col("dimension") == dim.label)
        return dim_df.select(
            (col("number") + offset).alias(dim.id), col("name").alias(dim.name)
        )

    return {dim: build_dimension(dim) for dim in schemas.CODE_DIMENSIONS}


def build_code_dimensions(staging: DataFrame) -> dict[Dimension, DataFrame]:
    """Build the battalion, station, situation and action dimensions."""
    return assign_code_ids(distinct_code_names(staging))


def location_attributes(staging: DataFrame) -> DataFrame:
    """Return one row per address, with attributes from its lowest-numbered incident. Requires validated rows."""
    with_address_df = staging.where(addresses.is_known(col("address")))
    first_df = keep_first(
        with_address_df.withColumn(DESCRIBED_BY, col(KEY).try_cast("bigint")),
        ["address"],
        [DESCRIBED_BY],
    )
    column_types = {
        name: dtype for name, dtype in schemas.LOCATION.items() if name != LOCATIONS.id
    }
    return first_df.withColumnsRenamed(_LOCATION_NAMES).selectExpr(
        *casts(column_types), DESCRIBED_BY
    )


def build_location_dimension(staging: DataFrame) -> DataFrame:
    """Return ``location_attributes`` with surrogate keys assigned from 1 in address order."""
    return number_rows(location_attributes(staging), [LOCATIONS.name], LOCATIONS.id)


def call_type(source_col: str) -> Column:
    """Parse a raw column as a call type, returning null if it is missing or exceeds ``MAX_CALL_TYPE_LENGTH``."""
    name = cells.value(source_col)
    return when(length(name) <= MAX_CALL_TYPE_LENGTH, name).alias(CALL_TYPES.name)


def build_call_type_dimension(raw_df: DataFrame, source_col: str) -> DataFrame:
    """Build the call type dimension from a raw column, since staging has no call type."""
    names_df = raw_df.select(call_type(source_col)).dropna().distinct()
    return number_rows(names_df, [CALL_TYPES.name], CALL_TYPES.id)


def build_action_bridge(staging: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Build a bridge table with one row per incident and action, since the fact table stores only the first action."""
    exploded_df = staging.select(
        KEY, posexplode("actions_taken").alias("position", ACTIONS.name)
    )
    return lookup_join(
        exploded_df.withColumn("position", col("position") + 1),
        actions_df,
        [ACTIONS.name],
    )
