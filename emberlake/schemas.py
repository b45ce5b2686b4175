"""Column names, types and constraints for the raw extract, the staging table and the star schema.

A schema is a plain ``{column: SQL type}`` mapping, so this module needs no Spark session.
"""

from collections.abc import Mapping
from typing import NamedTuple

Schema = Mapping[str, str]


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so it can safely contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark's readers and ``createDataFrame``."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def field_name(header: str) -> str:
    """Normalize a CSV header to its extract column name."""
    return header.lower().replace(" ", "_")


# The CSV headers that the load reads, exactly as they appear in the source system.
LOAD_HEADERS = (
    "Incident Number",
    "Address",
    "Incident Date",
    "Alarm DtTm",
    "Call Number",
    "Battalion",
    "Station Area",
    "Primary Situation",
    "Action Taken Primary",
    "Action Taken Secondary",
    "Action Taken Other",
    "City",
    "zipcode",
    "point",
    "Estimated Property Loss",
    "Acres Burned",
    "Civilian Injuries",
    "Firefighter Injuries",
    "Civilian Fatalities",
    "Fire Fatalities",
    "Suppression Units",
    "First Unit On Scene",
    "neighborhood_district",
    "Supervisor District",
)
# Fallback headers, read only when a file lacks "point" or "Address".
FALLBACK_HEADERS = ("latitude", "longitude", "block")
# Source headers excluded from staging. A load can optionally write them to the details table.
UNSTAGED_HEADERS = (
    "Ignition Cause",
    "Ignition Factor Primary",
    "Ignition Factor Secondary",
    "Call Type",
)

HEADER_FIELDS = {
    header: field_name(header) for header in LOAD_HEADERS + FALLBACK_HEADERS
}
LOAD_FIELDS = tuple(map(field_name, LOAD_HEADERS))
EXTRACT_FIELDS = LOAD_FIELDS + tuple(map(field_name, UNSTAGED_HEADERS))

# Null placeholders written by spreadsheets and export tools. Matched case-sensitively against the whole cell.
NULL_TOKENS = (
    "NA",
    "N/A",
    "null",
    "NULL",
    "nan",
    "NaN",
    "n/a",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

KEY = "incident_number"

# Staging column -> source field in the extract.
TEXT_FIELDS = {
    "battalion": "battalion",
    "station_area": "station_area",
    "prime_situation": "primary_situation",
    "neighborhood_district": "neighborhood_district",
    "supervisor_district": "supervisor_district",
    "city": "city",
    "zip_code": "zipcode",
    "unit_type": "first_unit_on_scene",
}
AMOUNT_FIELDS = {
    "property_loss": "estimated_property_loss",
    "acres_burned": "acres_burned",
}
COUNT_FIELDS = {
    "number_units_responding": "suppression_units",
    "civilian_injuries": "civilian_injuries",
    "firefighter_injuries": "firefighter_injuries",
    "civilian_fatalities": "civilian_fatalities",
    "firefighter_fatalities": "fire_fatalities",
}
ACTION_FIELDS = ("action_taken_primary", "action_taken_secondary", "action_taken_other")

FEED: Schema = {
    "delivery_id": "bigint",
    "delivered_at": "timestamp_ntz",
    **dict.fromkeys(EXTRACT_FIELDS, "string"),
}
ARRIVAL_ORDER = ("delivered_at", "delivery_id")

STAGING: Schema = {
    "incident_number": "string",
    "call_number": "string",
    "incident_datetime": "timestamp_ntz",
    "address": "string",
    "block": "string",
    "street": "string",
    "intersection_directions": "string",
    "battalion": "string",
    "station_area": "string",
    "prime_situation": "string",
    "actions_taken": "array<string>",
    "neighborhood_district": "string",
    "supervisor_district": "string",
    "city": "string",
    "zip_code": "string",
    "latitude": "double",
    "longitude": "double",
    "number_units_responding": "bigint",
    "unit_type": "string",
    "property_loss": "double",
    "acres_burned": "double",
    "civilian_injuries": "bigint",
    "firefighter_injuries": "bigint",
    "civilian_fatalities": "bigint",
    "firefighter_fatalities": "bigint",
}

# Star schema type constraints for each staging column. Parquet does not enforce them, so the loads do.
DECLARED_TYPES: Schema = {
    "incident_number": "bigint",
    "call_number": "varchar(20)",
    "address": "varchar(200)",
    "block": "varchar(100)",
    "street": "varchar(100)",
    "intersection_directions": "varchar(100)",
    "battalion": "varchar(20)",
    "station_area": "varchar(20)",
    "prime_situation": "varchar(200)",
    "actions_taken": "varchar(200)",
    "neighborhood_district": "varchar(100)",
    "supervisor_district": "varchar(50)",
    "city": "varchar(50)",
    "zip_code": "varchar(10)",
    "latitude": "decimal(9,6)",
    "longitude": "decimal(9,6)",
    "unit_type": "varchar(100)",
    "property_loss": "decimal(12,2)",
    "acres_burned": "decimal(8,2)",
    **dict.fromkeys(COUNT_FIELDS, "int"),
}

CALENDAR: Schema = {
    "date_key": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "day": "int",
    "day_of_week": "string",
    "hour": "int",
    "minute": "int",
}

LOCATION: Schema = {
    "location_key": "bigint",
    "address": "string",
    "block": "string",
    "street": "string",
    "intersection_dirs": "string",
    "neighborhood": "string",
    "supervisor_district": "string",
    "city": "string",
    "zip_code": "string",
    "latitude": "decimal(9,6)",
    "longitude": "decimal(9,6)",
}

FACT: Schema = {
    "incident_id": "bigint",
    "call_number": "string",
    "date_time_key": "date",
    "location_key": "bigint",
    "battalion_id": "bigint",
    "station_id": "bigint",
    "call_type_id": "bigint",
    "prime_situation_id": "bigint",
    "action_taken_id": "bigint",
    "number_units_responding": "int",
    "units_detail": "string",
    "property_loss_amount": "decimal(12,2)",
    "acres_burned": "decimal(8,2)",
    "civilian_injuries": "int",
    "firefighter_injuries": "int",
    "civilian_fatalities": "int",
    "firefighter_fatalities": "int",
}

STAGING_TABLE = "stg_incident"
FACT_TABLE = "fact_incident"
CALENDAR_TABLE = "dim_date_time"
QUARANTINE_TABLE = "quarantine"
# Additional extract columns that a load is configured to retain, with one row per staged incident.
DETAILS_TABLE = "stg_incident_detail"

QUARANTINE: Schema = {**STAGING, "reason": "string"}


class Dimension(NamedTuple):
    """A dimension table with natural key ``name`` and surrogate key ``id``, which also names the fact foreign key."""

    label: str
    table: str
    id: str
    name: str


LOCATIONS = Dimension("location", "dim_location", "location_key", "address")
BATTALIONS = Dimension("battalion", "dim_battalion", "battalion_id", "battalion_name")
STATIONS = Dimension("station", "dim_station_area", "station_id", "station_area")
CALL_TYPES = Dimension("call_type", "dim_call_type", "call_type_id", "call_type")
SITUATIONS = Dimension(
    "situation", "dim_prime_situation", "prime_situation_id", "description"
)
ACTIONS = Dimension(
    "action", "dim_action_taken", "action_taken_id", "action_description"
)

DIMENSIONS = (LOCATIONS, BATTALIONS, STATIONS, CALL_TYPES, SITUATIONS, ACTIONS)
# Dimensions loaded from staging: four two-column code dimensions, plus locations. Staging has no call type.
CODE_DIMENSIONS = (BATTALIONS, STATIONS, SITUATIONS, ACTIONS)
STAGED_DIMENSIONS = (LOCATIONS, *CODE_DIMENSIONS)


def _initial_staging_schema() -> Schema:
    """Return the staging schema created by a reset, including three reserved columns that the first load drops."""
    reserved_after = {
        "incident_datetime": {"call_date": "date", "call_time": "string"},
        "station_area": {"call_type": "string"},
    }
    columns = {}
    for name, data_type in STAGING.items():
        columns |= {name: data_type, **reserved_after.get(name, {})}
    return columns


# The nine warehouse tables. The fact table comes first because it references the dimensions.
WAREHOUSE_SCHEMAS: Mapping[str, Schema] = {
    FACT_TABLE: FACT,
    STAGING_TABLE: _initial_staging_schema(),
    CALENDAR_TABLE: CALENDAR,
    LOCATIONS.table: LOCATION,
    **{
        dim.table: {dim.id: "bigint", dim.name: "string"}
        for dim in (*CODE_DIMENSIONS, CALL_TYPES)
    },
}
