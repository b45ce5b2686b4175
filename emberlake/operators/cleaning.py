"""Transformations from raw string columns to typed staging columns, one per concern. None of them shuffles.

Some rules depend on which columns exist in the source, regardless of whether they are populated. For a table,
this comes from its schema. Rows read from files with different headers record it in ``SOURCE_HAS``.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from emberlake import schemas
from emberlake.functions import addresses, cells, times

# Fields whose presence determines which rule applies, and the struct column that holds a flag for each.
PRESENCE_CHECKED_FIELDS = ("alarm_dttm", "address", "point", "latitude", "longitude")
SOURCE_HAS = "source_has"


def rename_columns(
    rows: DataFrame, names: Mapping[str, str] = schemas.HEADER_FIELDS
) -> DataFrame:
    """Rename columns by exact, case-sensitive match. Names that are absent are ignored."""
    return rows.toDF(*(names.get(name, name) for name in rows.columns))


def require_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``rows`` unchanged, or raise a ``ValueError`` listing the missing columns."""
    missing_columns = [name for name in names if name not in rows.columns]
    if missing_columns:
        raise ValueError(f"the input has no column {', '.join(missing_columns)}")
    return rows


def null_missing(rows: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings and null tokens with null in the given columns (by default, all string columns)."""
    if names is None:
        names = [name for name, data_type in rows.dtypes if data_type == "string"]
    return rows.withColumns({name: cells.value(name) for name in names})


def read_identifiers(rows: DataFrame, *names: str) -> DataFrame:
    """Normalize identifiers so that ``007.0`` and ``7`` are the same key."""
    return require_columns(rows, names).withColumns(
        {name: cells.identifier(name) for name in names}
    )


def drop_null_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any key column."""
    return require_columns(rows, keys).dropna(
        subset=[schemas.quoted(key) for key in keys]
    )


def add_missing_columns(rows: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Add each column of ``schema`` that is missing from ``rows`` as a typed null column."""
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in schema.items()
        if name not in rows.columns
    }
    return rows.withColumns(missing_columns) if missing_columns else rows


def _source_has_field(rows: DataFrame, field: str) -> Column:
    return (
        col(SOURCE_HAS)[field]
        if SOURCE_HAS in rows.columns
        else lit(field in rows.columns)
    )


def _add_missing_string_columns(rows: DataFrame, *fields: str) -> DataFrame:
    return add_missing_columns(rows, dict.fromkeys(fields, "string"))


def parse_times(rows: DataFrame, *names: str, formats: Sequence[str] = ()) -> DataFrame:
    """Parse the given string columns as timestamps. ``formats`` are tried after the standard formats."""
    return _add_missing_string_columns(rows, *names).withColumns(
        {name: cells.time(name, formats) for name in names}
    )


def with_incident_datetime(rows: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse both time columns and add ``incident_datetime``: the incident date plus the alarm's time of day.

    The date part of the alarm is ignored. If the source has no alarm column, the incident date is used as is.
    """
    date = col("incident_date")
    alarm = col("alarm_dttm")
    combined = when(
        _source_has_field(rows, "alarm_dttm"), times.at_time_of_day(date, alarm)
    ).otherwise(date)
    return parse_times(rows, "incident_date", "alarm_dttm", formats=formats).withColumn(
        "incident_datetime", combined
    )


def with_coordinates(rows: DataFrame) -> DataFrame:
    """Parse ``latitude`` and ``longitude`` from the point string, defaulting to (0, 0) if it is unparseable.

    If the source has no point column, fall back to its coordinate columns. When both exist, each
    unparseable value independently defaults to 0; otherwise unparseable values stay null.
    """
    axes = ("latitude", "longitude")
    has_point = _source_has_field(rows, "point")
    default = when(
        has_point
        | (_source_has_field(rows, "latitude") & _source_has_field(rows, "longitude")),
        0.0,
    )
    parsed_df = _add_missing_string_columns(rows, "point", *axes).withColumn(
        "point", cells.point("point")
    )
    coordinates = {
        axis: when(has_point, col(f"point.{axis}")).otherwise(cells.number(axis))
        for axis in axes
    }
    return parsed_df.withColumns(
        {axis: coalesce(coordinates[axis], default) for axis in axes}
    )


def with_address_parts(rows: DataFrame) -> DataFrame:
    """Add ``block``, ``street`` and ``intersection_directions``. A missing address becomes an empty string.

    If the source has no address column, its ``block`` is preserved and the other columns are null.
    """
    address = col("address")
    return (
        _add_missing_string_columns(rows, "address", "block")
        .withColumn(
            "address",
            when(
                _source_has_field(rows, "address"),
                coalesce(cells.value("address"), lit("")),
            ),
        )
        .withColumn("block", coalesce(addresses.block(address), cells.value("block")))
        .withColumns(
            {
                "street": addresses.street(address, col("block")),
                "intersection_directions": addresses.intersection_mark(address),
            }
        )
    )


def with_actions(
    rows: DataFrame, fields: Sequence[str] = schemas.ACTION_FIELDS
) -> DataFrame:
    """Add ``actions_taken``, a non-null array of the non-blank values, preserving order and duplicates."""
    return _add_missing_string_columns(rows, *fields).withColumn(
        "actions_taken", cells.non_blank_values(*fields)
    )


def _parse_fields(
    rows: DataFrame, fields: Mapping[str, str], parser: Callable[[str], Column]
) -> DataFrame:
    return _add_missing_string_columns(rows, *fields.values()).withColumns(
        {name: parser(field) for name, field in fields.items()}
    )


def with_texts(
    rows: DataFrame, fields: Mapping[str, str] = schemas.TEXT_FIELDS
) -> DataFrame:
    """Copy text fields to staging columns, preserving whitespace and case. Missing values or columns become null."""
    return _parse_fields(rows, fields, cells.value)


def with_amounts(
    rows: DataFrame, fields: Mapping[str, str] = schemas.AMOUNT_FIELDS
) -> DataFrame:
    """Parse amounts as doubles, using 0 for missing or unparseable values and for missing columns."""
    return _parse_fields(rows, fields, lambda field: zeroifnull(cells.number(field)))


def with_counts(
    rows: DataFrame, fields: Mapping[str, str] = schemas.COUNT_FIELDS
) -> DataFrame:
    """Parse counts as 64-bit integers, using 0 for missing or unparseable values and for missing columns."""
    return _parse_fields(
        rows, fields, lambda field: zeroifnull(cells.whole_number(field))
    )


def project_staging(rows: DataFrame, *keep: str) -> DataFrame:
    """Select the 25 staging columns in order, followed by the ``keep`` columns."""
    return rows.selectExpr(*schemas.STAGING, *keep)


def clean(raw_df: DataFrame, *keep: str, time_formats: Sequence[str] = ()) -> DataFrame:
    """Convert raw rows to the staging schema, followed by the ``keep`` columns. Supports streaming DataFrames.

    No rows are dropped: a missing incident number is returned as null.
    """
    return (
        _add_missing_string_columns(raw_df, "call_number")
        .transform(read_identifiers, schemas.KEY, "call_number")
        .transform(with_incident_datetime, time_formats)
        .transform(with_address_parts)
        .transform(with_coordinates)
        .transform(with_texts)
        .transform(with_actions)
        .transform(with_amounts)
        .transform(with_counts)
        .transform(project_staging, *keep)
    )
