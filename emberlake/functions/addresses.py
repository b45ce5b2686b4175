"""Street address parsing and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    length,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

INTERSECTION_MARK = "INTERSEC"

_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def is_known(address: Column) -> Column:
    """Check whether the address is present. Staging stores missing addresses as empty strings."""
    return address != ""


def _has_house_number(address: Column) -> Column:
    return address.rlike(r"\A\d++ [^/]*+\z")


def block(address: Column) -> Column:
    """Extract the house number from ``<digits> <street>``. Intersections and free text yield an empty string."""
    return when(_has_house_number(address), substring_index(address, " ", 1)).when(
        address.isNotNull(), ""
    )


def street(address: Column, house_number: Column) -> Column:
    """Strip the leading house number and space from the address, if present."""
    return when(
        house_number != "", substr(address, length(house_number) + 2)
    ).otherwise(address)


def intersection_mark(address: Column) -> Column:
    """Return ``INTERSECTION_MARK`` if the address is an intersection, otherwise null."""
    return when(address.contains("/"), INTERSECTION_MARK)


def standard_form(address: Column) -> Column:
    """Normalize an address: uppercase ASCII letters, collapse spaces and sort the streets of an intersection."""
    normalized = regexp_replace(
        translate(address, _ASCII_LOWER, _ASCII_LOWER.upper()), " ++", " "
    )
    streets = transform(split(normalized, "/"), lambda part: trim(part))
    return array_join(sort_array(streets), "/")
