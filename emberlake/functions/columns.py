"""Helpers for referencing columns with arbitrary names, building literals and casting to a schema."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, map_from_arrays

from emberlake.schemas import Schema, quoted


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return col(quoted(name))


def literal_map(mapping: Mapping) -> Column:
    """Build a map literal for lookups."""
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding the JVM call per element that ``lit`` would make."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def casts(schema: Schema) -> list[str]:
    """Return ``selectExpr`` arguments that conform a DataFrame to the schema's columns, order and types."""
    return [
        f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
        for name, data_type in schema.items()
    ]
