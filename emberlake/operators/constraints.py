"""Database-style constraint checks: declared types, primary keys and foreign keys."""

import re
from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from emberlake.functions.columns import column
from emberlake.operators.reshape import explode_records, union_all
from emberlake.schemas import DECLARED_TYPES, Schema, quoted


class ConstraintError(Exception):
    """Raised when a table violates a constraint required for publishing."""


class _TypeConstraint(NamedTuple):
    column: str
    rule: str
    broken: str


def _build_type_constraint(
    name: str, stored_type: str, declared_type: str
) -> _TypeConstraint:
    """Build the constraint for a declared type, with a SQL predicate that is true for invalid values."""
    base_type, *type_params = re.findall(r"\w+", declared_type)
    col_sql = quoted(name)
    if base_type == "varchar":
        # Check the byte length first: it needs no character scan and short-circuits for nearly every value.
        too_long = "(octet_length({0}) > {1} AND length({0}) > {1})"
        if stored_type.startswith("array"):
            return _TypeConstraint(
                name,
                "length",
                f"exists({col_sql}, element -> {too_long.format('element', *type_params)})",
            )
        return _TypeConstraint(name, "length", too_long.format(col_sql, *type_params))
    if base_type == "decimal":
        precision, scale = map(int, type_params)
        overflow_threshold = (10**precision - Decimal("0.5")).scaleb(-scale)
        return _TypeConstraint(
            name, "decimal", f"abs({col_sql}) >= {overflow_threshold}"
        )
    if base_type in ("int", "bigint"):
        return _TypeConstraint(
            name,
            "integer",
            f"NOT (CAST(try_cast({col_sql} AS {base_type}) AS {stored_type}) <=> {col_sql})",
        )
    raise ValueError(f"no limit is known for the type {declared_type}")


def _build_type_constraints(
    df: DataFrame, declared_types: Schema
) -> list[_TypeConstraint]:
    return [
        _build_type_constraint(name, stored_type, declared_types[name])
        for name, stored_type in df.dtypes
        if name in declared_types
    ]


def _any_violation_sql(df: DataFrame, declared_types: Schema) -> str:
    return f"({' OR '.join(check.broken for check in _build_type_constraints(df, declared_types))}) IS TRUE"


def satisfies_constraints(
    df: DataFrame, declared_types: Schema = DECLARED_TYPES
) -> Column:
    """Return a boolean column that is true if the row satisfies every type constraint. Nulls always pass."""
    return expr(f"NOT ({_any_violation_sql(df, declared_types)})")


def filter_valid_rows(
    df: DataFrame, declared_types: Schema = DECLARED_TYPES
) -> DataFrame:
    """Return the rows that satisfy every type constraint."""
    return df.where(satisfies_constraints(df, declared_types))


def with_violation_reasons(
    df: DataFrame, declared_types: Schema = DECLARED_TYPES
) -> DataFrame:
    """Add a ``reason`` column listing each violation as ``<column>: <rule>``, or null for valid rows."""
    reasons = (
        f"IF({check.broken}, '{check.column}: {check.rule}', NULL)"
        for check in _build_type_constraints(df, declared_types)
    )
    joined_reasons = expr(f"concat_ws(', ', {', '.join(reasons)})")
    return df.withColumn(
        "reason", when(expr(_any_violation_sql(df, declared_types)), joined_reasons)
    )


def filter_invalid_rows(
    df: DataFrame, declared_types: Schema = DECLARED_TYPES
) -> DataFrame:
    """Return the rows that violate a type constraint, with all their columns and a ``reason``."""
    return with_violation_reasons(
        df.where(_any_violation_sql(df, declared_types)), declared_types
    )


def type_violations(
    df: DataFrame, declared_types: Schema = DECLARED_TYPES
) -> DataFrame:
    """Return the ``rule`` and violation count for each declared column, in a single scan."""
    counts = (
        f"struct('{check.column}' AS column_name, '{check.rule}' AS rule, count_if({check.broken}) AS row_count)"
        for check in _build_type_constraints(df, declared_types)
    )
    return df.selectExpr(f"array({', '.join(counts)}) AS counts").selectExpr(
        "inline(counts)"
    )


def key_violations(keys: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Find null and duplicate values in key columns, given as ``{(table name, column name): table}``."""
    key_values = union_all(
        df.select(
            lit(index).alias("key"), column(name).cast("string").alias("key_value")
        )
        for index, ((_, name), df) in enumerate(keys.items())
    )
    table_names, column_names = map(list, zip(*keys))
    is_null = col("key_value").isNull()
    return (
        key_values.groupBy("key", "key_value")
        .count()
        .where(is_null | (col("count") > 1))
        .select(
            lit(table_names)[col("key")].alias("table_name"),
            lit(column_names)[col("key")].alias("column_name"),
            "key_value",
            when(is_null, "null_key").otherwise("repeated_key").alias("rule"),
            col("count").alias("row_count"),
        )
    )


def orphan_keys(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Find non-null foreign keys with no matching parent row.

    ``parents`` maps each foreign key column to a table with a column of the same name. The child is scanned
    once and aggregated to distinct keys before the join, so hot keys do not cause skew.
    """
    join_keys = ["column_name", "key_value"]
    foreign_keys = child.select(
        explode_records(
            {"column_name": name, "key_value": column(name)} for name in parents
        )
    ).dropna()
    parent_keys = union_all(
        parent.select(lit(name), column(name)).toDF(*join_keys)
        for name, parent in parents.items()
    )
    return (
        foreign_keys.groupBy(*join_keys)
        .agg(count("*").alias("row_count"))
        .join(parent_keys, join_keys, "left_anti")
    )
