"""Reshape columns into rows to process many columns with one scan and one shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct


def explode_records(
    records: Iterable[Mapping[str, Column | str | int | None]],
) -> Column:
    """Return a generator column that emits one row per record. Plain Python values are treated as literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but prevent Spark from re-evaluating an expensive expression in downstream filters."""
    return df.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
