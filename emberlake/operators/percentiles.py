"""Exact percentiles and ranks for groups of any size.

Spark's ``percentile`` and ``median`` hold every distinct value of a group in one task's memory. This module
pre-aggregates value counts before the shuffle and computes cumulative counts across range partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, when

from emberlake.operators.ordered import OrderedGroups, sum_before, group_aggregate


def rank_values(
    histogram: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``below`` (rows with lower values) and the group ``total`` to a table of ``count`` per distinct value."""
    groups = OrderedGroups.of(histogram, group_by, order_by)
    count = col("count")
    return groups.with_columns(
        below=sum_before(count), total=group_aggregate(F.sum, count)
    ).rows


def histogram_percentiles(
    histogram: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    *extra_aggs: Column
) -> DataFrame:
    """Compute ``exact_percentiles`` from pre-aggregated counts, plus any ``extra_aggs`` over the histogram."""
    start_index = col("below")
    max_index = col("total") - 1

    def value_at(index: Column) -> Column:
        return F.max(
            when(
                (start_index <= index) & (index < start_index + col("count")),
                col(value_col),
            )
        )

    def interpolate_percentile(fraction: float) -> Column:
        index = max_index * fraction
        low = value_at(floor(index))
        high = value_at(ceil(index))
        weight = F.max(index - floor(index))
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    percentiles = (
        interpolate_percentile(fraction).alias(name)
        for name, fraction in fractions.items()
    )
    count = coalesce(F.sum("count"), lit(0)).alias("count")
    return (
        rank_values(histogram, group_by, [value_col])
        .groupBy(*group_by)
        .agg(count, *percentiles, *extra_aggs)
    )


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``count`` of non-null values and one percentile column per named fraction.

    For n sorted values, fraction p is at zero-based index p * (n - 1), with linear interpolation.
    """
    histogram = (
        df.where(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    return histogram_percentiles(histogram, group_by, value_col, fractions)
