"""Window functions over groups that may be too large for one task.

``Window.partitionBy(key)`` sorts each key's rows in a single task. ``OrderedGroups`` instead range-partitions
the rows into evenly sized *slices*, so a skewed group spans many of them. Each window function is evaluated
within a slice and then merged with a *carry*: a single aggregate value from the group's other slices.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from emberlake.runtime.scratch import materialize

_GROUP_HASH = "_group_hash"
_SLICE = "_slice"


class WindowFunction(NamedTuple):
    """A window function that gives the same result over rows and over partial aggregates of consecutive rows."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    complete: Callable[[Column, Column], Column]


def previous(value: Column) -> WindowFunction:
    """Build a ``lag``: the previous value in the group, or null for the first row. ``value`` must not be null."""
    return WindowFunction(
        value, lambda v, window: lag(v).over(window), max_by, coalesce
    )


def following(value: Column) -> WindowFunction:
    """Build a ``lead``: the next value in the group, or null for the last row. ``value`` must not be null."""
    return WindowFunction(
        value, lambda v, window: lead(v).over(window), min_by, coalesce
    )


def sum_before(value: Column) -> WindowFunction:
    """Build a running sum of the group's preceding rows (0 for the first). ``value`` must be a non-null integer."""
    return WindowFunction(
        value,
        lambda v, window: F.sum(v).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - v,
        lambda v, _: F.sum(v),
        lambda local, carry: local + coalesce(carry, lit(0)),
    )


def max_before(value: Column) -> WindowFunction:
    """Build a running maximum of the group's preceding rows, ignoring nulls."""
    return WindowFunction(
        value,
        lambda v, window: F.max(v).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda v, _: F.max(v),
        greatest,
    )


def group_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> WindowFunction:
    """Build a window function that applies ``F.sum``, ``F.min`` or ``F.max`` to the whole group."""
    return WindowFunction(
        value,
        lambda v, window: agg_func(v).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        lambda v, _: agg_func(v),
        lambda local, carry: coalesce(carry, local),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``by`` (nulls form a group), ascending by ``order``, and range-partitioned into slices."""

    sliced: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    slices: int
    cut_groups: list[int]
    one_task_per_slice: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Partition ``df`` into slices. ``order_by`` must be unique within a group, so it can split at any row."""
        hashed_df = df.withColumn(_GROUP_HASH, xxhash64(lit(0), *group_by))
        partitioned_df = hashed_df.repartitionByRange(
            _GROUP_HASH, *order_by
        ).withColumn(_SLICE, spark_partition_id())
        sliced_df = materialize(partitioned_df, "slices")
        # Collects one row per shuffle partition. A group is split if it is on the boundary of more than one slice.
        bounds = (
            sliced_df.groupBy(_SLICE)
            .agg(F.min(_GROUP_HASH), F.max(_GROUP_HASH))
            .collect()
        )
        boundary_counts = Counter(
            group for _, first, last in bounds for group in {first, last}
        )
        split_groups = [
            group for group, num_slices in boundary_counts.items() if num_slices > 1
        ]
        return cls(
            sliced_df,
            group_by,
            order_by,
            max((slice_id + 1 for slice_id, _, _ in bounds), default=0),
            split_groups,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the internal partitioning columns."""
        return self.sliced.drop(_GROUP_HASH, _SLICE)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows, preserving the slices for further window functions."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **functions: WindowFunction) -> "OrderedGroups":
        """Add one column per window function."""
        slice_window = Window.partitionBy(_SLICE, _GROUP_HASH, *self.by).orderBy(
            *self.order
        )
        local_cols = {
            name: f.over(f.value, slice_window) for name, f in functions.items()
        }
        if not self.cut_groups:
            return replace(self, sliced=self.sliced.withColumns(local_cols))
        # Hash partitioning could assign several full slices of a skewed group to the same task.
        partitioned_df = (
            self.sliced
            if self.one_task_per_slice
            else self.sliced.repartitionById(self.slices, _SLICE)
        )
        # Only a slice's first and last groups can span other slices, so there are at most two carries per slice.
        carries = broadcast(self._carries(functions))
        joined_df = partitioned_df.withColumns(
            {**local_cols, "_part": self._part()}
        ).join(carries, "_part", "left")
        merged_cols = {
            name: f.complete(col(name), col("_carry")[name])
            for name, f in functions.items()
        }
        return replace(
            self,
            sliced=joined_df.withColumns(merged_cols).drop("_part", "_carry"),
            one_task_per_slice=True,
        )

    def _part(self) -> Column:
        return struct(_SLICE, *self.by)

    def _carries(self, functions: dict[str, WindowFunction]) -> DataFrame:
        sort_key = struct(*self.order)
        partial_aggregates = (
            self.sliced.where(col(_GROUP_HASH).isin(self.cut_groups))
            .groupBy(_SLICE, _GROUP_HASH, *self.by)
            .agg(
                *(
                    f.summarize(f.value, sort_key).alias(name)
                    for name, f in functions.items()
                )
            )
        )
        group_window = Window.partitionBy(_GROUP_HASH, *self.by).orderBy(_SLICE)
        carries = (
            f.over(col(name), group_window).alias(name) for name, f in functions.items()
        )
        return partial_aggregates.select(
            self._part().alias("_part"), struct(*carries).alias("_carry")
        )
