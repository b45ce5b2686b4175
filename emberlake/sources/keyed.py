"""Upsert into Parquet tables, rewriting only the range partitions that contain changed keys.

Tables are range-partitioned by an integer position derived from the key, and each partition is named after its
lower bound. A merge splits oversized ranges, so the partition count grows with the table, and new serial numbers
or dates go into new partitions instead of accumulating in existing ones.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from emberlake.functions.columns import casts, literal_array
from emberlake.operators.cleaning import add_missing_columns
from emberlake.runtime.scratch import materialize, scratch_scope
from emberlake.schemas import Schema
from emberlake.sources.warehouse import Warehouse

ROWS_PER_RANGE = 10_000_000

_RANGE = "_range"
_MIN_LONG = -(1 << 63)
_SAMPLES_PER_RANGE = 32
_SPARES_FOLDER = "spare_tables"
_AUDIT_SCHEMA: Schema = {"_merge_id": "string", "_change": "string"}

MergeRule = Callable[[Column, Column], Column]


def serial_key_position(key: str) -> Column:
    """Return the partitioning position of a serial key. Non-numeric keys are hashed to negative positions."""
    return expr(
        f"coalesce(try_cast({key} AS bigint), -1 - shiftrightunsigned(xxhash64({key}), 1))"
    )


class MergeResult(NamedTuple):
    """The ID of a completed merge and the range partitions it rewrote."""

    id: str
    ranges: list[int]


@dataclass(frozen=True)
class KeyedTable:
    """A warehouse table with one row per ``key``, range-partitioned by ``position``.

    ``position`` is an integer expression over the key columns. Rows often updated together should have nearby values.
    """

    warehouse: Warehouse
    name: str
    schema: Schema
    key: Sequence[str]
    position: Column
    rows_per_range: int = ROWS_PER_RANGE

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with an already materialized ``df``, range-partitioning it for later merges."""
        partitioned_df = self._complete(df).withColumn(
            _RANGE, self._range_in([_MIN_LONG, *self._cuts([_MIN_LONG], df)])
        )
        self.warehouse.replace(
            self.name, partitioned_df.hint("rebalance", _RANGE), [_RANGE]
        )

    @scratch_scope()
    def merge(
        self,
        updates: DataFrame,
        update_if: MergeRule = lambda old, new: lit(True),
        updated_row: MergeRule = lambda old, new: new,
        merge_id: str | None = None,
        removals: DataFrame | None = None,
    ) -> MergeResult:
        """Upsert ``updates``, which must contain at most one row per key.

        Both rules receive the existing and incoming rows as structs. Rows already written by ``merge_id`` are
        skipped, so retrying with the same ID is idempotent even if ``updated_row`` accumulates counts.
        ``removals`` contains additional keys whose rows are deleted.
        """
        key = struct(*self.key).alias("key")
        row = expr(f"struct({', '.join(self.schema)})")
        changes_df = self._complete(updates).select(*self.key, row.alias("new"))
        if removals is not None:
            changes_df = changes_df.unionByName(
                self._complete(removals).select(*self.key), allowMissingColumns=True
            )
        changes_df = materialize(changes_df, "changes")
        lower_bounds = self.starts() or self._lay_out()
        affected_ranges = [
            bound
            for (bound,) in changes_df.select(self._range_in(lower_bounds))
            .distinct()
            .collect()
        ]
        target_df = self._stored_in(affected_ranges)
        split_points = self._cuts(
            lower_bounds,
            target_df.select(*self.key).union(changes_df.select(*self.key)),
        )
        result = MergeResult(
            merge_id or uuid4().hex, sorted([*affected_ranges, *split_points])
        )

        old, new = col("old"), col("new")
        source_df = changes_df.select(key, new, new.isNull().alias("removed"))
        joined_df = target_df.select(key, row.alias("old"), *_AUDIT_SCHEMA).join(
            source_df, "key", "full"
        )
        should_update = (
            new.isNotNull()
            & ~col("_merge_id").eqNullSafe(result.id)
            & update_if(old, new)
        )
        merged_df = joined_df.where("removed IS NOT TRUE").select(
            when(old.isNull(), new)
            .when(should_update, updated_row(old, new))
            .otherwise(old)
            .alias("row"),
            when(old.isNull() | should_update, result.id)
            .otherwise(col("_merge_id"))
            .alias("_merge_id"),
            when(old.isNull(), "inserted")
            .when(should_update, "updated")
            .otherwise(col("_change"))
            .alias("_change"),
        )
        output_df = merged_df.select("row.*", *_AUDIT_SCHEMA).withColumn(
            _RANGE, self._range_in(result.ranges)
        )
        maybe_empty_partitions = (
            []
            if removals is None
            else [f"{_RANGE}={bound}" for bound in affected_ranges]
        )
        self.warehouse.replace_partitions(
            self.name,
            output_df.hint("rebalance", _RANGE),
            [_RANGE],
            maybe_empty_partitions,
        )
        return result

    def read(self) -> DataFrame:
        """Read the table without its metadata columns."""
        return self._stored().selectExpr(*self._visible_columns())

    def read_with_changes(self, merge: MergeResult) -> DataFrame:
        """Read the table with each row's change type in the latest ``merge``: inserted, updated or kept."""
        change_type = when(col("_merge_id") == merge.id, col("_change")).otherwise(
            "kept"
        )
        return (
            self._stored()
            .withColumn("change", change_type)
            .selectExpr(*self._visible_columns(), "change")
        )

    def read_written(self, merge: MergeResult) -> DataFrame:
        """Read the rows inserted or updated by the latest ``merge``, scanning only the partitions it rewrote."""
        return (
            self._stored_in(merge.ranges)
            .where(col("_merge_id") == merge.id)
            .selectExpr(*self._visible_columns())
        )

    def read_ranges(self, lower_bounds: Iterable[int]) -> DataFrame:
        """Read the partitions with the given ``lower_bounds``, exposing each row's partition as ``key_range``."""
        return self._stored_in(lower_bounds).selectExpr(
            *self._visible_columns(), f"{_RANGE} AS key_range"
        )

    def starts(self) -> list[int]:
        """Return the sorted partition lower bounds, or an empty list if the table is not range-partitioned yet."""
        partition_values = self.warehouse.partitions(self.name, _RANGE)
        return sorted({_MIN_LONG, *partition_values}) if partition_values else []

    def _stored_in(self, lower_bounds: Iterable[int]) -> DataFrame:
        return self._stored().where(col(_RANGE).isin(*lower_bounds))

    def _visible_columns(self) -> list[str]:
        return [name for name in self.schema if not name.startswith("_")]

    def _known_position(self) -> Column:
        return coalesce(self.position.cast("bigint"), lit(_MIN_LONG))

    def _range_in(self, lower_bounds: Sequence[int]) -> Column:
        """Binary search the sorted ``lower_bounds`` for the largest bound at or below the row's position."""
        bounds = literal_array(lower_bounds, "bigint")
        position = self._known_position()
        steps = literal_array(
            [1 << bit for bit in reversed(range((len(lower_bounds) - 1).bit_length()))],
            "int",
        )

        def advance_index(index: Column, step: Column) -> Column:
            return when(get(bounds, index + step) <= position, index + step).otherwise(
                index
            )

        return get(bounds, aggregate(steps, lit(0), advance_index))

    def _cuts(self, lower_bounds: Sequence[int], df: DataFrame) -> list[int]:
        """Return split points that divide oversized ranges into half-full ones, collecting only a sample of keys."""
        is_sampled = (
            pmod(
                xxhash64(*self.key), lit(ceil(self.rows_per_range / _SAMPLES_PER_RANGE))
            )
            == 0
        )
        sample_df = (
            df.where(is_sampled)
            .select(*self.key)
            .distinct()
            .select(self._known_position())
        )
        split_points = set()
        for _, group in groupby(
            sorted(pos for (pos,) in sample_df.collect()),
            lambda pos: bisect_right(lower_bounds, pos),
        ):
            if len(positions := list(group)) > _SAMPLES_PER_RANGE:
                split_points |= set(positions[:: _SAMPLES_PER_RANGE // 2]) - {
                    positions[0]
                }
        return sorted(split_points)

    def _lay_out(self) -> list[int]:
        """Initialize a new table with one range, or range-partition an unpartitioned table written by a full load.

        Existing rows are copied to a backup table first. If the rewrite fails, the next merge restores them from it.
        """
        backups = Warehouse(self.warehouse.spark, self.warehouse.path(_SPARES_FOLDER))
        if self.warehouse.exists(self.name):
            backups.replace(self.name, self.warehouse.read(self.name, self.schema))
        elif not backups.exists(self.name) or backups.read(self.name).isEmpty():
            return [_MIN_LONG]
        self.replace(backups.read(self.name, self.schema))
        backups.recreate(self.name, self.schema)
        return self.starts()

    def _complete(self, df: DataFrame) -> DataFrame:
        full_schema = {**self.schema, **_AUDIT_SCHEMA}
        return add_missing_columns(df, full_schema).selectExpr(*casts(full_schema))

    def _stored(self) -> DataFrame:
        return self.warehouse.read_or_empty(
            self.name, {**self.schema, **_AUDIT_SCHEMA, _RANGE: "bigint"}
        )
