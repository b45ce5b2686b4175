"""Write-audit-publish: write tables once to a temporary directory, validate them, then move them into the warehouse."""

from collections.abc import Mapping
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame

from emberlake.runtime import files
from emberlake.runtime.concurrency import run_concurrently
from emberlake.sources.warehouse import Warehouse

_CONDITION_COLUMN = "meets_condition"


class PendingTables:
    """Context manager that holds ``tables`` in a temporary directory and discards unpublished data on exit."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.tables: dict[str, DataFrame] = {}
        self._folder = f"{warehouse.folder}/draft-{uuid4().hex}"
        self._emptied: set[str] = set()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        file_system, path = files.resolve_path(self.warehouse.spark, self._folder)
        file_system.delete(path, True)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write the pending version of a table and return a DataFrame backed by the written files."""
        path = f"{self._folder}/{table}"
        df.write.mode("overwrite").parquet(path)
        self.tables[table] = self.warehouse.spark.read.schema(df.schema).parquet(path)
        return self.tables[table]

    def write_parted(
        self, table: str, df: DataFrame, condition: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Write a pending table partitioned by ``condition`` and return the matching and non-matching rows."""
        path = f"{self._folder}/{table}"
        flagged_df = df.withColumn(_CONDITION_COLUMN, condition)
        flagged_df.write.mode("overwrite").partitionBy(_CONDITION_COLUMN).parquet(path)
        stored_df = self.warehouse.spark.read.schema(flagged_df.schema).parquet(path)
        self.tables[table] = stored_df.drop(_CONDITION_COLUMN)
        if not stored_df.inputFiles():
            self.write(table, df.limit(0))
        return stored_df.where(_CONDITION_COLUMN).drop(
            _CONDITION_COLUMN
        ), stored_df.where(f"NOT {_CONDITION_COLUMN}").drop(_CONDITION_COLUMN)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write multiple independent tables concurrently."""
        run_concurrently(
            self.warehouse.spark,
            (partial(self.write, table, df) for table, df in tables.items()),
        )

    def publish(self, referencing_table: str) -> None:
        """Replace the warehouse tables by moving the pending files. Call again to resume after a failure.

        ``referencing_table`` has foreign keys to the other tables. It is truncated first and published last, so
        its old rows are never joined to new versions of the tables it references.
        """
        self._empty(referencing_table)
        moves = (
            partial(self._move_in, table)
            for table in self.tables
            if table != referencing_table
        )
        run_concurrently(self.warehouse.spark, moves)
        self._move_in(referencing_table)

    def _empty(self, table: str) -> None:
        if table not in self._emptied and (
            self.warehouse.namespace or self.warehouse.exists(table)
        ):
            self.warehouse.recreate(table, dict(self.tables[table].dtypes))
        self._emptied.add(table)

    def _move_in(self, table: str) -> None:
        self._empty(table)
        self.warehouse.take_in(table, f"{self._folder}/{table}")
