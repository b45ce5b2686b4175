"""Warehouse storage: named Parquet tables under a common root location."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from emberlake.runtime import files
from emberlake.runtime.concurrency import run_concurrently
from emberlake.schemas import Schema, to_ddl, quoted
from emberlake.sources.datasets import empty_table, drop_metadata_columns


@dataclass(frozen=True)
class Warehouse:
    """Tables stored as ``<location>[/<namespace>]/<table>``.

    With a namespace, every table is also registered in the catalog database of that name, so that it can
    be queried in SQL. Underscore-prefixed columns hold internal metadata and are hidden by ``read``.
    """

    spark: SparkSession
    location: str
    namespace: str | None = None

    def __post_init__(self) -> None:
        if not self.location:
            raise ValueError("the warehouse location is empty")
        if self.namespace is not None and not self.namespace.isidentifier():
            raise ValueError(f"{self.namespace!r} is not a valid namespace")

    @cached_property
    def folder(self) -> str:
        """Root directory of the tables, fully qualified because the catalog resolves relative paths differently."""
        return files.qualify_path(self.spark, f"{self.location}/{self.namespace or ''}")

    def path(self, table: str) -> str:
        """Return the table's directory path."""
        if not table.isidentifier():
            raise ValueError(f"{table!r} is not a valid table name")
        return f"{self.folder}/{table}"

    def exists(self, table: str) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return any(
            files.first_child(self.spark, self.path(table), pattern)
            for pattern in ("*.parquet", "*=*")
        )

    def partitions(self, table: str, column: str) -> list[int]:
        """Return the sorted values of an integer partition column, or an empty list if it is not a partition column."""
        entries = files.children(self.spark, self.path(table))
        return sorted(
            int(entry.partition("=")[2])
            for entry in entries
            if entry.startswith(f"{column}=")
        )

    def read(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read the table's current data. With ``schema``, select its columns and fill missing ones with nulls."""
        if schema is not None:
            return (
                self.spark.read.schema(to_ddl(schema))
                .parquet(self.path(table))
                .selectExpr(*map(quoted, schema))
            )
        return drop_metadata_columns(self.spark.read.parquet(self.path(table)))

    def read_or_empty(self, table: str, schema: Schema) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return (
            self.read(table, schema)
            if self.exists(table)
            else empty_table(self.spark, schema)
        )

    def read_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read multiple tables concurrently and return them keyed by name."""
        names = list(tables)
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, (partial(self.read, table) for table in names)
                ),
            )
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table's data and schema. ``df`` must not read from the target table."""
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .option("path", self.path(table))
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "static"
            )
        if self.namespace:
            self._create_namespace()
            writer.saveAsTable(self._catalog_name(table))
        else:
            writer.save()
        if partition_by and not self.exists(table):
            # An empty partitioned write produces no data files, so add a placeholder to preserve the schema.
            placeholder = "/".join(f"{name}=0" for name in partition_by)
            df.drop(*partition_by).limit(0).write.parquet(
                f"{self.path(table)}/{placeholder}"
            )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple independent tables concurrently."""
        run_concurrently(
            self.spark,
            (partial(self.replace, table, df) for table, df in tables.items()),
        )

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        maybe_empty_partitions: Iterable[str] = (),
    ) -> None:
        """Dynamically overwrite only the partitions present in ``df``, which may read from the target table.

        Spark commits the partitions only after the whole write succeeds, so a failed write changes nothing. Partition
        directories listed in ``maybe_empty_partitions`` are then truncated if ``df`` had no rows for them.
        """
        if not self.exists(table):
            self.replace(table, df, partition_by)
            return
        partition_paths = (
            f"{self.path(table)}/{partition}" for partition in maybe_empty_partitions
        )
        files_before = {
            path: files.children(self.spark, path) for path in partition_paths
        }
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self.path(table))
        for path, file_names in files_before.items():
            if file_names and file_names == files.children(self.spark, path):
                empty_table(self.spark, dict(df.drop(*partition_by).dtypes)).write.mode(
                    "overwrite"
                ).parquet(path)
        if self._is_registered(table):
            self.spark.catalog.recoverPartitions(self._catalog_name(table))

    def take_in(self, table: str, source_dir: str) -> None:
        """Move Parquet files from ``source_dir`` and its direct subdirectories into a table on the same file system."""
        paths = [
            path
            for pattern in ("*", "*/*")
            for path in files.glob_paths(self.spark, f"{source_dir}/{pattern}.parquet")
        ]
        moves = (
            partial(
                files.move,
                self.spark,
                path,
                f"{self.path(table)}/{uuid4().hex}.parquet",
            )
            for path in paths
        )
        run_concurrently(self.spark, moves)
        if self._is_registered(table):
            self.spark.catalog.refreshTable(self._catalog_name(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if it does not exist."""
        if not self.exists(table):
            self.replace(table, df)
            return
        df.write.mode("append").parquet(self.path(table))
        if self._is_registered(table):
            self.spark.catalog.refreshTable(self._catalog_name(table))

    def recreate(self, table: str, schema: Schema) -> None:
        """Drop the table if it exists and create an empty one with ``schema``."""
        if self._is_registered(table):
            self.spark.sql(f"DROP TABLE {self._catalog_name(table)}")
        self.replace(table, empty_table(self.spark, schema))

    def _create_namespace(self) -> None:
        statement = (
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.namespace)} LOCATION :folder"
        )
        self.spark.sql(statement, {"folder": self.folder})

    def _catalog_name(self, table: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(table)}"

    def _is_registered(self, table: str) -> bool:
        return bool(self.namespace) and self.spark.catalog.tableExists(
            self._catalog_name(table)
        )
