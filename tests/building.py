"""Helpers for building small test DataFrames. Rows specify only the relevant columns; the rest use defaults."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlake import schemas
from emberlake.sources import datasets

NOON = datetime(2021, 6, 1, 12)

_STAGED_DEFAULTS = {
    "incident_datetime": NOON,
    "actions_taken": [],
    **dict.fromkeys(schemas.AMOUNT_FIELDS, 0.0),
    **dict.fromkeys(schemas.COUNT_FIELDS, 0),
}


def _to_arrow_table(schema: schemas.Schema, rows) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
    )


def table(spark: SparkSession, schema: schemas.Schema, rows) -> DataFrame:
    """Create a DataFrame from dictionaries, or from tuples in schema order."""
    records = (row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows)
    return spark.createDataFrame(
        _to_arrow_table(schema, records), schemas.to_ddl(schema)
    )


def make_staged_rows(rows) -> list[dict]:
    """Build staging rows with default values. The key defaults to the 1-based row number."""
    return [
        {**_STAGED_DEFAULTS, schemas.KEY: str(row_number), **row}
        for row_number, row in enumerate(rows, start=1)
    ]


def staging(spark: SparkSession, rows) -> DataFrame:
    return table(spark, schemas.STAGING, make_staged_rows(rows))


def make_extract_rows(rows) -> list[dict]:
    """Build raw extract rows. ``line_no`` defaults to the 1-based row number."""
    return [{"line_no": line_no, **row} for line_no, row in enumerate(rows, start=1)]


def make_extract_df(spark: SparkSession, rows) -> DataFrame:
    return table(spark, datasets.SCHEMAS[datasets.EXTRACT], make_extract_rows(rows))


def make_feed_df(spark: SparkSession, rows) -> DataFrame:
    """Create a feed DataFrame. By default, deliveries share one timestamp and have sequential IDs."""
    numbered = enumerate(rows, start=1)
    return table(
        spark,
        schemas.FEED,
        ({"delivery_id": n, "delivered_at": NOON, **row} for n, row in numbered),
    )


def write_parquet(path: Path, schema: schemas.Schema, rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_dataset(dataset_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for name, schema in datasets.SCHEMAS.items():
        write_parquet(dataset_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(dataset_dir)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted(df: DataFrame) -> list[dict]:
    """Collect rows in a deterministic order, independent of the storage layout."""
    return sorted(records(df), key=repr)


def collect_as_map(df: DataFrame, key: str, *values: str) -> dict:
    """Collect rows as ``{key: value}``, with tuples for multiple value columns. Fail on duplicate keys."""
    rows = records(df)
    result = {
        row[key]: (
            row[values[0]] if len(values) == 1 else tuple(row[name] for name in values)
        )
        for row in rows
    }
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_plan_metrics(df: DataFrame, metric: str) -> list[int]:
    """Execute the query and return the value of ``metric`` from each physical plan node that reports it."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    values = []
    while nodes:
        node = nodes.pop()
        if node.metrics().contains(metric):
            values.append(node.metrics().apply(metric).value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes.extend(
                node.children().apply(index) for index in range(node.children().size())
            )
    return values


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def cluster_settings(spark: SparkSession) -> AbstractContextManager:
    """Disable automatic broadcast joins and partition coalescing, so small inputs are planned like large tables."""
    return settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
