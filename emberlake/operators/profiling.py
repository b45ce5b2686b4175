"""Row counts and column profiles for any table. Columns are discovered from its schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from emberlake.functions.measures import formatted, percent
from emberlake.operators.reshape import union_all
from emberlake.operators.sketching import partial_sketches
from emberlake.schemas import quoted

# 2**14 HyperLogLog registers give a standard error under 1% and take 16 KB per sketch.
SKETCH_BITS = 14


def list_columns(rows: DataFrame) -> DataFrame:
    """List the columns in order, with their data types and the table's row count."""
    names, types = (lit(list(values)) for values in zip(*rows.dtypes))
    columns_df = rows.agg(count("*").alias("row_count")).select(
        posexplode(names), "row_count"
    )
    return columns_df.select(
        (F.col("pos") + 1).alias("position"),
        F.col("col").alias("column_name"),
        types[F.col("pos")].alias("data_type"),
        "row_count",
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty ones, in a single aggregation."""
    spark = next(iter(tables.values())).sparkSession
    zeros = spark.range(1, numPartitions=1).select(explode(lit(list(tables))), lit(0))
    ones = (df.select(lit(name), lit(1)) for name, df in tables.items())
    counts = union_all(df.toDF("table_name", "rows") for df in (zeros, *ones))
    return counts.groupBy("table_name").agg(F.sum("rows").alias("row_count"))


def reconcile_counts(staging_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return one row with both row counts, their difference and their ratio (null if ``fact_df`` is empty)."""
    tagged_df = staging_df.select(lit(True).alias("staged")).union(
        fact_df.select(lit(False))
    )
    counts = tagged_df.selectExpr(
        "count_if(staged) AS staging", "count_if(NOT staged) AS fact"
    )
    return counts.selectExpr(
        "*", "staging - fact AS difference", "try_divide(staging, fact) AS ratio"
    )


def date_range(rows: DataFrame, name: str) -> DataFrame:
    """Return one row with the earliest and latest dates of a timestamp column."""
    return rows.agg(
        F.min(name).cast("date").alias("date_min"),
        F.max(name).cast("date").alias("date_max"),
    )


def duplicate_key_count(rows: DataFrame, *keys: str) -> DataFrame:
    """Return one row with the number of duplicated keys (not duplicate rows). Null counts as a key."""
    return (
        rows.groupBy(*keys)
        .count()
        .agg(count_if(F.col("count") > 1).alias("duplicate_keys"))
    )


def _aggregate_per_column(rows: DataFrame, /, **aggregates: str) -> DataFrame:
    """Compute SQL aggregates in a single scan, returning one row per column. ``{0}`` is the column placeholder."""
    fields = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in aggregates.items()
    )
    structs = ", ".join(
        f"struct({fields.format(quoted(name))})" for name in rows.columns
    )
    exploded_df = rows.selectExpr(f"array({structs}) AS columns").selectExpr(
        "posexplode(columns)"
    )
    return _with_column_names(exploded_df.select("pos", "col.*"), rows.columns)


def _with_column_names(stats_df: DataFrame, names: list[str]) -> DataFrame:
    position = F.col("pos") + 1
    name = lit(names)[F.col("pos")]
    return stats_df.select(
        position.alias("position"), name.alias("column_name"), "*"
    ).drop("pos")


def _null_pct() -> Column:
    return formatted(
        zeroifnull(percent(F.col("null_count"), F.col("rows"))), 2, suffix="%"
    ).alias("null_pct")


def null_profile(rows: DataFrame) -> DataFrame:
    """Return each column's null count and formatted null percentage, without shuffling the rows."""
    counts = _aggregate_per_column(
        rows, rows="count(*)", null_count="count(*) - count({0})"
    )
    return counts.select("position", "column_name", "null_count", _null_pct())


def value_counts(rows: DataFrame) -> DataFrame:
    """Return value frequencies per column: zero-based ``pos``, one ``value_<n>`` per data type, and ``count``.

    A ``count_distinct`` per column would copy every full-width row once per column. Instead, each value is
    unpivoted into a narrow row, in the value column for its type. Every column also gets a null placeholder
    with count 0, so it appears even if the table is empty.
    """
    types = list(dict.fromkeys(data_type for _, data_type in rows.dtypes))
    value_cols = [f"value_{index}" for index in range(len(types))]

    def build_struct_sql(
        position: int, name: str | None, column_type: str | None
    ) -> str:
        values = (
            quoted(name) if dtype == column_type else f"CAST(NULL AS {dtype})"
            for dtype in types
        )
        return f"struct({position} AS pos, {', '.join(f'{v} AS {col}' for v, col in zip(values, value_cols))})"

    value_structs = ", ".join(
        build_struct_sql(position, *field) for position, field in enumerate(rows.dtypes)
    )
    null_structs = ", ".join(
        build_struct_sql(position, None, None) for position in range(len(rows.columns))
    )
    placeholders = rows.sparkSession.range(1, numPartitions=1).selectExpr(
        f"inline(array({null_structs}))", "0 AS count"
    )
    unpivoted_df = rows.selectExpr(
        f"inline(array({value_structs}))", "1 AS count"
    ).union(placeholders)
    return unpivoted_df.groupBy("pos", *value_cols).agg(F.sum("count").alias("count"))


def summarize_values(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per column, applying ``aggregates`` to its ``value_counts`` and an added ``is_null`` flag."""
    counts = value_counts(rows)
    is_null = " AND ".join(
        f"{col} IS NULL" for col in counts.columns if col.startswith("value_")
    )
    return _with_column_names(
        counts.withColumn("is_null", expr(is_null)).groupBy("pos").agg(*aggregates),
        rows.columns,
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's null count, null percentage and exact count of distinct non-null values."""
    counts = summarize_values(
        rows,
        F.sum("count").alias("rows"),
        F.sum(when(F.col("is_null"), F.col("count"))).alias("null_count"),
        count_if(~F.col("is_null")).alias("distinct_count"),
    )
    return counts.select(
        "position", "column_name", "null_count", _null_pct(), "distinct_count"
    )


def approx_column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's exact null count and approximate distinct count. Only fixed-size sketches are shuffled."""

    def build_summary(name: str) -> Column:
        sketch = (
            f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {SKETCH_BITS})"
        )
        return expr(
            f"struct(count(*) - count({name}) AS nulls, {sketch} AS sketch) AS {name}"
        )

    return _aggregate_per_column(
        partial_sketches(
            rows, [], *(build_summary(quoted(name)) for name in rows.columns)
        ),
        null_count="zeroifnull(sum({0}.nulls))",
        distinct_estimate="hll_sketch_estimate(hll_union_agg({0}.sketch))",
    ).drop("position")
