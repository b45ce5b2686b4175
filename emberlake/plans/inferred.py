"""Load CSV files with unknown schemas, inferring each column's type from all of its values.

All files go into one table, so the number of Spark jobs does not depend on the file count. That table has a column
for each observed header position and type, such as ``bigint_3``. A second table records each file's schema.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from emberlake.operators.inference import PARSERS
from emberlake.operators.joins import lookup_join
from emberlake.operators.ordered import OrderedGroups, sum_before
from emberlake.quality.exports import column_types
from emberlake.runtime import files
from emberlake.runtime.scratch import materialize, scratch_scope
from emberlake.sources import csv_lines
from emberlake.sources.draft import PendingTables
from emberlake.sources.warehouse import Warehouse

RECORDS_TABLE = "inferred_records"
COLUMNS_TABLE = "inferred_columns"
MALFORMED_TABLE = "inferred_malformed_lines"

_RECORD_KEY = ("file_name", "record_no")


@scratch_scope()
def load_inferred(path: str, warehouse: Warehouse) -> None:
    """Overwrite the inferred tables from the CSV files under ``path``, and quarantine malformed lines."""
    file_system, root = files.resolve_path(warehouse.spark, path)
    folder = file_system.makeQualified(root).toUri().getPath()
    lines_df = csv_lines.parse_lines(
        csv_lines.scan_text(warehouse.spark.read, path), folder
    )
    data_df = csv_lines.data_lines(
        lines_df, materialize(csv_lines.read_headers(lines_df), "headers")
    )
    with PendingTables(warehouse) as draft:
        draft.write_all(
            {
                COLUMNS_TABLE: column_types(data_df),
                MALFORMED_TABLE: csv_lines.malformed_lines(data_df),
            }
        )
        draft.write(
            RECORDS_TABLE,
            _typed_records(data_df.where("NOT malformed"), draft.tables[COLUMNS_TABLE]),
        )
        draft.publish(RECORDS_TABLE)


def read_file(warehouse: Warehouse, file_name: str) -> DataFrame:
    """Return one loaded file's records, with ``record_no`` and typed columns named after their headers."""
    file_filter = col("file_name") == file_name
    columns = (
        warehouse.read(COLUMNS_TABLE)
        .where(file_filter)
        .select("position", "inferred_type", "header")
        .collect()
    )
    aliased_cols = (
        col(f"{dtype}_{position}").alias(header)
        for position, dtype, header in sorted(columns)
    )
    return (
        warehouse.read(RECORDS_TABLE)
        .where(file_filter)
        .select("record_no", *aliased_cols)
    )


def read_stored_cells(warehouse: Warehouse) -> DataFrame:
    """Unpivot all loaded files to one row per non-null cell, with ``position``, ``header`` and a value column per type."""
    records_df = warehouse.read(RECORDS_TABLE)
    column_specs = [
        name.split("_") for name in records_df.columns if name not in _RECORD_KEY
    ]

    def build_cell_struct(cell_type: str | None, position: str) -> str:
        exprs = (
            f"{dtype}({f'{dtype}_{position}' if dtype == cell_type else 'NULL'}) AS {dtype}_value"
            for dtype in PARSERS
        )
        return f"struct({position} AS position, {', '.join(exprs)})"

    structs_sql = ", ".join(
        build_cell_struct(*spec) for spec in column_specs or [(None, "0")]
    )
    value_cols = [f"{dtype}_value" for dtype in PARSERS]
    cells_df = records_df.selectExpr(
        *_RECORD_KEY, f"inline(array({structs_sql}))"
    ).dropna("all", subset=value_cols)
    headers_df = warehouse.read(COLUMNS_TABLE).select("file_name", "position", "header")
    return lookup_join(cells_df, headers_df, ["file_name", "position"]).select(
        *_RECORD_KEY, "position", "header", *value_cols
    )


def _typed_records(data_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return typed records, numbered within each file. Collects at most three rows per header position."""
    column_specs = sorted(
        columns_df.select("position", "inferred_type").distinct().collect()
    )
    ordered_types = sort_array(collect_list(struct("position", "inferred_type")))[
        "inferred_type"
    ]
    types_df = columns_df.groupBy("file_name").agg(ordered_types.alias("types"))
    _, *line_order = csv_lines.LINE_ORDER
    by_file = OrderedGroups.of(
        data_df.select(*csv_lines.LINE_ORDER, "fields"), ["file_name"], line_order
    )
    numbered_df = by_file.with_columns(before=sum_before(lit(1))).rows.withColumn(
        "cells", csv_lines.unquote_fields()
    )
    text_exprs = (
        f"IF(get(types, {position - 1}) = '{dtype}', get(cells, {position - 1}), NULL) AS {dtype}_{position}"
        for position, dtype in column_specs
    )
    df = lookup_join(numbered_df, types_df, ["file_name"]).selectExpr(
        "file_name", "before + 1 AS record_no", *text_exprs
    )
    return df.withColumns(
        {
            f"{dtype}_{position}": PARSERS[dtype](f"{dtype}_{position}")
            for position, dtype in column_specs
        }
    )
