"""Pre-load checks for CSV exports: header drift and column type inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrays_zip,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    nullifzero,
    posexplode,
    when,
)

from emberlake.functions import cells
from emberlake.operators.inference import TYPES, type_rank
from emberlake.runtime.scratch import materialize
from emberlake.schemas import LOAD_HEADERS
from emberlake.sources import csv_lines


def header_drift(
    lines_df: DataFrame, expected_headers: Sequence[str] = LOAD_HEADERS
) -> DataFrame:
    """List each file's ``absent`` and ``extra`` headers, with the first position of each extra header."""
    actual = col("names")
    expected = lit(list(expected_headers))
    header_diff = concat(array_except(expected, actual), array_except(actual, expected))
    position = nullifzero(array_position(actual, col("header"))).cast("int")
    status = when(position.isNull(), "absent").otherwise("extra")
    return (
        csv_lines.read_headers(lines_df)
        .withColumn("header", explode(header_diff))
        .select(
            "file_name", "header", status.alias("status"), position.alias("position")
        )
        .distinct()
    )


def inferred_types(lines_df: DataFrame) -> DataFrame:
    """Infer column types per file, and count the values that would lose leading zeros when cast."""
    return column_types(
        csv_lines.data_lines(
            lines_df, materialize(csv_lines.read_headers(lines_df), "headers")
        )
    )


def column_types(data_lines_df: DataFrame) -> DataFrame:
    """Compute ``inferred_types`` for data lines that are already joined to their headers."""
    parsed_df = data_lines_df.where("NOT malformed").withColumn(
        "cells", csv_lines.unquote_fields()
    )
    # Zipping with the header names pads short rows with nulls.
    exploded_df = parsed_df.select(
        "file_name", posexplode(arrays_zip("names", "cells"))
    ).selectExpr(
        "file_name", "pos + 1 AS position", "col.names AS header", "col.cells AS cell"
    )
    column_stats_df = exploded_df.groupBy("file_name", "position", "header").agg(
        lit(list(TYPES))[F.max(type_rank("cell"))].alias("inferred_type"),
        count_if(cells.value("cell").isNull()).alias("missing_cells"),
        count_if(col("cell").startswith("0") & col("cell").rlike(r"\A0\d")).alias(
            "zero_led_cells"
        ),
    )
    return column_stats_df.withColumn(
        "zero_led_cells", expr("IF(inferred_type = 'string', 0, zero_led_cells)")
    )
