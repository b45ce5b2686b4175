"""Audit an extract before loading it, so that data quality issues can be fixed at the source."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from emberlake import schemas
from emberlake.operators.cleaning import SOURCE_HAS, add_missing_columns
from emberlake.operators.profiling import row_counts
from emberlake.quality import extracts
from emberlake.runtime.concurrency import run_concurrently
from emberlake.runtime.scratch import materialize, scratch_scope
from emberlake.sources.extracts import Extract, Source, open_extract
from emberlake.sources.warehouse import Warehouse


def _select_cells_with_line_no(extract: Extract) -> DataFrame:
    """Select the extract's string columns and ``line_no``, which is a number or a struct that also identifies the file."""
    line_no = (
        struct(*extract.order) if len(extract.order) > 1 else col(extract.order[0])
    )
    cells_df = add_missing_columns(
        extract.rows, dict.fromkeys(schemas.LOAD_FIELDS, "string")
    )
    return (
        cells_df.withColumn("_place", line_no)
        .drop(*extract.order, SOURCE_HAS)
        .withColumnRenamed("_place", "line_no")
    )


@scratch_scope()
def audit_extract(source: Source, warehouse: Warehouse) -> DataFrame:
    """Overwrite the audit tables with the data that loading ``source`` would mask or drop, and return their row counts.

    The staging table and the star schema are not modified.
    """
    spark = warehouse.spark
    extract = open_extract(spark, source, count_lines=True)
    cells_df = _select_cells_with_line_no(extract)
    if source.format != "parquet":
        # Each audit reads different columns, so materialize to parse the text only once.
        cells_df = materialize(cells_df, "cells")
    audits = {
        extracts.MISSING_TABLE: extracts.missing_profile,
        extracts.UNREADABLE_TABLE: partial(
            extracts.unreadable_cells, time_formats=source.time_formats
        ),
        extracts.DROPPED_TABLE: extracts.dropped_rows,
        extracts.ALARM_DATES_TABLE: partial(
            extracts.alarm_date_mismatches, time_formats=source.time_formats
        ),
    }

    def write(table: str) -> None:
        warehouse.replace(table, audits[table](cells_df))

    run_concurrently(
        spark,
        [
            partial(warehouse.replace_all, extract.findings),
            *(partial(write, name) for name in audits),
        ],
    )
    return row_counts(warehouse.read_all([*audits, *extract.findings]))
