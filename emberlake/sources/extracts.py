"""Read raw extracts in any supported format."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    lit,
    substring_index,
    when,
)

from emberlake import schemas
from emberlake.functions.columns import column
from emberlake.operators.cleaning import rename_columns, require_columns
from emberlake.runtime.concurrency import run_concurrently
from emberlake.runtime.scratch import materialize
from emberlake.sources import csv_lines, csv_table

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv", "multiline-csv")
LINE_ORDER = ("line_no",)

FILE_REPORT_TABLE = "load_files"
MALFORMED_TABLE = "malformed_lines"


class Extract(NamedTuple):
    """Raw string records, the columns that define their file order, and data quality reports to save with the load."""

    rows: DataFrame
    order: Sequence[str]
    findings: Mapping[str, DataFrame]
    count_records: Callable[[], int]


class Source(NamedTuple):
    """Location, format and read options of an extract.

    - ``parquet``: records already split into columns, with their file order in ``line_no``.
    - ``csv``: a file or a directory of exports, each parsed using its own header.
    - ``multiline-csv``: files with a shared header, whose quoted fields may contain line breaks.

    ``headers`` maps CSV headers to extract fields; extend it when the source system renames a column.
    Unless ``allow_all_rejected`` is set, reading fails if no file in the directory has the key column.
    ``time_formats`` are Spark datetime patterns to try after the standard ones. ``detail_headers`` lists extra columns
    to store alongside staging, such as ``schemas.UNSTAGED_HEADERS``; ``Call Type`` then propagates to the fact table.
    """

    path: str
    format: str = "parquet"
    headers: Mapping[str, str] = schemas.HEADER_FIELDS
    allow_all_rejected: bool = False
    time_formats: Sequence[str] = ()
    detail_headers: Sequence[str] = ()

    @property
    def fields(self) -> dict[str, str]:
        """Mapping from each header that is read to its extract field name."""
        return {
            **{header: schemas.field_name(header) for header in self.detail_headers},
            **self.headers,
        }


def open_extract(
    spark: SparkSession, source: Source, count_lines: bool = False
) -> Extract:
    """Open the extract. Fails if it is not there or has no incident numbers; warns of other absent columns.

    With ``count_lines``, the rows of ``csv`` exports carry their true line numbers.
    """
    if source.format == "csv":
        lines_df = csv_lines.parse_lines(csv_lines.scan_text(spark.read, source.path))
        return _open_exports(
            csv_lines.renumber_lines(lines_df) if count_lines else lines_df, source
        )
    findings = {}
    if source.format == "multiline-csv":
        raw_df, order_by = csv_table.scan_csv(spark, source.path, multiline=True), (
            csv_table.FILE_ORDER,
        )
        line_text = col(csv_table.MALFORMED_LINE)
        file_name = substring_index(f"{csv_table.FILE_ORDER}.file_path", "/", -1).alias(
            "file_name"
        )
        findings[MALFORMED_TABLE] = _warn_if_malformed(
            raw_df.select(file_name, line_text.alias("line_text")).dropna()
        )
        selected_columns = (
            column(name)
            for name in raw_df.columns
            if name in (*source.fields, *order_by)
        )
        df = raw_df.where(line_text.isNull()).select(*selected_columns)
    elif source.format == "parquet":
        df = raw_df = spark.read.parquet(source.path)
        order_by = LINE_ORDER
    else:
        raise ValueError(
            f"unknown format {source.format!r}; choose from {', '.join(FORMATS)}"
        )
    df = require_columns(rename_columns(df, source.fields), [schemas.KEY, *order_by])
    missing_fields = [field for field in schemas.LOAD_FIELDS if field not in df.columns]
    if missing_fields:
        log.warning(
            "the extract lacks %s; they load as missing", ", ".join(missing_fields)
        )
    return Extract(df, order_by, findings, raw_df.count)


def _open_exports(lines_df: DataFrame, source: Source) -> Extract:
    headers_df = materialize(
        csv_lines.map_headers_to_fields(
            csv_lines.read_headers(lines_df), source.fields
        ),
        "headers",
    )
    report = headers_df.selectExpr(
        "file_name", "IF(accepted, 'loaded', 'rejected') AS status", "absent_fields"
    ).distinct()
    data_df = csv_lines.data_lines(lines_df, headers_df.where("accepted"))
    checks = [
        partial(_log_file_issues, report, source),
        partial(_warn_if_malformed, csv_lines.malformed_lines(data_df)),
    ]
    _, malformed = run_concurrently(lines_df.sparkSession, checks)
    df = csv_lines.map_cells_to_fields(
        data_df.where("NOT malformed"), *csv_lines.LINE_ORDER
    )
    return Extract(
        df,
        csv_lines.LINE_ORDER,
        {FILE_REPORT_TABLE: report, MALFORMED_TABLE: malformed},
        data_df.count,
    )


def _warn_if_malformed(malformed: DataFrame) -> DataFrame:
    """Warn if there are malformed lines and return them unchanged. The count does not read the line text."""
    if malformed_count := malformed.count():
        log.warning(
            "%d line(s) go to %s; cells with line breaks need multiline-csv",
            malformed_count,
            MALFORMED_TABLE,
        )
    return malformed


def _log_file_issues(report: DataFrame, source: Source) -> None:
    """Log how many files were rejected or have missing fields. The report table lists the individual files."""
    is_loaded = col("status") == "loaded"
    findings = when(is_loaded, array_append("absent_fields", "loaded")).otherwise(
        array(lit("rejected"))
    )
    file_counts = dict(
        report.select(explode(findings).alias("finding"))
        .groupBy("finding")
        .count()
        .collect()
    )
    accepted_count = file_counts.pop("loaded", 0)
    rejected_count = file_counts.pop("rejected", 0)
    if rejected_count:
        log.warning(
            "rejected %d file(s) without an incident number column; see %s",
            rejected_count,
            FILE_REPORT_TABLE,
        )
    if not accepted_count and not source.allow_all_rejected:
        raise ValueError(f"no file in {source.path} has a column {schemas.KEY}")
    if file_counts:
        missing_summary = ", ".join(
            f"{field} ({count})" for field, count in sorted(file_counts.items())
        )
        log.warning(
            "fields that loaded files lack, with the number of files: %s",
            missing_summary,
        )
