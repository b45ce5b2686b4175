"""Read and write CSV files with a shared header using Spark's built-in CSV data source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when

from emberlake.functions import cells
from emberlake.functions.columns import column
from emberlake.operators.inference import with_inferred_types
from emberlake.runtime.scratch import materialize
from emberlake.schemas import Schema
from emberlake.sources.csv_lines import line_text, split_lines

FILE_ORDER = "file_order"
MALFORMED_LINE = "malformed_line"

# Escape embedded quotes by doubling them (RFC 4180) and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Materialize CSV records as string columns, plus a ``FILE_ORDER`` sort key and ``MALFORMED_LINE``.

    ``MALFORMED_LINE`` holds the raw text of records with more fields than the header, whose parsed values are
    unreliable. Short records are padded with nulls. Mismatched headers across files raise an error. ``multiline``
    allows line breaks in quoted fields, at the cost of reading each file in a single task.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, multiLine=multiline
    )
    schema = reader.csv(path).schema
    record = struct(*map(column, schema.names)).alias("record")
    raw_df = reader.csv(
        path,
        schema.add(MALFORMED_LINE, "string"),
        columnNameOfCorruptRecord=MALFORMED_LINE,
    )
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    # Spark also flags short records as corrupt, so check the field count of each flagged record.
    split_df = split_lines(
        raw_df.select(
            record, sort_key.alias(FILE_ORDER), col(MALFORMED_LINE).alias("text")
        )
    )
    malformed_text = when(col("width") >= len(raw_df.columns), line_text())
    return materialize(
        split_df.select("record.*", FILE_ORDER, malformed_text.alias(MALFORMED_LINE)),
        "records",
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: Schema | None = None,
    multiline: bool = False,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV files with ``scan_csv``, raising ``ValueError`` if a record has more fields than the header.

    Columns default to strings to preserve leading zeros in codes. Those listed in ``types`` are cast, and invalid
    values become null. With ``infer_types``, each remaining column gets the narrowest type that fits all its values.
    """
    scanned_df = scan_csv(spark, path, multiline)
    if (
        bad_row := scanned_df.dropna(subset=MALFORMED_LINE)
        .select(f"{FILE_ORDER}.file_path", MALFORMED_LINE)
        .first()
    ):
        raise ValueError(
            f"{bad_row[0]} has a line with more fields than its header: {bad_row[1]:.200}"
        )
    df = scanned_df.drop(FILE_ORDER, MALFORMED_LINE)
    declared_types = types or {}
    if infer_types:
        df = with_inferred_types(df, declared_types)
    return df.withColumns(
        {
            name: cells.value(name).try_cast(data_type)
            for name, data_type in declared_types.items()
        }
    )


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write CSV part files, each with a header, in the dialect that ``read_csv`` expects."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)
