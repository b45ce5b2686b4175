"""Parsing for CSV exports whose headers differ from file to file.

Spark's CSV reader applies one header to a whole folder and silently repairs malformed lines. This module instead
reads files as splittable text, tokenizes each line once, and joins it to its own file's header.
The query plan does not depend on the number of files. Multiline records are not supported.

An export is either a single file or a ``file_name=<name>`` folder of part files that each start with the header.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from emberlake import schemas
from emberlake.functions.columns import literal_map
from emberlake.operators.cleaning import PRESENCE_CHECKED_FIELDS, SOURCE_HAS
from emberlake.operators.joins import lookup_join
from emberlake.operators.reshape import with_column_evaluated_once
from emberlake.runtime.scratch import materialize
from emberlake.schemas import quoted

FILE_PART_COLUMNS = ("file_name", "part")
LINE_ORDER = (*FILE_PART_COLUMNS, "split_start", "line_no")

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field either contains no quotes or is fully quoted, with embedded quotes escaped by doubling.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Sentinel width for lines with invalid quoting. Exceeds the field count of any header.
_MALFORMED_WIDTH = (1 << 31) - 1


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``text`` with its raw ``fields`` (quotes preserved) and the field count, ``width``.

    Empty lines have width 0. Lines with invalid quoting are kept as a single field with width ``_MALFORMED_WIDTH``.
    """
    text, fields = col("text"), col("fields")
    has_quotes = text.contains('"')
    valid_fields = regexp_extract_all(
        concat(text, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    tokenized_df = with_column_evaluated_once(
        lines_df, "fields", when(has_quotes, valid_fields).otherwise(split(text, ","))
    )
    is_malformed = has_quotes & (array_join(fields, ",") != text)
    width = (
        when(is_malformed, _MALFORMED_WIDTH).when(text == "", 0).otherwise(size(fields))
    )
    fields_or_raw_line = when(is_malformed, array(text)).otherwise(fields)
    return tokenized_df.withColumns(
        {"fields": fields_or_raw_line, "width": width}
    ).drop("text")


def line_text() -> Column:
    """Reconstruct the original text of a line tokenized by ``split_lines``."""
    return array_join("fields", ",")


def unquote_fields() -> Column:
    """Strip enclosing quotes and unescape embedded quotes in the ``fields`` of a well-formed line."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    return transform("fields", unquote)


def _url_decode(encoded: Column) -> Column:
    return coalesce(try_url_decode(replace(encoded, lit("+"), lit("%2B"))), encoded)


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines under ``path`` with their file path and split offset, using ``spark.read`` or ``spark.readStream``."""
    text_df = reader.option("recursiveFileLookup", True).text(path)
    return text_df.selectExpr(
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS split_start",
        "value AS text",
    )


def parse_lines(text_df: DataFrame, folder: str = "") -> DataFrame:
    """Split scanned text into fields and add the ``LINE_ORDER`` columns. File names are relative to ``folder``.

    ``line_no`` increases within a file split and depends on the split boundaries, so the lines are materialized
    with it. This ensures that later passes identify the same header line, and avoids parsing lines again.
    """
    lines_df = materialize(
        split_lines(text_df.withColumn("line_no", monotonically_increasing_id())),
        "lines",
    )
    path = _url_decode(col("part"))
    partition_value = substring_index(substring_index(path, "/file_name=", -1), "/", 1)
    file_name = (
        when(path.contains("/file_name="), _url_decode(partition_value))
        .when(path.contains(f"{folder}/"), substring_index(path, f"{folder}/", -1))
        .otherwise(substring_index(path, "/", -1))
    )
    return lines_df.withColumn("file_name", file_name)


def renumber_lines(lines_df: DataFrame) -> DataFrame:
    """Convert ``line_no`` to a 1-based line number within each file. Loads only need the ordering and skip this."""
    split_keys = ["part", "split_start"]
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        F.min("line_no").alias("first"), count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("part").orderBy("split_start")
    ) - col("lines")
    offsets_df = materialize(
        split_stats_df.select(
            *split_keys, (lines_before + 1 - col("first")).alias("shift")
        ),
        "splits",
    )
    return (
        lookup_join(lines_df, offsets_df, split_keys)
        .withColumn("line_no", col("line_no") + col("shift"))
        .drop("shift")
    )


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line number and column ``names`` (empty if the header is empty or malformed)."""
    first_line = F.min(struct("line_no", "fields")).alias("first")
    headers_df = (
        lines_df.where(col("split_start") == 0)
        .groupBy(*FILE_PART_COLUMNS)
        .agg(first_line)
        .select(*FILE_PART_COLUMNS, "first.*")
    )
    # A byte-order mark breaks quote parsing for the first column name, so strip it and split the header again.
    without_bom_df = split_lines(
        headers_df.withColumn(
            "text", regexp_replace(line_text(), rf"\A{BYTE_ORDER_MARK}", "")
        )
    )
    column_names = when(col("width").isin(0, _MALFORMED_WIDTH), array()).otherwise(
        unquote_fields()
    )
    return without_bom_df.select(
        *FILE_PART_COLUMNS,
        col("line_no").alias("header_line_no"),
        column_names.alias("names"),
    )


def map_headers_to_fields(
    headers_df: DataFrame, header_fields: Mapping[str, str] = schemas.HEADER_FIELDS
) -> DataFrame:
    """Add each file's ``places`` (field -> first matching header index, or -1), ``absent_fields`` and ``accepted``."""
    fields = transform("names", lambda name: literal_map(header_fields)[name])
    target_fields = dict.fromkeys(
        [*schemas.HEADER_FIELDS.values(), *header_fields.values()]
    )
    positions_sql = ", ".join(
        f"int(array_position(fields, {field!r})) - 1 AS {quoted(field)}"
        for field in target_fields
    )
    return headers_df.withColumn("fields", fields).select(
        *headers_df.columns,
        expr(f"struct({positions_sql}) AS places"),
        array_except(lit(list(schemas.LOAD_FIELDS)), "fields").alias("absent_fields"),
        (array_position("fields", schemas.KEY) > 0).alias("accepted"),
    )


def data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the non-empty data lines, inner-joined to their file's header metadata.

    A line is flagged as ``malformed`` if it has invalid quoting or more fields than its header.
    """
    joined_df = lookup_join(
        lines_df.where("width > 0").drop("file_name"), headers_df, ["part"], "inner"
    )
    data_df = joined_df.where("split_start != 0 OR line_no != header_line_no")
    return data_df.withColumn("malformed", col("width") > size("names"))


def map_cells_to_fields(data_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Project data lines to one string column per extract field. Malformed lines and missing cells yield nulls."""
    cells_df = data_df.withColumn("cells", when(~col("malformed"), unquote_fields()))
    field_exprs = (
        f"get(cells, places.{name}) AS {name}"
        for name in map(quoted, data_df.schema["places"].dataType.names)
    )
    presence_sql = ", ".join(
        f"places.{field} >= 0 AS {field}" for field in PRESENCE_CHECKED_FIELDS
    )
    return cells_df.selectExpr(
        *field_exprs, f"struct({presence_sql}) AS {SOURCE_HAS}", *passthrough_columns
    )


def malformed_lines(data_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``line_text`` of each malformed data line."""
    return data_df.where("malformed").select(
        "file_name", line_text().alias("line_text")
    )
