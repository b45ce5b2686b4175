"""CSV exports archived as a table of lines: ``file_name``, ``line_no`` and ``line_text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    inline,
    spark_partition_id,
    struct,
    when,
)

from emberlake.operators.joins import lookup_join
from emberlake.operators.ranking import index_in_partition
from emberlake.runtime.scratch import materialize, scratch_scope
from emberlake.sources.csv_lines import split_lines


def archive_to_lines(archive: DataFrame) -> DataFrame:
    """Convert the archive to the schema that ``csv_lines`` expects, without writing intermediate files."""
    text_df = archive.selectExpr(
        "file_name",
        "file_name AS part",
        "0L AS split_start",
        "line_no",
        "line_text AS text",
    )
    return split_lines(text_df)


@scratch_scope()
def restore_exports(archive: DataFrame, folder: str, *group_by: str) -> None:
    """Restore archived exports as CSV files under a new ``folder``, partitioned by ``group_by``.

    Lines are range-partitioned evenly, so a large export is written by multiple tasks as ordered part files
    that each repeat the header.
    """
    file_keys = [*group_by, "file_name"]
    line = struct("line_no", "line_text")
    headers_df = materialize(
        archive.groupBy(*file_keys).agg(F.min(line).alias("header")), "headers"
    )
    partitioned_df = lookup_join(
        archive, headers_df, file_keys, "inner"
    ).repartitionByRange(*file_keys, "line_no")
    indexed_df = partitioned_df.sortWithinPartitions(*file_keys, "line_no").withColumns(
        {
            "part": format_string("%09d", spark_partition_id()),
            "index": index_in_partition(),
        }
    )
    needs_header = (col("index") == 0) & (col("line_no") > col("header.line_no"))
    output_lines = when(needs_header, array("header", line)).otherwise(array(line))
    lines_df = indexed_df.select(
        *file_keys, "part", inline(output_lines)
    ).sortWithinPartitions(*file_keys, "part", "line_no")
    lines_df.drop("line_no").write.partitionBy(*file_keys, "part").text(folder)
