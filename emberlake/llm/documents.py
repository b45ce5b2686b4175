"""Column expressions and row selection helpers shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from emberlake.functions.columns import column
from emberlake.operators.ranking import keep_first

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing null with an empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def utf8_or_empty(name: str) -> Column:
    """Return the named column's text as UTF-8 bytes, replacing null with empty bytes."""
    return text_or_empty(name).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies a document despite null or duplicate ids. Sorts by id, nulls last."""
    doc_id = column(id_column)
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text"),
    )


def select_rows_by_key(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` value in the single column of ``keys``.

    The join and the deduplication share one shuffle.
    """
    fields = [column(name).alias(f"_{i}") for i, name in enumerate(docs.columns)]
    # Stored keys have nullable fields. An implicit cast in the join would hide its partitioning from the next step.
    join_key = row_key(id_column, text_column).cast(keys.schema[0].dataType)
    keyed = docs.select(join_key.alias("row_key"), *fields)
    matched = keyed.join(keys.toDF("row_key"), "row_key", "left_semi")
    tiebreakers = [
        col(f"_{i}").cast("string")
        for i, name in enumerate(docs.columns)
        if name != text_column
    ]
    return (
        keep_first(matched, ["row_key"], tiebreakers)
        .drop("row_key")
        .toDF(*docs.columns)
    )


def get_valid_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Return the ``id`` and 0/1 ``label`` of each labelled document, dropping null, invalid and conflicting labels."""
    parsed_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("int").alias("label"),
    )
    valid_labels = parsed_labels.where("id IS NOT NULL AND label IN (0, 1)")
    label_ranges = valid_labels.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.where("label = highest").drop("highest")
