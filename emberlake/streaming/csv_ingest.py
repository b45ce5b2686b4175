"""Ingest CSV exports from a landing directory, processing each file once and recording its line counts in a ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from emberlake.operators.cleaning import clean
from emberlake.runtime.concurrency import run_concurrently
from emberlake.runtime.scratch import materialize, scratch_scope
from emberlake.schemas import KEY, STAGING
from emberlake.sources import csv_lines
from emberlake.sources.warehouse import Warehouse
from emberlake.streaming.runner import (
    append_batch,
    foreach_batch_writer,
    landing_reader,
)

LANDED_TABLE = "landed_incidents"
MALFORMED_TABLE = "landed_malformed_lines"
LEDGER_TABLE = "ingest_ledger"

_FILE_SCHEMA = {"file_name": "string", "status": "string"}
_TOTALS_SCHEMA = {
    **dict.fromkeys(
        ("data_lines", "malformed_lines", "keyless_lines", "loaded_rows"), "bigint"
    ),
    "total_loss": "double",
}


def read_exports(spark: SparkSession, landing: str) -> DataFrame:
    """Stream lines from CSV files in a landing directory. Files must appear atomically, e.g. via a rename."""
    return csv_lines.scan_text(landing_reader(spark), landing)


def ingest_exports(text: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append cleaned rows to the landing table, keeping duplicate incident numbers, and quarantine malformed lines."""

    @scratch_scope()
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = csv_lines.parse_lines(batch_df)
        headers_df = materialize(
            csv_lines.map_headers_to_fields(csv_lines.read_headers(lines_df)), "headers"
        )
        malformed_text = when(col("accepted") & col("malformed"), csv_lines.line_text())
        data_df = csv_lines.data_lines(lines_df, headers_df).withColumn(
            "line_text", malformed_text
        )
        raw_df = csv_lines.map_cells_to_fields(
            data_df, "file_name", "accepted", "line_text"
        )
        cleaned_df = materialize(
            clean(raw_df, "file_name", "accepted", "line_text"), "landed"
        )

        # Malformed lines and lines from rejected files always have a null incident number.
        is_accepted = col("accepted")
        is_loaded = col(KEY).isNotNull()
        is_malformed = col("line_text").isNotNull()
        ledger_df = cleaned_df.groupBy(
            "file_name", when(is_accepted, "loaded").otherwise("rejected")
        ).agg(
            count("*"),
            count_if(is_malformed),
            count_if(is_accepted & ~is_malformed & ~is_loaded),
            count_if(is_loaded),
            F.sum(when(is_loaded, col("property_loss")).otherwise(0.0)),
        )
        outputs = {
            LANDED_TABLE: cleaned_df.where(is_loaded).selectExpr(*STAGING, "file_name"),
            MALFORMED_TABLE: cleaned_df.where(is_malformed).select(
                "file_name", "line_text"
            ),
            LEDGER_TABLE: ledger_df.toDF(*_FILE_SCHEMA, *_TOTALS_SCHEMA),
        }
        writes = (
            partial(append_batch, warehouse, table, df, batch_id)
            for table, df in outputs.items()
        )
        run_concurrently(warehouse.spark, writes)

    return foreach_batch_writer(text, warehouse, "csv_ingest", ingest_batch)


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the load status, line counts and total loss for each export that has data lines."""
    ledger_df = warehouse.read_or_empty(
        LEDGER_TABLE, {**_FILE_SCHEMA, **_TOTALS_SCHEMA}
    )
    return ledger_df.groupBy(*_FILE_SCHEMA).agg(
        *(F.sum(name).alias(name) for name in _TOTALS_SCHEMA)
    )
