"""Load a raw extract into the typed staging table, with one row per incident."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from emberlake.functions.columns import column
from emberlake.operators.cleaning import (
    clean,
    drop_null_keys,
    read_identifiers,
    with_texts,
)
from emberlake.operators.joins import split_by_bloom_filter
from emberlake.operators.ranking import keep_first, head_rows_at_scale
from emberlake.runtime.concurrency import run_concurrently
from emberlake.runtime.scratch import materialize, scratch_scope
from emberlake.schemas import DETAILS_TABLE, KEY, STAGING_TABLE
from emberlake.sources.extracts import LINE_ORDER, Extract, Source, open_extract
from emberlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRIAL_ROWS = 10_000


def deduplicate_extract(
    raw_df: DataFrame,
    order_by: Sequence[str] = LINE_ORDER,
    limit: int | None = None,
    sift: bool = False,
) -> DataFrame:
    """The raw row that the load keeps for each incident number: its first in file order.

    ``limit`` takes just the first rows of the file, as a trial. Keyless and repeated rows use it up too.
    With ``sift``, the repeated numbers are found first, and nearly all other rows skip the shuffle. That takes two
    more scans, one of the numbers alone, so it pays for wide rows that are stored by column.
    """
    if limit is not None:
        raw_df = head_rows_at_scale(raw_df, order_by, limit)
    keyed_df = drop_null_keys(read_identifiers(raw_df, KEY), KEY)
    if not sift:
        return keep_first(keyed_df, [KEY], order_by)
    duplicate_keys_df = materialize(
        keyed_df.groupBy(KEY).count().where("count > 1").select(KEY), "repeated"
    )
    candidates_df, unique_df = split_by_bloom_filter(keyed_df, duplicate_keys_df, [KEY])
    return unique_df.union(keep_first(candidates_df, [KEY], order_by))


def build_staging(
    raw_df: DataFrame,
    order_by: Sequence[str] = LINE_ORDER,
    limit: int | None = None,
    time_formats: Sequence[str] = (),
    columnar: bool = True,
) -> DataFrame:
    """Build staging rows by deduplicating an extract and then cleaning it.

    For a ``columnar`` extract, the key column can be read on its own, so few full rows are shuffled.
    """
    return clean(
        deduplicate_extract(raw_df, order_by, limit, sift=columnar and limit is None),
        time_formats=time_formats,
    )


def build_staging_tables(
    extract: Extract, source: Source, warehouse: Warehouse, limit: int | None
) -> dict[str, DataFrame]:
    """Return the tables to write: staging, the extract's findings, and details if requested or already present."""
    # CSV is row-oriented, so each extra scan would unquote every field again.
    staging = build_staging(
        extract.rows,
        extract.order,
        limit,
        source.time_formats,
        columnar=source.format != "csv",
    )
    tables = {STAGING_TABLE: staging, **extract.findings}
    if source.detail_headers or warehouse.exists(DETAILS_TABLE):
        fields = {
            source.fields[header]: source.fields[header]
            for header in source.detail_headers
        }
        details_df = with_texts(
            deduplicate_extract(extract.rows, extract.order, limit), fields
        )
        tables[DETAILS_TABLE] = details_df.select(KEY, *map(column, fields))
    return tables


@scratch_scope()
def load_staging(source: Source, warehouse: Warehouse, limit: int | None = None) -> int:
    """Overwrite the staging table from an extract, and return the number of rows in the extract."""
    extract = open_extract(warehouse.spark, source)
    tables = build_staging_tables(extract, source, warehouse, limit)
    _, rows_read = run_concurrently(
        warehouse.spark, [partial(warehouse.replace_all, tables), extract.count_records]
    )
    log.info("read %d rows from %s", rows_read, source.path)
    return rows_read
