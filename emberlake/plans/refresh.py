"""Reset the warehouse or run a full refresh from an extract."""

import logging
import time
from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from emberlake import schemas
from emberlake.operators.constraints import satisfies_constraints
from emberlake.operators.profiling import list_columns, row_counts
from emberlake.operators.reshape import union_all
from emberlake.plans import star
from emberlake.plans.staging import build_staging_tables
from emberlake.runtime.concurrency import run_concurrently
from emberlake.runtime.scratch import scratch_scope
from emberlake.schemas import (
    FACT_TABLE,
    QUARANTINE_TABLE,
    STAGING_TABLE,
    WAREHOUSE_SCHEMAS,
)
from emberlake.sources.datasets import empty_table
from emberlake.sources.draft import PendingTables
from emberlake.sources.extracts import Source, open_extract
from emberlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Schemas of the tables written by a refresh.
REFRESH_SCHEMAS = {
    **WAREHOUSE_SCHEMAS,
    STAGING_TABLE: schemas.STAGING,
    QUARANTINE_TABLE: schemas.QUARANTINE,
}


class RetryPolicy(NamedTuple):
    """Retry count and delay between attempts. ``on_error`` is called on every failure."""

    times: int = 1
    delay_seconds: float = 300
    on_error: Callable[[Exception], None] | None = None

    def run(self, operation: Callable[[], None]) -> None:
        """Call ``operation`` until it succeeds, re-raising the last error once retries are exhausted."""
        for retries_left in range(self.times, -1, -1):
            try:
                operation()
                return
            except Exception as error:
                if self.on_error:
                    self.on_error(error)
                if not retries_left:
                    raise
                log.warning(
                    "the attempt failed and is repeated in %g seconds: %s",
                    self.delay_seconds,
                    error,
                )
                time.sleep(self.delay_seconds)


NO_RETRY = RetryPolicy(times=0)


def reset_warehouse(warehouse: Warehouse) -> None:
    """Drop the nine warehouse tables, fact table first, and recreate them empty. Other tables are unaffected."""
    warehouse.recreate(FACT_TABLE, WAREHOUSE_SCHEMAS[FACT_TABLE])
    resets = (
        partial(warehouse.recreate, table, schema)
        for table, schema in WAREHOUSE_SCHEMAS.items()
        if table != FACT_TABLE
    )
    run_concurrently(warehouse.spark, resets)


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored column of the nine warehouse tables, with each table's row count."""
    tables = warehouse.read_all(WAREHOUSE_SCHEMAS)
    return union_all(
        list_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _prepare_draft(
    draft: PendingTables, source: Source, load_star: bool, limit: int | None
) -> PendingTables:
    """Write all refreshed tables to ``draft`` and return it, validating the star schema if it is loaded."""
    spark = draft.warehouse.spark
    tables = build_staging_tables(
        open_extract(spark, source), source, draft.warehouse, limit
    )
    if not load_star:
        draft.write_all(
            {
                **{
                    name: empty_table(spark, schema)
                    for name, schema in REFRESH_SCHEMAS.items()
                },
                **tables,
            }
        )
        return draft
    # Evaluate constraints at write time, so that downstream scans read only the columns they need.
    staging = tables.pop(STAGING_TABLE)
    writes = [
        partial(
            draft.write_parted, STAGING_TABLE, staging, satisfies_constraints(staging)
        ),
        partial(draft.write_all, tables),
    ]
    (valid_df, invalid_df), _ = run_concurrently(spark, writes)
    star.write_star_to_draft(
        draft,
        draft.tables[STAGING_TABLE],
        valid_df,
        invalid_df,
        draft.tables.get(schemas.DETAILS_TABLE),
    )
    return draft


@scratch_scope()
def full_refresh(
    source: Source,
    warehouse: Warehouse,
    load_star: bool = True,
    limit: int | None = None,
    retry: RetryPolicy = NO_RETRY,
) -> DataFrame:
    """Rebuild the nine warehouse tables and the quarantine table from an extract, and return their row counts.

    Uses write-audit-publish: all tables are written once to a draft and validated before any is published, so bad
    input leaves the warehouse unchanged. Tables are fully overwritten, so rerunning recovers from an interrupted run.
    A ``retry`` reuses the validated tables if only publishing failed. If ``load_star`` is false, only
    staging is populated and the other tables end up empty.
    """
    with PendingTables(warehouse) as draft:
        prepare_once = cache(partial(_prepare_draft, draft, source, load_star, limit))
        retry.run(lambda: prepare_once().publish(FACT_TABLE))
    log.info("refreshed %s from %s", warehouse.location, source.path)
    return row_counts(
        {
            table: warehouse.read(table, schema)
            for table, schema in REFRESH_SCHEMAS.items()
        }
    )
