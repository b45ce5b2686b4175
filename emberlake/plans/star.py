"""Load the star schema using the write-audit-publish pattern."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_date

from emberlake import schemas
from emberlake.functions.columns import casts
from emberlake.operators import constraints
from emberlake.operators.cleaning import add_missing_columns
from emberlake.operators.joins import lookup_join
from emberlake.operators.profiling import row_counts
from emberlake.operators.ranking import head_rows
from emberlake.plans import dimensions
from emberlake.runtime.concurrency import run_concurrently
from emberlake.runtime.scratch import scratch_scope
from emberlake.schemas import (
    CALENDAR_TABLE,
    CALL_TYPES,
    DIMENSIONS,
    FACT_TABLE,
    KEY,
    LOCATIONS,
    QUARANTINE_TABLE,
    STAGED_DIMENSIONS,
    STAGING_TABLE,
    Dimension,
)
from emberlake.sources.datasets import empty_table
from emberlake.sources.draft import PendingTables
from emberlake.sources.warehouse import Warehouse

VIOLATIONS_SHOWN = 5

_FACT_COLUMN_RENAMES = {
    "incident_number": "incident_id",
    "incident_datetime": "date_time_key",
    "unit_type": "units_detail",
    "property_loss": "property_loss_amount",
}


def build_facts(
    staging: DataFrame, dim_tables: Mapping[Dimension, DataFrame], *extra_cols: str
) -> DataFrame:
    """Build one fact per staging row. Requires validated rows. Unmatched dimension lookups give null foreign keys.

    If ``dim_tables`` includes the call type dimension, ``staging`` must have a ``call_type`` column.
    """
    natural_keys = dimensions.dimension_name_columns()
    keyed_df = staging.withColumns(
        {dim.name: key_expr for dim, key_expr in natural_keys.items()}
    )
    keyed_df = keyed_df.withColumnsRenamed(_FACT_COLUMN_RENAMES)
    required_cols = {*schemas.FACT, *extra_cols, *(dim.name for dim in dim_tables)}
    facts = keyed_df.selectExpr(
        *(name for name in keyed_df.columns if name in required_cols)
    )
    # Join locations last: if that needs a shuffle, the other names have already been replaced by smaller IDs.
    for dim in sorted(dim_tables, key=lambda dim: dim == LOCATIONS):
        lookup_df = dim_tables[dim].select(dim.name, dim.id)
        facts = lookup_join(facts, lookup_df, [dim.name], keys_as_in=keyed_df).drop(
            dim.name
        )
    return add_missing_columns(facts, schemas.FACT).selectExpr(
        *casts(schemas.FACT), *extra_cols
    )


def with_dimensions(
    facts: DataFrame, dim_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Left join the facts to the given dimension tables. Null or orphan foreign keys give null attributes."""
    joined_df = facts
    for dim, dim_df in dim_tables.items():
        joined_df = lookup_join(joined_df, dim_df, [dim.id], keys_as_in=facts)
    return joined_df


def read_dimensions(
    warehouse: Warehouse, *dims: Dimension
) -> dict[Dimension, DataFrame]:
    """Read the current contents of the given dimension tables."""
    return {
        dim: warehouse.read(dim.table, schemas.WAREHOUSE_SCHEMAS[dim.table])
        for dim in dims
    }


def read_facts_with_names(
    warehouse: Warehouse, dims: Sequence[Dimension] = STAGED_DIMENSIONS
) -> DataFrame:
    """Read the fact table joined to the name columns of ``dims``, by default the dimensions sourced from staging."""
    dim_tables = read_dimensions(warehouse, *dims)
    name_lookups = {
        dim: dim_df.select(dim.id, dim.name) for dim, dim_df in dim_tables.items()
    }
    return with_dimensions(warehouse.read(FACT_TABLE, schemas.FACT), name_lookups)


def write_star_to_draft(
    draft: PendingTables,
    staging: DataFrame,
    valid_df: DataFrame,
    quarantine_candidates_df: DataFrame,
    details: DataFrame | None,
) -> None:
    """Write the seven dimensions and the fact and quarantine tables to ``draft``, and validate them against ``staging``.

    ``valid_df`` holds the staging rows that satisfy the constraints, and ``quarantine_candidates_df`` must include
    all the others. The call type dimension is built from ``details`` if it has that column, and is otherwise empty.
    """
    spark = staging.sparkSession
    dim_builders = [
        lambda: {LOCATIONS: dimensions.build_location_dimension(valid_df)},
        lambda: dimensions.build_code_dimensions(valid_df),
    ]
    independent_tables = {
        QUARANTINE_TABLE: constraints.filter_invalid_rows(quarantine_candidates_df),
        CALENDAR_TABLE: dimensions.build_calendar_dimension(valid_df),
    }
    incidents_df = valid_df
    if details is not None and CALL_TYPES.name in details.columns:
        incidents_df = valid_df.join(
            details.select(KEY, dimensions.call_type(CALL_TYPES.name)), KEY, "left"
        )
        dim_builders.append(
            lambda: {
                CALL_TYPES: dimensions.build_call_type_dimension(
                    incidents_df, CALL_TYPES.name
                )
            }
        )
    else:
        independent_tables[CALL_TYPES.table] = empty_table(
            spark, schemas.WAREHOUSE_SCHEMAS[CALL_TYPES.table]
        )

    def write_dimensions_and_facts() -> None:
        dim_tables = {
            dim: dim_df
            for result in run_concurrently(spark, dim_builders)
            for dim, dim_df in result.items()
        }
        by_name = {dim.table: dim_df for dim, dim_df in dim_tables.items()}
        writes = [
            partial(draft.write_all, by_name),
            lambda: draft.write(FACT_TABLE, build_facts(incidents_df, dim_tables)),
        ]
        run_concurrently(spark, writes)

    run_concurrently(
        spark,
        [write_dimensions_and_facts, partial(draft.write_all, independent_tables)],
    )
    validate_star(draft.tables, staging)


def validate_star(tables: Mapping[str, DataFrame], staging: DataFrame) -> None:
    """Raise ``ConstraintError`` on null, duplicate or orphan keys, or if row counts do not reconcile with staging."""
    keys = [(FACT_TABLE, "incident_id"), (CALENDAR_TABLE, "date_key")]
    keys += [(dim.table, name) for dim in DIMENSIONS for name in (dim.id, dim.name)]
    invalid_keys_df = constraints.key_violations(
        {(table, name): tables[table] for table, name in keys}
    )

    # Convert the date to epoch days so it can be checked in the same pass as the six dimension IDs.
    facts = tables[FACT_TABLE].withColumn("date_time_key", unix_date("date_time_key"))
    dates_df = tables[CALENDAR_TABLE].select(
        unix_date("date_key").alias("date_time_key")
    )
    orphans_df = constraints.orphan_keys(
        facts,
        {
            "date_time_key": dates_df,
            **{dim.id: tables[dim.table] for dim in DIMENSIONS},
        },
    )

    counts_df = row_counts(
        {
            STAGING_TABLE: staging,
            FACT_TABLE: facts,
            QUARANTINE_TABLE: tables[QUARANTINE_TABLE],
        }
    )
    sample_collectors = (
        head_rows(df, ["key_value"], VIOLATIONS_SHOWN).collect
        for df in (invalid_keys_df, orphans_df)
    )
    count_rows, *violations = run_concurrently(
        staging.sparkSession, [counts_df.collect, *sample_collectors]
    )
    if any(violations):
        raise constraints.ConstraintError(
            f"the star has broken keys, such as {sum(violations, [])}"
        )
    counts = dict(count_rows)
    if counts[FACT_TABLE] + counts[QUARANTINE_TABLE] != counts[STAGING_TABLE]:
        raise constraints.ConstraintError(
            f"facts and quarantine do not add up to staging: {counts}"
        )


@scratch_scope()
def load_star(
    staging: DataFrame, warehouse: Warehouse, details: DataFrame | None = None
) -> None:
    """Rebuild the dimension, fact and quarantine tables from staging, publishing them only if validation passes."""
    with PendingTables(warehouse) as draft:
        write_star_to_draft(
            draft, staging, constraints.filter_valid_rows(staging), staging, details
        )
        draft.publish(FACT_TABLE)
