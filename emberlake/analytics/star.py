"""Star schema queries: a rollup for management reporting and a denormalized table for analysts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    lit,
    quarter,
    year,
    zeroifnull,
)

from emberlake.plans.star import with_dimensions
from emberlake.schemas import BATTALIONS, DIMENSIONS, LOCATIONS, Dimension

FLAT_EXPORT = "incidents_flat"

_PLACE = ("address", "neighborhood", "latitude", "longitude")


def calendar_rollup(facts_df: DataFrame, battalions_df: DataFrame) -> DataFrame:
    """Roll up incidents, loss and casualties by year, quarter and battalion, labeling subtotals in ``level``.

    Facts are pre-aggregated by battalion ID, so the join and rollup process one row per quarter and battalion.
    """

    def sum_casualties(casualty_type: str) -> Column:
        civilians, firefighters = (
            zeroifnull(F.sum(f"{prefix}_{casualty_type}"))
            for prefix in ("civilian", "firefighter")
        )
        return (civilians + firefighters).alias(casualty_type)

    date_key = col("date_time_key")
    quarterly_df = facts_df.groupBy(
        year(date_key).alias("year"), quarter(date_key).alias("quarter"), BATTALIONS.id
    ).agg(
        count("*").alias("incidents"),
        F.sum("property_loss_amount").alias("total_loss"),
        sum_casualties("injuries"),
        sum_casualties("fatalities"),
    )
    level_names = lit(["battalion", "quarter", "year", "total"])
    rollup = quarterly_df.join(battalions_df, BATTALIONS.id, "left").rollup(
        "year", "quarter", BATTALIONS.name
    )
    totals_df = rollup.agg(
        level_names[bit_count(grouping_id())].alias("level"),
        F.sum("incidents").alias("incidents"),
        zeroifnull(F.sum("total_loss")).cast("decimal(22,2)").alias("total_loss"),
        F.sum("injuries").alias("injuries"),
        F.sum("fatalities").alias("fatalities"),
    )
    return totals_df.select("level", *totals_df.drop("level").columns)


def flat_facts(
    facts_df: DataFrame, dimension_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return one denormalized row per fact, with dimension IDs replaced by names and location attributes."""
    joined_df = with_dimensions(
        facts_df,
        {
            **dimension_dfs,
            LOCATIONS: dimension_dfs[LOCATIONS].select(LOCATIONS.id, *_PLACE),
        },
    )
    return joined_df.select(
        "incident_id",
        "date_time_key",
        year("date_time_key").alias("year"),
        *_PLACE,
        *(dimension.name for dimension in DIMENSIONS if dimension != LOCATIONS),
        "number_units_responding",
        "property_loss_amount",
    )
