"""Row-level reconciliation between staging and the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, when

from emberlake.plans.star import with_dimensions
from emberlake.schemas import BATTALIONS, KEY, LOCATIONS

# Label -> (staging expr, fact expr). Losses are compared as doubles because a staged value may overflow a decimal.
_COMPARED_EXPRESSIONS = {
    "date": ("date(incident_datetime)", "date_time_key"),
    "address": ("nullif(address, '')", "address"),
    "battalion": ("battalion", "battalion_name"),
    "units": ("number_units_responding", "number_units_responding"),
    "loss": ("round(property_loss, 2)", "double(property_loss_amount)"),
}


def reconcile(
    staging: DataFrame, facts: DataFrame, locations: DataFrame, battalions: DataFrame
) -> DataFrame:
    """Return incidents that are ``only_staging``, ``only_fact``, or in both tables with ``differences``."""
    enriched_df = with_dimensions(
        facts,
        {
            LOCATIONS: locations.select(LOCATIONS.id, LOCATIONS.name),
            BATTALIONS: battalions,
        },
    )
    staging_exprs, fact_exprs = (
        ", ".join(
            f"{exprs[side]} AS `{label}`"
            for label, exprs in _COMPARED_EXPRESSIONS.items()
        )
        for side in (0, 1)
    )
    joined_df = staging.selectExpr(KEY, f"struct({staging_exprs}) AS staged").join(
        enriched_df.selectExpr(
            f"string(incident_id) AS {KEY}", f"struct({fact_exprs}) AS fact"
        ),
        KEY,
        "full",
    )
    staged, fact = col("staged"), col("fact")
    in_both = staged.isNotNull() & fact.isNotNull()
    diff_labels = (
        when(in_both & ~staged[label].eqNullSafe(fact[label]), label)
        for label in _COMPARED_EXPRESSIONS
    )
    status = (
        when(in_both, "differs")
        .when(fact.isNull(), "only_staging")
        .otherwise("only_fact")
    )
    diff_df = joined_df.select(
        KEY,
        status.alias("status"),
        array_compact(array(*diff_labels)).alias("differences"),
    )
    return diff_df.where("status != 'differs' OR size(differences) > 0")
