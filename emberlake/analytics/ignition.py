"""Fire cause analysis, using the ignition columns that are in the extract but not in staging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if

from emberlake.functions import cells
from emberlake.functions.measures import injured
from emberlake.operators.cleaning import with_amounts, with_counts
from emberlake.plans.staging import deduplicate_extract
from emberlake.sources.extracts import LINE_ORDER


def ignition_losses(
    extract: DataFrame, order_by: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Compute incident count, loss and injury rate per ignition cause and factor over the deduplicated extract.

    A missing primary factor falls back to the secondary factor. Incidents with neither cause nor factor are
    grouped under null keys, so the totals reconcile with staging.
    """
    cause = cells.value("ignition_cause").alias("ignition_cause")
    factor = coalesce(
        cells.value("ignition_factor_primary"), cells.value("ignition_factor_secondary")
    )
    incidents = with_counts(with_amounts(deduplicate_extract(extract, order_by)))
    return incidents.groupBy(cause, factor.alias("ignition_factor")).agg(
        count("*").alias("incidents"),
        F.sum("property_loss").alias("total_loss"),
        (count_if(injured()) / count("*")).alias("injury_rate"),
    )
