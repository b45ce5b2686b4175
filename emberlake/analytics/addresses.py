"""Address analyses: repeat incidents, conflicting attributes and spelling variants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from emberlake.functions import addresses, times
from emberlake.operators.joins import lookup_join
from emberlake.operators.ordered import OrderedGroups, previous
from emberlake.operators.percentiles import histogram_percentiles
from emberlake.operators.reshape import explode_records
from emberlake.runtime.scratch import materialize
from emberlake.schemas import KEY

QUICK_REPEAT_SECONDS = 30 * 24 * 3600
AREA_COLUMNS = ("neighborhood_district", "supervisor_district", "city", "zip_code")


def filter_known_addresses(staging: DataFrame) -> DataFrame:
    """Return the rows with a known address."""
    return staging.where(addresses.is_known(col("address")))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the mode of pre-counted values, breaking ties by smallest value."""
    return F.min(
        struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    )["value"]


def repeat_addresses(
    staging: DataFrame, quick_repeat_seconds: int = QUICK_REPEAT_SECONDS
) -> DataFrame:
    """Summarize incident count, loss and time between incidents for addresses with multiple timestamped incidents.

    Both the gaps and their median are computed over slices, so a skewed address does not bottleneck a single task.
    """
    micros = times.epoch_micros(col("incident_datetime")).alias("micros")
    timestamped = filter_known_addresses(staging).where("incident_datetime IS NOT NULL")
    incidents = timestamped.select(
        "address", KEY, "incident_datetime", "property_loss", micros
    )
    ordered = OrderedGroups.of(incidents, ["address"], ["micros", KEY]).with_columns(
        before=previous(col("micros"))
    )
    gap = (col("micros") - col("before")) / times.MICROS_PER_SECOND
    gap_histogram = (
        ordered.rows.withColumn("gap", gap)
        .groupBy("address", "gap")
        .agg(
            count("gap").alias("count"),
            F.min("incident_datetime").alias("first_at"),
            F.max("incident_datetime").alias("last_at"),
            F.sum("property_loss").alias("loss"),
        )
    )
    summary = histogram_percentiles(
        gap_histogram,
        ["address"],
        "gap",
        {"median_gap_seconds": 0.5},
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("loss").alias("total_loss"),
        F.sum(
            when(col("gap") <= quick_repeat_seconds, col("count")).otherwise(0)
        ).alias("quick_returns"),
    )
    return summary.where("count > 0").selectExpr(
        "address",
        "count + 1 AS incidents",
        "first_at",
        "last_at",
        "total_loss",
        "quick_returns",
        "median_gap_seconds",
    )


def attribute_conflicts(
    staging: DataFrame, columns: Sequence[str] = AREA_COLUMNS
) -> DataFrame:
    """Find addresses with conflicting values for an ``attribute`` and report the most frequent value."""
    attributes = explode_records(
        {"attribute": name, "value": col(name)} for name in columns
    )
    unpivoted = (
        filter_known_addresses(staging)
        .select("address", attributes)
        .where("value IS NOT NULL")
    )
    counts = unpivoted.groupBy("address", "attribute", "value").count()
    summary = counts.groupBy("address", "attribute").agg(
        count("*").alias("distinct_values"),
        most_frequent("value", "count").alias("usual_value"),
        F.max("count").alias("usual_rows"),
        (F.sum("count") - F.max("count")).alias("other_rows"),
    )
    return summary.where("distinct_values > 1")


def spelling_groups(staging: DataFrame) -> DataFrame:
    """Map each distinct address to its standard form and the most frequent spelling of that form."""
    counts = (
        filter_known_addresses(staging)
        .groupBy("address")
        .agg(count("*").alias("incidents"))
    )
    spellings = materialize(
        counts.withColumn("standard_form", addresses.standard_form(col("address"))),
        "spellings",
    )
    preferred = spellings.groupBy("standard_form").agg(
        most_frequent("address", "incidents").alias("preferred_address")
    )
    matched = lookup_join(spellings, preferred, ["standard_form"])
    return matched.select("address", "standard_form", "preferred_address", "incidents")
