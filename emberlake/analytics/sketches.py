"""Approximate aggregations with known error bounds, for when exact results are too expensive. All rows are scanned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    trunc,
    xxhash64,
    year,
)

from emberlake.analytics.losses import SCOPE_COLUMNS, explode_scopes
from emberlake.functions import addresses, cells
from emberlake.functions.columns import literal_map
from emberlake.functions.measures import SEVERITY_LEVELS, severity_level
from emberlake.operators.profiling import SKETCH_BITS
from emberlake.operators.ranking import top_per_group
from emberlake.operators.reshape import explode_records
from emberlake.operators.sketching import frequent_items, partial_sketches
from emberlake.schemas import KEY

ADDRESS_SUMMARY_TABLE = "address_summaries"

LOSS_PERCENTILES = (50, 90, 99)
# A KLL sketch of this size has a normalized rank error below 0.025% at 99% confidence.
QUANTILE_SKETCH_SIZE = 12_000

FREQUENT_SHARE = 0.005
SAMPLE_PER_LEVEL = 500


def loss_quantiles(staging_df: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of property loss, overall and per battalion."""
    merge_aggs = [
        F.sum("incidents").alias("incidents"),
        kll_merge_agg_double("losses").alias("losses"),
    ]
    sketch = kll_sketch_agg_double("property_loss", QUANTILE_SKETCH_SIZE).alias(
        "losses"
    )
    partials_df = partial_sketches(
        staging_df, ["battalion"], count("*").alias("incidents"), sketch
    )
    by_battalion_df = partials_df.groupBy("battalion").agg(*merge_aggs)
    by_scope_df = (
        explode_scopes(by_battalion_df).groupBy(*SCOPE_COLUMNS).agg(*merge_aggs)
    )
    quantiles = explode_records(
        {
            "percentile": percentile,
            "loss": kll_sketch_get_quantile_double("losses", lit(percentile / 100)),
        }
        for percentile in LOSS_PERCENTILES
    )
    return by_scope_df.select("*", quantiles).select(
        *SCOPE_COLUMNS, "percentile", "incidents", "loss"
    )


def frequent_addresses(
    extract_df: DataFrame, min_support: float = FREQUENT_SHARE
) -> DataFrame:
    """Find frequent addresses in a raw extract using a frequent-items sketch.

    ``min_support`` is a fraction of the rows that have an address. The sketch error is below 10% of
    ``min_support`` and the reporting threshold is 90% of it, so the result includes every address that
    reaches ``min_support`` and none below 80% of it.
    """
    frequent_df = frequent_items(
        extract_df, cells.value("address"), 0.9 * min_support, error=0.1 * min_support
    )
    return frequent_df.selectExpr("item AS address", "count AS row_estimate")


def address_summaries(staging_df: DataFrame) -> DataFrame:
    """Compute the incident count and a HyperLogLog sketch of addresses per neighborhood and month."""
    with_address_df = staging_df.where(addresses.is_known(col("address")))
    return (
        with_address_df.where(
            "incident_datetime IS NOT NULL AND neighborhood_district IS NOT NULL"
        )
        .groupBy(
            "neighborhood_district",
            trunc(col("incident_datetime").cast("date"), "month").alias("month"),
        )
        .agg(
            count("*").alias("incidents"),
            hll_sketch_agg("address", SKETCH_BITS).alias("addresses"),
        )
    )


def address_rollup(summaries_df: DataFrame) -> DataFrame:
    """Merge ``address_summaries`` sketches to estimate distinct addresses by neighborhood, year, both and overall."""
    level_names = lit(["neighborhood_year", "neighborhood", "year", "total"])
    cube = summaries_df.withColumn("year", year("month")).cube(
        "neighborhood_district", "year"
    )
    totals_df = cube.agg(
        level_names[grouping_id().cast("int")].alias("level"),
        F.sum("incidents").alias("incidents"),
        hll_sketch_estimate(hll_union_agg("addresses")).alias("address_estimate"),
    )
    return totals_df.select("level", *totals_df.drop("level").columns)


def units_loss_sample(
    staging_df: DataFrame, rows_per_level: int = SAMPLE_PER_LEVEL, seed: int = 0
) -> DataFrame:
    """Return a sample stratified by severity level, with a ``weight`` column that scales it to the full table.

    Sampling selects the lowest hashes in each level, so it is uniform and independent of row order and retries.
    To reduce ranking cost, a hash threshold first filters each level to ``2 * rows_per_level + 100`` rows on average.
    The probability that too few rows pass this filter is below one in 10**40.
    """
    level = col("severity_level")
    classified_df = staging_df.withColumn(
        "severity_level", severity_level(col("property_loss"))
    )
    stratum_sizes = dict.fromkeys(SEVERITY_LEVELS, 1) | dict(
        classified_df.groupBy(level).count().collect()
    )
    fractions = {
        name: (2 * rows_per_level + 100) / size for name, size in stratum_sizes.items()
    }
    weights = {
        name: size / min(size, rows_per_level) for name, size in stratum_sizes.items()
    }

    uniform_hash = xxhash64(lit(seed), KEY) / 2.0**64 + 0.5
    sample_df = top_per_group(
        classified_df.where(uniform_hash <= literal_map(fractions)[level]),
        ["severity_level"],
        [uniform_hash, KEY],
        rows_per_level,
    )
    weight = literal_map(weights)[level].alias("weight")
    return sample_df.select(
        KEY,
        level,
        "incident_datetime",
        "number_units_responding",
        "property_loss",
        weight,
    )
