"""Property loss analyses: distribution, outliers and correlation with the number of responding units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
    year,
)

from emberlake.operators.joins import lookup_join
from emberlake.operators.percentiles import exact_percentiles, rank_values
from emberlake.operators.ranking import top_per_group
from emberlake.operators.reshape import explode_records
from emberlake.runtime.concurrency import run_concurrently
from emberlake.runtime.scratch import materialize
from emberlake.schemas import KEY

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
IQR_MULTIPLIER = 3
TOP_COSTLIEST_INCIDENTS = 3

SCOPE_COLUMNS = ("scope", "battalion")

_VARIABLES = ("units", "loss")


def explode_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once per ``scope``: as ``battalion``, and as ``all`` with the battalion set to null."""
    scoped = df.withColumn("scope", explode(lit(["all", "battalion"])))
    return scoped.withColumn(
        "battalion", when(col("scope") == "battalion", col("battalion"))
    )


def percentiles_by_situation(staging: DataFrame) -> DataFrame:
    """Compute exact loss percentiles per situation type, including zero and negative losses."""
    percentiles = exact_percentiles(
        staging, ["prime_situation"], "property_loss", PERCENTILES
    )
    return percentiles.withColumnRenamed("count", "incidents")


def outliers(staging: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Return losses above their situation's upper Tukey ``fence``: Q3 + ``iqr_multiplier`` * IQR."""
    losses = staging.where("property_loss > 0").select(
        KEY, "prime_situation", "property_loss"
    )
    quartiles = exact_percentiles(
        losses, ["prime_situation"], "property_loss", {"q1": 0.25, "q3": 0.75}
    )
    upper_fence = col("q3") + iqr_multiplier * (col("q3") - col("q1"))
    fences = materialize(
        quartiles.select("prime_situation", upper_fence.alias("fence")), "fences"
    )
    return lookup_join(
        losses, fences, ["prime_situation"], "inner", match_nulls=True
    ).where("property_loss > fence")


def costliest_incidents(
    staging: DataFrame, count: int = TOP_COSTLIEST_INCIDENTS
) -> DataFrame:
    """Return the top ``count`` incidents by loss per neighborhood and year, with their share of the group's loss."""
    group_cols = ["neighborhood_district", "year"]
    eligible = staging.where(
        "property_loss > 0 AND incident_datetime IS NOT NULL AND neighborhood_district IS NOT NULL"
    )
    losses = eligible.withColumn("year", year("incident_datetime"))
    totals = losses.groupBy(*group_cols).agg(F.sum("property_loss").alias("total"))
    top_losses = top_per_group(losses, group_cols, [desc("property_loss"), KEY], count)
    share = (col("property_loss") / col("total")).alias("loss_share")
    return top_losses.join(totals, group_cols).select(
        *group_cols, "position", KEY, "property_loss", share
    )


def _centered_ranks(pair_counts: DataFrame) -> DataFrame:
    """Compute each value's average rank minus the middle rank (``from_middle``), per scope and ``variable``."""
    group_cols = [*SCOPE_COLUMNS, "variable"]
    unpivot_expr = explode_records(
        {"variable": name, **dict.fromkeys(_VARIABLES), name: col(name)}
        for name in _VARIABLES
    )
    by_value = pair_counts.select(*SCOPE_COLUMNS, "count", unpivot_expr).groupBy(
        *group_cols, *_VARIABLES
    )
    ranked = rank_values(
        by_value.agg(F.sum("count").alias("count")), group_cols, _VARIABLES
    )
    return ranked.selectExpr(
        *group_cols, *_VARIABLES, "below + (count - total) / 2 AS from_middle"
    )


def _means(pair_counts: DataFrame) -> DataFrame:
    means = (
        expr(f"sum(double({name}) * count) / sum(count) AS mean_{name}")
        for name in _VARIABLES
    )
    return pair_counts.groupBy(*SCOPE_COLUMNS).agg(*means)


def _correlation(x: Column, y: Column) -> Column:
    """Return an aggregate for the count-weighted correlation of two centered columns; null if either is all zeros."""
    xy, xx, yy = (F.sum(col("count") * a * b) for a, b in ((x, y), (x, x), (y, y)))
    return F.round(try_divide(xy, sqrt(xx) * sqrt(yy)), 14)


def units_loss_correlation(staging: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlation between responding units and loss, overall and per battalion.

    Rows are pre-aggregated to distinct pairs. Ranks are derived from each variable's value counts, which avoids
    sorting the many rows tied at zero loss.
    """
    spark = staging.sparkSession
    incidents = staging.selectExpr(
        "battalion", "number_units_responding AS units", "property_loss AS loss"
    )
    pair_counts = explode_scopes(
        materialize(incidents.groupBy("battalion", *_VARIABLES).count(), "pairs")
    )
    means, ranks = run_concurrently(
        spark,
        [
            lambda: materialize(_means(pair_counts), "means"),
            lambda: materialize(_centered_ranks(pair_counts), "ranks"),
        ],
    )
    joined = lookup_join(pair_counts, means, SCOPE_COLUMNS, match_nulls=True)
    for name in _VARIABLES:
        variable_ranks = ranks.where(col("variable") == name).selectExpr(
            *SCOPE_COLUMNS, name, f"from_middle AS rank_{name}"
        )
        joined = lookup_join(
            joined,
            variable_ranks,
            [*SCOPE_COLUMNS, name],
            match_nulls=True,
            keys_as_in=pair_counts,
        )

    # Detect constant variables via Spearman: their centered ranks are exactly 0, but their mean may have rounding error.
    spearman = _correlation(col("rank_units"), col("rank_loss"))
    pearson = when(
        spearman.isNotNull(),
        _correlation(expr("units - mean_units"), expr("loss - mean_loss")),
    )
    # Emit the overall row even when the input is empty.
    overall = spark.range(1, numPartitions=1).selectExpr(
        "'all' AS scope", "0L AS count"
    )
    by_scope = joined.unionByName(overall, allowMissingColumns=True).groupBy(
        *SCOPE_COLUMNS
    )
    return by_scope.agg(
        F.sum("count").alias("incidents"),
        pearson.alias("pearson"),
        spearman.alias("spearman"),
    )
