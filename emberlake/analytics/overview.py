"""Metrics for the standard report: incident timing, location, severity and response.

Each metric is one aggregation with map-side combining, over only the staging columns it needs. Pass
``MaterializedTotals`` instead of the staging table to share a single scan across metrics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    grouping,
    hour,
    lit,
    try_divide,
    when,
)

from emberlake.functions import measures, times
from emberlake.operators.percentiles import histogram_percentiles
from emberlake.operators.ranking import rank_top_rows, number_rows, top_per_group
from emberlake.operators.reshape import explode_records
from emberlake.runtime.scratch import materialize

TOP_CATEGORIES = 5
TOP_NEIGHBORHOODS = 10
LOSS_BIN = 1_000


def _incident_count() -> Column:
    return F.count("*").alias("incidents")


def _order_by_incidents_desc(tiebreak_col: str) -> list[Column]:
    return [desc("incidents"), asc_nulls_last(tiebreak_col)]


def _breakdowns() -> dict[str, Column]:
    timestamp = col("incident_datetime")
    passthrough_cols = (
        "battalion",
        "supervisor_district",
        "neighborhood_district",
        "property_loss",
    )
    return {
        "month": times.month_start(timestamp),
        "hour": hour(timestamp),
        "day_of_week": times.padded_weekday_name(timestamp),
        "severity_level": measures.severity_level(col("property_loss")),
        **{name: col(name) for name in passthrough_cols},
    }


def _totals() -> list[Column]:
    return [
        _incident_count(),
        count_if(measures.injured()).alias("injured"),
        expr("sum(property_loss) AS total_loss"),
        expr("avg(property_loss) AS avg_loss"),
        expr("sum(double(number_units_responding)) AS units"),
        expr("avg(number_units_responding) AS avg_units"),
        expr(
            "try_sum(try_add(civilian_injuries, firefighter_injuries)) AS total_injuries"
        ),
        expr("min(incident_datetime) AS first_at"),
        expr("max(incident_datetime) AS last_at"),
    ]


class MaterializedTotals:
    """Staging table totals for every report breakdown, computed in one pass with grouping sets and materialized."""

    def __init__(self, staging: DataFrame):
        breakdowns = _breakdowns()
        grouped = staging.withColumns(breakdowns).groupingSets(
            [[name] for name in breakdowns], *breakdowns
        )
        breakdown = coalesce(*(when(grouping(name) == 0, name) for name in breakdowns))
        self.table = materialize(
            grouped.agg(breakdown.alias("breakdown"), *_totals()), "totals"
        )


Incidents = DataFrame | MaterializedTotals


def totals_by(staging: Incidents, breakdown: str) -> DataFrame:
    """Return incident count, loss, units, injuries and time range, grouped by the given breakdown."""
    if isinstance(staging, MaterializedTotals):
        return staging.table.where(col("breakdown") == breakdown)
    return staging.groupBy(_breakdowns()[breakdown].alias(breakdown)).agg(*_totals())


def monthly_trend(staging: Incidents) -> DataFrame:
    """Return incident count, total loss and mean responding units per month. Null timestamps form a null month."""
    return totals_by(staging, "month").select(
        "month", "incidents", "total_loss", "avg_units"
    )


def hourly_pattern(staging: Incidents) -> DataFrame:
    """Count incidents per wall-clock hour of the day."""
    return totals_by(staging, "hour").select("hour", "incidents")


def weekday_pattern(staging: Incidents) -> DataFrame:
    """Count incidents per day of the week, ranked by descending count."""
    counts = totals_by(staging, "day_of_week").select("day_of_week", "incidents")
    return rank_top_rows(
        counts, _order_by_incidents_desc("day_of_week"), len(times.WEEKDAYS) + 1
    )


def top_categories(
    staging: DataFrame, *columns: str, count: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the most frequent values of each given string column (``dimension``). Null is ranked like any value."""
    unpivoted = staging.select(
        explode_records({"dimension": name, "category": col(name)} for name in columns)
    )
    counts = unpivoted.groupBy("dimension", "category").agg(_incident_count())
    ranked = top_per_group(
        counts, ["dimension"], _order_by_incidents_desc("category"), count
    )
    return ranked.select("dimension", "position", "category", "incidents")


def top_values(
    staging: Incidents, breakdown: str, count: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the most frequent values of one report breakdown, in the same format as ``top_categories``."""
    counts = totals_by(staging, breakdown).select(
        col(breakdown).alias("category"), "incidents"
    )
    return rank_top_rows(counts, _order_by_incidents_desc("category"), count).select(
        lit(breakdown).alias("dimension"), "*"
    )


def _neighborhoods(staging: Incidents) -> DataFrame:
    totals = totals_by(staging, "neighborhood_district").where(
        "neighborhood_district IS NOT NULL"
    )
    return totals.select(
        "neighborhood_district", "incidents", "avg_loss", "total_injuries"
    )


def neighborhood_stats(staging: Incidents) -> DataFrame:
    """Return incident count, mean loss and total injuries per neighborhood, ranked by descending count."""
    ranked = number_rows(
        _neighborhoods(staging),
        _order_by_incidents_desc("neighborhood_district"),
        "position",
    )
    return ranked.withColumn("position", col("position").cast("int"))


def top_neighborhoods(staging: Incidents, count: int = TOP_NEIGHBORHOODS) -> DataFrame:
    """Return the top ``count`` rows of ``neighborhood_stats`` without ranking the rest."""
    return rank_top_rows(
        _neighborhoods(staging),
        _order_by_incidents_desc("neighborhood_district"),
        count,
    )


def severity_distribution(staging: Incidents) -> DataFrame:
    """Return the count and percentage of incidents at each severity level, most frequent first."""
    counts = totals_by(staging, "severity_level").select("severity_level", "incidents")
    with_total = counts.selectExpr(
        "collect_list(struct(*)) AS levels", "sum(incidents) AS total"
    )
    pct = F.round(measures.percent(col("incidents"), col("total")), 1)
    distribution = (
        with_total.selectExpr("inline(levels)", "total")
        .withColumn("pct", pct)
        .drop("total")
    )
    return rank_top_rows(
        distribution,
        _order_by_incidents_desc("severity_level"),
        len(measures.SEVERITY_LEVELS),
    )


def response_rates(staging: DataFrame) -> DataFrame:
    """Return one row with the mean number of responding units and the fraction of incidents with an injury."""
    return staging.agg(
        avg("number_units_responding").alias("avg_units"),
        try_divide(count_if(measures.injured()), F.count("*")).alias("injury_rate"),
    )


def summary_metrics(staging: Incidents) -> DataFrame:
    """Compute one row in a single scan: ``count``, exact ``median_loss``, ``avg_units``, ``injured`` and date range."""
    by_loss = totals_by(staging, "property_loss")
    return histogram_percentiles(
        by_loss.selectExpr(
            "property_loss",
            "incidents AS count",
            "units",
            "injured",
            "first_at",
            "last_at",
        ),
        [],
        "property_loss",
        {"median_loss": 0.5},
        expr("sum(units) / sum(count) AS avg_units"),
        expr("sum(injured) AS injured"),
        expr("date(min(first_at)) AS first_day"),
        expr("date(max(last_at)) AS last_day"),
    )


def response_metrics(staging: Incidents) -> DataFrame:
    """Return one row with the ``response_rates`` metrics and the exact median loss."""
    return summary_metrics(staging).selectExpr(
        "avg_units", "median_loss", "try_divide(injured, count) AS injury_rate"
    )


def units_loss_points(staging: DataFrame) -> DataFrame:
    """Return one point per incident for the scatter plot of units vs. loss."""
    return staging.select("number_units_responding", "property_loss")


def units_loss_density(staging: DataFrame, bin_width: float = LOSS_BIN) -> DataFrame:
    """Count incidents by responding units and loss bin, so the plot scales to any number of incidents."""
    loss = col("property_loss")
    # The remainder of two doubles is exact, whereas floor() casts to a 64-bit integer.
    remainder = loss % bin_width
    bin_start = loss - remainder - when(remainder < 0, bin_width).otherwise(0)
    return staging.groupBy("number_units_responding", bin_start.alias("loss_from")).agg(
        _incident_count()
    )
