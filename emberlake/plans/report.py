"""Build the validation report: seven tables and the data for six charts."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, try_divide

from emberlake.analytics import overview
from emberlake.functions import measures
from emberlake.operators import profiling
from emberlake.operators.ranking import number_rows
from emberlake.operators.reshape import explode_records
from emberlake.runtime.concurrency import run_concurrently
from emberlake.runtime.scratch import materialize, scratch_scope
from emberlake.schemas import FACT_TABLE, KEY, STAGING_TABLE
from emberlake.sources import csv_table
from emberlake.sources.warehouse import Warehouse

FORMATS = ("parquet", "csv")

# Folder -> title of the seven report tables.
TITLES = {
    "summary": "Summary",
    "nulls": "Nulls",
    "top_battalions": "Top 5 Battalions",
    "top_districts": "Top 5 Districts",
    "temporal_analysis": "Temporal Analysis",
    "geographic_statistics": "Geographic Statistics",
    "severity_levels": "Severity Levels",
}


class ExportFolder(NamedTuple):
    """An output folder with one subfolder per exported table. Other contents are not modified."""

    location: str
    format: str = "parquet"

    def write(self, name: str, df: DataFrame) -> None:
        """Export a table, overwriting any existing export with the same name."""
        path = f"{self.location}/{name}"
        if self.format == "csv":
            csv_table.write_csv(df, path, "overwrite")
        elif self.format == "parquet":
            df.write.mode("overwrite").parquet(path)
        else:
            raise ValueError(
                f"unknown format {self.format!r}; choose from {', '.join(FORMATS)}"
            )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an exported table. All CSV columns are read as strings."""
        path = f"{self.location}/{name}"
        if self.format == "csv":
            return csv_table.read_csv(spark, path, multiline=True)
        return spark.read.parquet(path)


def validation_summary(
    staging: DataFrame,
    facts: DataFrame,
    totals: overview.MaterializedTotals | None = None,
) -> DataFrame:
    """Return nine metrics as strings, covering staging-to-fact reconciliation and staging statistics."""
    stats_df = overview.summary_metrics(totals or staging).select(
        "*",
        facts.agg(count("*")).scalar().alias("facts"),
        profiling.duplicate_key_count(staging, KEY).scalar().alias("duplicates"),
    )
    staging_count = col("count")
    fact_count = col("facts")
    # The labels that report consumers expect, in display order.
    metrics = {
        "Count staging": staging_count,
        "Count fact": fact_count,
        "Difference (stg - fact)": staging_count - fact_count,
        "Ratio staging/fact": measures.formatted(
            try_divide(staging_count, fact_count), 2
        ),
        "Date range": measures.formatted_range(col("first_day"), col("last_day")),
        "Duplicate incident_id count": col("duplicates"),
        "Average units per incident": measures.formatted(col("avg_units"), 2),
        "Median loss per incident": measures.formatted(
            col("median_loss"), 2, prefix="$"
        ),
        "Injury rate in incidents": measures.formatted(
            measures.percent(col("injured"), staging_count), 1, suffix="%"
        ),
    }
    return stats_df.select(
        explode_records(
            {"position": position, "metric": metric, "value": value.cast("string")}
            for position, (metric, value) in enumerate(metrics.items(), start=1)
        )
    )


def _aggregate_table_builders(
    staging: DataFrame, facts: DataFrame
) -> list[Callable[[], dict[str, DataFrame]]]:
    """Return builders for the report and chart tables that share aggregates. Each returns tables keyed by folder name."""
    totals = overview.MaterializedTotals(staging)

    def build_monthly() -> dict[str, DataFrame]:
        monthly_df = number_rows(
            overview.monthly_trend(totals), [asc_nulls_last("month")], "position"
        )
        return {
            "temporal_analysis": monthly_df,
            "chart_months": monthly_df.select("month", "incidents"),
        }

    def build_geo() -> dict[str, DataFrame]:
        ranked_df = overview.neighborhood_stats(totals)
        top_df = ranked_df.where(col("position") <= overview.TOP_NEIGHBORHOODS)
        return {
            "geographic_statistics": ranked_df,
            "chart_neighborhoods": top_df.drop("avg_loss", "total_injuries"),
        }

    def build_severity() -> dict[str, DataFrame]:
        severity_df = materialize(overview.severity_distribution(totals), "severity")
        return {
            "severity_levels": severity_df,
            "chart_severity": severity_df.drop("position"),
        }

    def build_patterns() -> dict[str, DataFrame]:
        return {
            "top_battalions": overview.top_values(totals, "battalion"),
            "top_districts": overview.top_values(totals, "supervisor_district"),
            "chart_hours": overview.hourly_pattern(totals).orderBy(
                asc_nulls_last("hour")
            ),
            "chart_weekdays": overview.weekday_pattern(totals),
        }

    return [
        lambda: {"summary": validation_summary(staging, facts, totals)},
        build_monthly,
        build_geo,
        build_severity,
        build_patterns,
    ]


@scratch_scope()
def export_report(staging: DataFrame, facts: DataFrame, output: ExportFolder) -> None:
    """Write the seven report tables and the six ``chart_`` tables, overwriting any existing report.

    Staging is scanned four times: for the shared aggregates, duplicate keys, column profile and scatter plot.
    """
    spark = staging.sparkSession

    def write(builder: Callable[[], dict[str, DataFrame]]) -> None:
        run_concurrently(
            spark, (partial(output.write, name, df) for name, df in builder().items())
        )

    run_concurrently(
        spark,
        [
            lambda: run_concurrently(
                spark,
                (
                    partial(write, builder)
                    for builder in _aggregate_table_builders(staging, facts)
                ),
            ),
            lambda: output.write(
                "nulls", profiling.column_profile(staging).orderBy("position")
            ),
            lambda: output.write(
                "chart_units_loss", overview.units_loss_points(staging)
            ),
        ],
    )


def write_warehouse_report(warehouse: Warehouse, output: ExportFolder) -> None:
    """Write the report for a warehouse's staging and fact tables."""
    export_report(warehouse.read(STAGING_TABLE), warehouse.read(FACT_TABLE), output)
