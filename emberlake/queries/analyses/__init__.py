"""Analyses of workload, losses, actions and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.analytics import actions, ignition, losses, response, star, workload
from emberlake.plans.report import ExportFolder
from emberlake.queries.workspace import read_call_times, read_raw_extract, facts, staged
from emberlake.runtime.scratch import scratch_folder
from emberlake.schemas import BATTALIONS, DIMENSIONS
from emberlake.sources import datasets


def star_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up incidents, loss and casualties by year, quarter and battalion, with subtotals."""
    return star.calendar_rollup(
        facts(spark, folder), datasets.read_dimension(spark, folder, BATTALIONS)
    )


def star_flat_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored star schema as a single denormalized table."""
    output = ExportFolder(scratch_folder(spark, "export"))
    dimensions = datasets.read_dimensions(spark, folder, *DIMENSIONS)
    output.write(star.FLAT_EXPORT, star.flat_facts(facts(spark, folder), dimensions))
    return output.read(spark, star.FLAT_EXPORT)


def battalion_week_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count incidents per battalion for each of the 168 hours of the week."""
    return workload.battalion_week_grid(staged(spark, folder))


def neighborhood_monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each neighborhood's monthly incident counts month over month and year over year."""
    return workload.neighborhood_monthly_change(staged(spark, folder))


def station_rolling_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's incident volume per day and over rolling 7-day and 28-day windows."""
    return workload.station_rolling_load(staged(spark, folder))


def station_call_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency of overlapping calls and the peak concurrent calls per station."""
    return workload.station_call_overlap(
        staged(spark, folder), read_call_times(spark, folder)
    )


def response_time_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report yearly first-unit response times, overall and by battalion, station area and neighborhood."""
    return response.response_times(
        staged(spark, folder), read_call_times(spark, folder)
    )


def daily_volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find days with no records or a spike in volume."""
    return workload.daily_volume_alerts(staged(spark, folder))


def loss_percentiles_by_situation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact loss percentiles for each situation."""
    return losses.percentiles_by_situation(staged(spark, folder))


def costliest_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three incidents by loss for each neighborhood and year."""
    return losses.costliest_incidents(staged(spark, folder))


def units_loss_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between loss and the number of responding units, overall and per battalion."""
    return losses.units_loss_correlation(staged(spark, folder))


def loss_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find losses that are high outliers for their situation."""
    return losses.outliers(staged(spark, folder))


def ignition_cause_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Compute incident count, loss and injury rate by ignition cause and factor from the raw extract."""
    return ignition.ignition_losses(read_raw_extract(spark, folder))


def action_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute association rules and their lift for co-occurring actions."""
    return actions.association_rules(staged(spark, folder))
