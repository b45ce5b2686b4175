"""Sketches, samples and models: approximate results evaluated by error bounds or accuracy."""

from pyspark.sql import DataFrame, SparkSession

from emberlake.analytics import sketches
from emberlake.models import forecast, oddness, outcomes, standby, zones
from emberlake.operators.profiling import approx_column_profile
from emberlake.queries.workspace import (
    read_raw_extract,
    staged,
    read_staging_as_stored,
    stored,
)


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for each staging column."""
    return approx_column_profile(read_staging_as_stored(spark, folder))


def approx_loss_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail loss quantiles, overall and per battalion."""
    return sketches.loss_quantiles(staged(spark, folder))


def approx_frequent_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent addresses in the extract."""
    return sketches.frequent_addresses(read_raw_extract(spark, folder))


def approx_address_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly address sketches, and estimate distinct addresses at each rollup level from the sketches alone."""
    sketches_df = stored(
        sketches.ADDRESS_SUMMARY_TABLE,
        sketches.address_summaries(staged(spark, folder)),
    )
    return sketches.address_rollup(sketches_df)


def units_loss_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic stratified sample of 500 incidents per severity level."""
    return sketches.units_loss_sample(staged(spark, folder))


def injury_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict injury risk for the latest incidents with a model trained on earlier ones."""
    return outcomes.injury_risk(staged(spark, folder))


def loss_estimate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the typical loss for recent incidents and those without a recorded loss."""
    return outcomes.estimate_losses(staged(spark, folder))


def situation_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the situation for recent and unlabeled incidents."""
    return outcomes.suggest_situations(staged(spark, folder))


def battalion_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual monthly incident counts per battalion for 2022."""
    return forecast.battalion_forecast(staged(spark, folder))


def demand_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster incidents into twelve compact zones and return each incident's zone."""
    return zones.demand_zones(staged(spark, folder))


def station_median_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station area's optimal standby point as the geometric median of its incidents."""
    return standby.geometric_medians(staged(spark, folder))


def unusual_incident_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all incidents by anomaly score relative to their situation."""
    return oddness.rank_anomalous_incidents(staged(spark, folder))
