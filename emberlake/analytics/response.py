"""First-unit response time metrics, computed from dispatch timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when, year

from emberlake.functions.times import MICROS_PER_SECOND, epoch_micros
from emberlake.operators.percentiles import histogram_percentiles
from emberlake.operators.reshape import explode_records
from emberlake.schemas import KEY

AREA_LEVELS = ("battalion", "station_area", "neighborhood_district")
PERCENTILES = {"median_seconds": 0.5, "p90_seconds": 0.9}
ON_TIME_SECONDS = 300
# Timestamps more than this many seconds after the alarm are late data entries and are treated as invalid.
PLAUSIBLE_SECONDS = 24 * 3600


def with_call_times(staging_df: DataFrame, call_times_df: DataFrame) -> DataFrame:
    """Add ``arrived_at`` and ``closed_at``. Each is null if missing or not within 24 hours after the alarm."""
    joined_df = staging_df.join(
        call_times_df.selectExpr(
            f"string(incident_id) AS {KEY}", "arrived_at", "closed_at"
        ),
        KEY,
        "left",
    )

    def null_if_out_of_range(col_name: str) -> Column:
        seconds = seconds_after_alarm(col_name)
        return when((seconds > 0) & (seconds <= PLAUSIBLE_SECONDS), col(col_name))

    return joined_df.withColumns(
        {name: null_if_out_of_range(name) for name in ("arrived_at", "closed_at")}
    )


def seconds_after_alarm(col_name: str) -> Column:
    """Return the wall-clock seconds from ``incident_datetime`` to the given timestamp column."""
    return (
        epoch_micros(col(col_name)) - epoch_micros(col("incident_datetime"))
    ) / MICROS_PER_SECOND


def response_times(
    staging_df: DataFrame,
    call_times_df: DataFrame,
    on_time_seconds: float = ON_TIME_SECONDS,
) -> DataFrame:
    """Compute the exact median and p90 response times and the on-time rate per year, overall and by area.

    Response times are pre-aggregated into a histogram, so no single task has to sort a full year of citywide rows.
    """
    incidents_df = with_call_times(
        staging_df.where("incident_datetime IS NOT NULL"), call_times_df
    )
    area_by_level = {
        "all": lit(None).cast("string"),
        **{level: col(level) for level in AREA_LEVELS},
    }
    durations_df = incidents_df.select(
        *AREA_LEVELS,
        year("incident_datetime").alias("year"),
        seconds_after_alarm("arrived_at").alias("seconds"),
    )
    exploded_levels = explode_records(
        {"level": level, "area": area} for level, area in area_by_level.items()
    )
    exploded_df = durations_df.select(exploded_levels, "year", "seconds")
    group_cols = ["level", "area", "year"]
    histogram_df = exploded_df.groupBy(*group_cols, "seconds").agg(
        count("*").alias("rows"), count("seconds").alias("count")
    )
    on_time_count = F.sum(
        when(col("seconds") <= on_time_seconds, col("count")).otherwise(0)
    )
    metrics_df = histogram_percentiles(
        histogram_df,
        group_cols,
        "seconds",
        PERCENTILES,
        F.sum("rows").alias("incidents"),
        try_divide(on_time_count, F.sum("count")).alias("on_time_share"),
    )
    return metrics_df.selectExpr(
        *group_cols, "incidents", "count AS measured", *PERCENTILES, "on_time_share"
    )
