"""Incident volume over time, by battalion, neighborhood and station.

The ``Window`` specs here run over daily or monthly aggregates, so partition size is bounded by the date range
rather than the number of incidents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    map_from_entries,
    max_by,
    month,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
    year,
    zeroifnull,
)

from emberlake.analytics.response import with_call_times
from emberlake.operators.ordered import OrderedGroups, sum_before
from emberlake.operators.reshape import explode_records

HOURS_PER_WEEK = 168
# Incident records have no end time, so calls without a valid ``closed_at`` are assumed to last this long.
BUSY_MINUTES = 30

BASELINE_DAYS = 28
MIN_BASELINE = 2
SURGE_FACTOR = 3


def _filter_timed_incidents(staging_df: DataFrame, *required_cols: str) -> DataFrame:
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in ("incident_datetime", *required_cols)
    )
    return staging_df.where(not_null_filter).withColumn(
        "day", col("incident_datetime").cast("date")
    )


def battalion_week_grid(staging_df: DataFrame) -> DataFrame:
    """Return each battalion's incident count and share for all 168 hours of the week (weekday 1 is Monday)."""
    hour_of_week = weekday("day") * 24 + hour("incident_datetime")
    hourly_df = (
        _filter_timed_incidents(staging_df)
        .groupBy("battalion", hour_of_week.alias("slot"))
        .count()
    )
    by_battalion_df = hourly_df.groupBy("battalion").agg(
        map_from_entries(collect_list(struct("slot", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    )
    slot = col("slot")
    incident_count = zeroifnull(col("counts")[slot])
    return by_battalion_df.withColumn(
        "slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).select(
        "battalion",
        (floor(slot / 24) + 1).cast("int").alias("weekday"),
        (slot % 24).alias("hour"),
        incident_count.alias("incidents"),
        (incident_count / col("total")).alias("share"),
    )


def neighborhood_monthly_change(staging_df: DataFrame) -> DataFrame:
    """Return monthly incident counts per neighborhood with prior-month, year-over-year and year-to-date metrics."""
    monthly_df = (
        _filter_timed_incidents(staging_df, "neighborhood_district")
        .groupBy("neighborhood_district", trunc("day", "month").alias("month"))
        .agg(count("*").alias("incidents"))
    )
    month_window = Window.partitionBy("neighborhood_district").orderBy(
        year("month") * 12 + month("month")
    )
    ytd_window = Window.partitionBy("neighborhood_district", year("month")).orderBy(
        "month"
    )

    def lag_incidents(months: int) -> Column:
        return coalesce(
            F.sum("incidents").over(month_window.rangeBetween(-months, -months)), lit(0)
        )

    return monthly_df.withColumns(
        {"month_before": lag_incidents(1), "year_before": lag_incidents(12)}
    ).withColumns(
        {
            "yearly_change": try_divide(
                col("incidents") - col("year_before"), "year_before"
            ),
            "year_to_date": F.sum("incidents").over(ytd_window),
        }
    )


def station_rolling_load(staging_df: DataFrame) -> DataFrame:
    """Return daily incident counts per station with rolling totals over 7 and 28 calendar days."""
    daily_df = (
        _filter_timed_incidents(staging_df, "station_area")
        .groupBy("station_area", "day")
        .agg(
            count("*").alias("incidents"),
            F.sum("number_units_responding").alias("units"),
        )
    )
    day_window = Window.partitionBy("station_area").orderBy(unix_date("day"))

    def rolling_sum(col_name: str, days: int) -> Column:
        return (
            F.sum(col_name)
            .over(day_window.rangeBetween(1 - days, 0))
            .alias(f"{col_name}_{days}d")
        )

    rolling_cols = (
        rolling_sum("incidents", 7),
        rolling_sum("incidents", 28),
        rolling_sum("units", 7),
    )
    return daily_df.select("station_area", "day", "incidents", *rolling_cols)


def station_call_overlap(
    staging_df: DataFrame, call_times_df: DataFrame, busy_minutes: int = BUSY_MINUTES
) -> DataFrame:
    """Compute each station's peak concurrency and the number of calls that started while another was open.

    A high overlap share means that neighboring stations often have to provide cover. A sweep line avoids a
    self-join: each call adds 1 to a running total when it starts and subtracts 1 when it closes. Calls without a
    valid closing time are assumed to last ``busy_minutes``.
    """
    start = col("incident_datetime")
    end = coalesce("closed_at", start + make_dt_interval(mins=lit(busy_minutes)))
    events = explode_records(
        [{"at": start, "calls": 1, "change": 1}, {"at": end, "calls": 0, "change": -1}]
    )
    deltas_df = (
        with_call_times(
            _filter_timed_incidents(staging_df, "station_area"), call_times_df
        )
        .select("station_area", events)
        .groupBy("station_area", "at")
        .agg(F.sum("calls").alias("calls"), F.sum("change").alias("change"))
    )
    running_totals = OrderedGroups.of(deltas_df, ["station_area"], ["at"]).with_columns(
        before=sum_before(col("change"))
    )
    call_starts_df = running_totals.rows.where("calls > 0").withColumn(
        "open_calls", col("before") + col("change")
    )
    overlap_count = F.sum(when(col("open_calls") > 1, col("calls")).otherwise(0))
    return call_starts_df.groupBy("station_area").agg(
        F.sum("calls").alias("incidents"),
        overlap_count.alias("overlapping"),
        (overlap_count / F.sum("calls")).alias("overlap_share"),
        F.max("open_calls").alias("peak_calls"),
        max_by("at", struct("open_calls", "at")).alias("last_peak_at"),
    )


def daily_volume_alerts(staging_df: DataFrame) -> DataFrame:
    """Flag days with no records (``gap``) or more than three times the mean of the previous 28 days (``surge``).

    Each daily count is exploded to the later dates whose baseline includes it. This generates rows for empty days
    that have a baseline, without a calendar table or an unpartitioned window.
    """
    daily_df = _filter_timed_incidents(staging_df).groupBy("day").count()
    exploded_df = daily_df.selectExpr(
        "*", f"explode(sequence(0, {BASELINE_DAYS})) AS days_later"
    )
    totals_df = exploded_df.groupBy(date_add("day", "days_later").alias("day")).agg(
        expr("sum(IF(days_later = 0, count, 0)) AS incidents"),
        expr("sum(IF(days_later > 0, count, 0)) AS before"),
    )
    first_day, last_day = (
        daily_df.agg(agg_fn("day")).scalar() for agg_fn in (F.min, F.max)
    )
    incident_count = col("incidents")
    baseline_total = col("before")
    in_range = col("day").between(date_add(first_day, BASELINE_DAYS), last_day)
    is_eligible = in_range & (baseline_total >= MIN_BASELINE * BASELINE_DAYS)
    alert = when(incident_count == 0, "gap").when(
        incident_count * BASELINE_DAYS > baseline_total * SURGE_FACTOR, "surge"
    )
    alerts_df = totals_df.where(is_eligible & alert.isNotNull())
    return alerts_df.select(
        "day",
        alert.alias("alert"),
        incident_count,
        (baseline_total / BASELINE_DAYS).alias("baseline"),
    )
