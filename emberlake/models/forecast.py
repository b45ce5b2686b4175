"""Forecast each battalion's monthly incident counts one year ahead.

A single battalion's monthly counts are too noisy to estimate seasonality or trend, so both are fitted on
brigade-wide daily totals. The brigade forecast is then allocated top-down to the battalions.

All recorded days are used, with exponentially decaying weights. A long gap is treated as missing data rather than
zero incidents, and the level may shift after it. Seasonality and trend are therefore fitted within each segment
(``spell``) between such gaps, and the level is estimated from the most recent days.
"""

from datetime import date
from math import tau

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    make_date,
    month,
    posexplode,
    sequence,
    sin,
    sqrt,
    stddev,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from emberlake.operators.joins import lookup_join
from emberlake.operators.ordered import OrderedGroups, previous, sum_before
from emberlake.runtime.scratch import materialize, scratch_scope

FORECAST_YEAR = 2022
SEASON_HARMONICS = 2
MIN_GAP_DAYS = 90
# Daily counts are clipped to this many standard deviations from the segment mean, plus a seasonal allowance.
OUTLIER_DEVIATIONS = 3.0
SEASONAL_AMPLITUDE = 0.5
# Weight of a year relative to the next: YEARLY_DECAY for seasonality, trend and shares, LEVEL_DECAY for the level.
YEARLY_DECAY = 0.85
LEVEL_DECAY = 0.25

_DAYS_PER_YEAR = 365.25
_PRIOR_INCIDENTS = 20.0
_MIN_SEASONAL_FACTOR = 0.1


def battalion_forecast(staging: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Return the ``forecast`` and actual ``incidents`` per battalion and month of ``year``, trained on prior years."""
    valid = staging.where("battalion IS NOT NULL AND incident_datetime IS NOT NULL")
    days = materialize(
        valid.groupBy(
            "battalion", col("incident_datetime").cast("date").alias("day")
        ).count(),
        "days",
    )
    history = days.where(F.year("day") < year)
    decayed = F.sum(col("count") * F.pow(lit(YEARLY_DECAY), year - F.year("day")))
    shares = (
        history.groupBy("battalion")
        .agg(decayed.alias("faded"))
        .withColumn("total", history.agg(decayed).scalar())
    )
    forecasts = shares.select(
        "*", posexplode(lit(_forecast_monthly_totals(history, year)))
    ).select(
        "battalion",
        make_date(lit(year), col("pos") + 1, lit(1)).alias("month"),
        F.round(col("faded") / col("total") * col("col"), 6).alias("forecast"),
    )
    actuals = days.where(F.year("day") == year).groupBy(
        "battalion", trunc("day", "month").alias("month")
    )
    joined = forecasts.join(
        actuals.agg(F.sum("count").alias("incidents")), ["battalion", "month"], "left"
    )
    return joined.select(
        "battalion", "month", zeroifnull("incidents").alias("incidents"), "forecast"
    )


@scratch_scope()
def _forecast_monthly_totals(history: DataFrame, year: int) -> list[float]:
    """Forecast the brigade-wide incident count for each month of ``year``."""
    observed = _observed_days(history)
    day_count, last_day = observed.agg(count("*"), F.max(unix_date("day"))).first()
    if not day_count:
        return [0.0] * 12
    offset_years = (unix_date("day") - last_day) / _DAYS_PER_YEAR
    multiplier = _fit_seasonal_trend(observed, day_count, offset_years)
    recency_weight = F.pow(lit(LEVEL_DECAY), -offset_years)
    level = observed.agg(
        F.sum(recency_weight * col("incidents")) / F.sum(recency_weight * multiplier)
    ).first()[0]
    year_start = date(year, 1, 1)
    next_year_start = date(year + 1, 1, 1)
    day_offsets = history.sparkSession.range(
        (next_year_start - year_start).days, numPartitions=1
    )
    horizon = day_offsets.select(
        date_add(lit(year_start), col("id").cast("int")).alias("day")
    )
    return [
        level * total
        for _, total in sorted(
            horizon.groupBy(month("day")).agg(F.sum(multiplier)).collect()
        )
    ]


def _observed_days(history: DataFrame) -> DataFrame:
    """Return clipped daily ``incidents`` outside long gaps, with segment mean (``usual``) and midpoint (``middle``)."""
    is_segment_start = coalesce(datediff("day", "day_before") > MIN_GAP_DAYS, lit(True))
    totals = (
        OrderedGroups.of(
            history.groupBy("day").agg(F.sum("count").alias("count")), [], ["day"]
        )
        .with_columns(day_before=previous(col("day")))
        .with_columns(starts_before=sum_before(is_segment_start.cast("int")))
    )
    fill_start = when(is_segment_start, col("day")).otherwise(date_add("day_before", 1))
    segment_id = (col("starts_before") + is_segment_start.cast("int")).alias("spell")
    spine = totals.rows.select(
        segment_id,
        "day",
        "count",
        explode(sequence(fill_start, "day")).alias("covered"),
    )
    days = materialize(
        spine.selectExpr(
            "spell", "covered AS day", "IF(covered = day, count, 0) AS count"
        ),
        "days",
    )
    segment_stats = days.groupBy("spell").agg(
        avg("count").alias("usual"), avg(unix_date("day")).alias("middle")
    )
    segment_mean = col("usual")
    max_deviation = (
        OUTLIER_DEVIATIONS * sqrt(segment_mean) + SEASONAL_AMPLITUDE * segment_mean + 1
    )
    clipped_count = least(
        greatest("count", segment_mean - max_deviation), segment_mean + max_deviation
    )
    return materialize(
        lookup_join(days, segment_stats, ["spell"]).withColumn(
            "incidents", clipped_count
        ),
        "observed",
    )


def _fit_seasonal_trend(
    observed: DataFrame, day_count: int, offset_years: Column
) -> Column:
    """Fit a weighted ridge regression on seasonality, weekday and trend, and return the daily level multiplier.

    Seasonality needs one year of data, and two to separate it from a trend. The trend is extrapolated for one year.
    """
    if day_count < 360:
        return lit(1.0)
    fourier_terms = [
        trig(tau * k * offset_years)
        for k in range(1, SEASON_HARMONICS + 1)
        for trig in (sin, cos)
    ]
    seasonal_terms = [
        *fourier_terms,
        *((F.weekday("day") == weekday).cast("double") for weekday in range(7)),
    ]
    trend_term = (
        (unix_date("day") - col("middle"))
        / _DAYS_PER_YEAR
        * float(day_count >= 2 * _DAYS_PER_YEAR)
    )
    examples = observed.select(
        array_to_vector(array(trend_term, *seasonal_terms)).alias("features"),
        (col("incidents") / col("usual")).alias("label"),
        (col("usual") * F.pow(lit(YEARLY_DECAY), -offset_years)).alias("weight"),
    )
    total_weight, label_stddev = examples.agg(F.sum("weight"), stddev("label")).first()
    if not label_stddev:
        return lit(1.0)
    ridge = LinearRegression(
        weightCol="weight",
        regParam=_PRIOR_INCIDENTS / total_weight,
        standardization=False,
    )
    model = ridge.setSolver("normal").fit(examples)
    trend_coef, *seasonal_coefs = map(float, model.coefficients)
    seasonal_factor = sum(
        (coef * term for coef, term in zip(seasonal_coefs, seasonal_terms)),
        lit(model.intercept),
    )
    # Limit the backward trend to the observed duration, so that gaps do not extend it.
    trend_years = least(
        greatest(offset_years, lit(-day_count / _DAYS_PER_YEAR)), lit(1.0)
    )
    return greatest(seasonal_factor, lit(_MIN_SEASONAL_FACTOR)) * exp(
        trend_coef * trend_years
    )
