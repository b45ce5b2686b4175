"""Expressions for classifying incidents and formatting report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    try_divide,
    when,
)

# Severity levels and the inclusive property loss thresholds for Medium and High.
SEVERITY_LEVELS = ("No losses", "Low", "Medium", "High")
MEDIUM_LOSS_FROM = 1_000
HIGH_LOSS_FROM = 10_000

NOT_AVAILABLE = "N/A"


def severity_level(loss: Column) -> Column:
    """Map a property loss to its severity level. Negative losses are classified as Low."""
    no_loss, low, medium, high = SEVERITY_LEVELS
    lower_levels = (
        when(loss == 0, no_loss)
        .when(loss < MEDIUM_LOSS_FROM, low)
        .when(loss < HIGH_LOSS_FROM, medium)
    )
    return lower_levels.otherwise(high)


def injured() -> Column:
    """Check whether a civilian or firefighter was injured. Fatalities are counted separately."""
    return (col("civilian_injuries") > 0) | (col("firefighter_injuries") > 0)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if ``denominator`` is 0.

    Multiplying before dividing avoids floating-point error on exact rounding ties.
    """
    return try_divide(numerator * 100, denominator)


def formatted(
    value: Column, decimals: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format a number with fixed decimal places, rounding half away from zero. Nulls become ``N/A``."""
    number_str = format_string(
        f"%.{decimals}f", F.round(value.cast("double"), decimals)
    )
    return when(value.isNull(), NOT_AVAILABLE).otherwise(
        concat(lit(prefix), number_str, lit(suffix))
    )


def formatted_range(start: Column, end: Column) -> Column:
    """Format a range as ``<start> to <end>``, or ``N/A`` if either bound is null."""
    return coalesce(
        concat(start.cast("string"), lit(" to "), end.cast("string")),
        lit(NOT_AVAILABLE),
    )
