"""Encode incidents as categorical feature values (``traits``) such as ``situation=ROOM ALIGHT``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    hour,
    least,
    lit,
    log10,
    quarter,
    size,
    substring_index,
    trim,
    upper,
    when,
)

from emberlake.functions.measures import injured

TRAINING_CUTOFF_DATE = "2022-01-01"
HOURS_PER_TIME_BUCKET = 3


def before(cutoff_date: str) -> Column:
    """Return whether the incident timestamp is non-null and before ``cutoff_date``."""
    return (
        col("incident_datetime") < lit(cutoff_date).cast("timestamp_ntz")
    ).eqNullSafe(True)


def tidy(text: Column) -> Column:
    """Trim and upper-case text, since padding and case carry no signal for a model."""
    return upper(trim(text))


def units() -> Column:
    """Return the number of responding units, clipped to a plausible range."""
    return least(greatest(col("number_units_responding"), lit(0)), lit(20))


def magnitude_bucket(amount_col: str) -> Column:
    """Bucket an amount by half orders of magnitude. Null and non-positive amounts map to -1."""
    return when(col(amount_col) > 0, floor(2 * log10(col(amount_col) + 1))).otherwise(
        -1
    )


def _feature_expressions() -> dict[str, Column]:
    timestamp = col("incident_datetime")
    return {
        "situation": tidy(col("prime_situation")),
        "units": units(),
        "watch": floor(hour(timestamp) / HOURS_PER_TIME_BUCKET),
        "quarter": quarter(timestamp.cast("date")),
        "battalion": tidy(col("battalion")),
        "crossing": col("intersection_directions").isNotNull(),
        "first_action": tidy(get("actions_taken", 0)),
        "second_action": tidy(get("actions_taken", 1)),
        "last_action": tidy(
            when(size("actions_taken") > 2, element_at("actions_taken", -1))
        ),
        "loss": magnitude_bucket("property_loss"),
        "burned": col("acres_burned") > 0,
        "injured": injured(),
    }


def traits(names: Iterable[str]) -> Column:
    """Build the ``traits`` array of ``name=value`` strings for the named features. Null is its own category."""
    exprs = _feature_expressions()
    return array(
        *(concat_ws("=", lit(name), exprs[name].cast("string")) for name in names)
    ).alias("traits")


def extract_feature_name(feature_col: str) -> Column:
    """Extract the feature name from a column of ``name=value`` strings, aliased as ``aspect``."""
    return substring_index(feature_col, "=", 1).alias("aspect")
