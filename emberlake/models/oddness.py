"""Rank incidents by how anomalous they are for their situation, for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    log2,
    size,
    struct,
    transform,
    when,
)

from emberlake.models.features import magnitude_bucket, tidy
from emberlake.operators.joins import lookup_join
from emberlake.operators.ranking import number_rows
from emberlake.operators.reshape import explode_records
from emberlake.runtime.scratch import materialize
from emberlake.schemas import KEY

ANOMALY_FEATURES = ("actions", "units", "loss", "casualties")
# Pseudo-count for smoothing per-situation frequencies, so that rare situations fall back on the global frequencies.
PRIOR_INCIDENTS = 20

_FEATURE_VALUE_KEY = ("situation", "aspect", "value")


def _build_incident_profiles(staging: DataFrame) -> DataFrame:
    """Build each incident's ``profile``: its ``situation`` and an array of bucketed values per feature."""

    def bucket_sql(count_expr: str) -> str:
        return f"IF({count_expr} < 0, 'negative', string(ceil(2 * log2(double({count_expr}) + 1))))"

    actions = array_sort(array_distinct(transform("actions_taken", tidy)))
    loss = when(col("property_loss") < 0, "negative").otherwise(
        magnitude_bucket("property_loss").cast("string")
    )
    casualties = (
        bucket_sql(f"double(civilian_{kind}) + firefighter_{kind}")
        for kind in ("injuries", "fatalities")
    )
    profile = struct(
        coalesce(tidy(col("prime_situation")), lit("")).alias("situation"),
        when(size(actions) > 0, actions).otherwise(lit(["none"])).alias("actions"),
        expr(f"array({bucket_sql('number_units_responding')}) AS units"),
        array(loss).alias("loss"),
        expr(f"array(concat_ws('/', {', '.join(casualties)})) AS casualties"),
    )
    return staging.select(KEY, "prime_situation", profile.alias("profile"))


def _compute_surprisal(profiles: DataFrame, feature_values: DataFrame) -> DataFrame:
    """Compute the surprisal, in ``bits``, of each feature value given the situation."""
    counts = materialize(
        feature_values.groupBy(*_FEATURE_VALUE_KEY).agg(F.sum("count").alias("here")),
        "traits",
    )
    marginals = counts.groupBy("aspect", "value").agg(F.sum("here").alias("anywhere"))
    totals = profiles.groupBy("profile.situation").agg(F.sum("count").alias("peers"))
    joined = lookup_join(
        lookup_join(counts, marginals, ["aspect", "value"]),
        totals,
        ["situation"],
        keys_as_in=counts,
    )
    global_frequency = col("anywhere") / profiles.agg(F.sum("count")).scalar()
    # Leave-one-out estimate: exclude the incident itself from its situation's counts.
    probability = (col("here") - 1 + PRIOR_INCIDENTS * global_frequency) / (
        col("peers") - 1 + PRIOR_INCIDENTS
    )
    return joined.select(*_FEATURE_VALUE_KEY, (-log2(probability)).alias("bits"))


def _score_profiles(profiles: DataFrame) -> DataFrame:
    """Compute each profile's ``score`` and most anomalous feature (``oddest_aspect``) from the profile counts."""
    features = explode_records(
        {"aspect": name, "values": col("profile")[name]} for name in ANOMALY_FEATURES
    )
    exploded = profiles.select("*", "profile.situation", features).withColumn(
        "value", explode("values")
    )
    scored = lookup_join(
        exploded,
        materialize(_compute_surprisal(profiles, exploded), "surprises"),
        _FEATURE_VALUE_KEY,
    )
    feature_scores = scored.groupBy("profile", "aspect").agg(
        F.max("bits").alias("bits")
    )
    return feature_scores.groupBy("profile").agg(
        F.round(F.sum("bits"), 6).alias("score"),
        F.max(struct("bits", "aspect"))["aspect"].alias("oddest_aspect"),
    )


def rank_anomalous_incidents(staging: DataFrame) -> DataFrame:
    """Return every incident with its ``position`` (1 is the most anomalous), ``score`` and ``oddest_aspect``.

    The score sums the surprisal, in bits, of the actions, units, loss and casualties given the situation.
    With multiple actions, only the highest surprisal counts. Each distinct profile is scored once.
    """
    incidents = _build_incident_profiles(staging)
    profiles = materialize(incidents.groupBy("profile").count(), "profiles")
    scored = lookup_join(
        incidents, materialize(_score_profiles(profiles), "scores"), ["profile"]
    ).drop("profile")
    return number_rows(materialize(scored, "scored"), [desc("score"), KEY], "position")
