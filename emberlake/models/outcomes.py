"""Predict an incident's injury risk, loss and situation from earlier incidents.

Training rows with identical features are first aggregated into one weighted example. Target statistics for each
feature value are then stored in a lookup table and joined to the rows, so feature and class cardinality is unbounded.
The regressions are fitted on these target encodings, with one coefficient per feature.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    log1p,
    max_by,
    rint,
    sha2,
    struct,
    to_json,
    unhex,
    zeroifnull,
)

from emberlake.functions.measures import injured
from emberlake.models import features
from emberlake.models.features import TRAINING_CUTOFF_DATE
from emberlake.models.scoring import predict_classes
from emberlake.operators.joins import lookup_join
from emberlake.operators.ranking import number_rows
from emberlake.runtime.scratch import materialize
from emberlake.schemas import KEY

RISK_FEATURES = ("situation", "watch", "crossing")
LOSS_FEATURES = ("situation", "first_action", "watch", "battalion", "burned", "injured")
SITUATION_FEATURES = (
    "first_action",
    "second_action",
    "last_action",
    "units",
    "loss",
    "burned",
    "injured",
    "quarter",
)

# Pseudo-count that shrinks each feature value to the global mean. It stabilises rare values; more data weakens it.
PRIOR_INCIDENTS = 2.0

_SMOOTHING = 0.5
# Log-odds are summed as fixed-point integers at this scale, so that row order cannot affect tie-breaking.
_FIXED_POINT_SCALE = 2.0**48


def _log_units() -> Column:
    return log1p(features.units()).alias("size")


def _build_training_examples(
    df: DataFrame, group_cols: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the training (``known``) rows into a materialized table of weighted examples."""
    examples = (
        df.where("known")
        .groupBy(*group_cols)
        .agg(count("*").alias("weight"), *aggregates)
    )
    return materialize(examples, "examples")


def _aggregate_by_feature_value(
    examples: DataFrame, agg_expr: str, *keys: str
) -> DataFrame:
    """Materialize ``agg_expr`` as ``value``, grouped by feature value (``trait``) and any additional ``keys``."""
    exploded = examples.withColumn("trait", explode("traits"))
    return materialize(
        exploded.groupBy("trait", *keys).agg(
            expr(agg_expr).cast("double").alias("value")
        ),
        "traits",
    )


def _with_encoded_values(
    df: DataFrame, encodings: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Add a ``values`` array with the encoding of each feature value, defaulting to 0 for unseen values."""
    join_keys = encodings.drop("value").columns
    encoded_cols = [f"{feature}_value" for feature in feature_names]
    encoded = df
    for index, name in enumerate(encoded_cols):
        key_expr = {"trait": col("traits")[index]}
        joined = lookup_join(
            encoded.withColumns(key_expr),
            encodings,
            join_keys,
            keys_as_in=df.withColumns(key_expr),
        )
        encoded = joined.withColumnRenamed("value", name)
    return encoded.select(
        *df.columns, array(*map(zeroifnull, encoded_cols)).alias("values")
    )


def _with_features(
    df: DataFrame, encodings: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    feature_vector = array_to_vector(array_append("values", col("size")))
    return _with_encoded_values(df, encodings, feature_names).withColumn(
        "features", feature_vector
    )


def injury_risk(
    staging: DataFrame, learn_before: str = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Predict the injury probability of each incident on or after ``learn_before`` using logistic regression."""
    is_training = features.before(learn_before).alias("known")
    valid = staging.where("incident_datetime IS NOT NULL")
    df = valid.select(
        KEY,
        injured().alias("injured"),
        features.traits(RISK_FEATURES),
        _log_units(),
        is_training,
    )
    examples = _build_training_examples(
        df, ["traits", "size"], avg(col("injured").cast("double")).alias("label")
    )
    holdout = df.where("NOT known")
    incident_count, rate = examples.selectExpr(
        "sum(weight)", "sum(weight * label) / sum(weight)"
    ).first()
    if rate in (None, 0, 1):
        return holdout.select(KEY, "injured", lit(rate).cast("double").alias("risk"))

    # Scale the prior by the label variance, which approximates one incident's Fisher information about the log-odds.
    prior = PRIOR_INCIDENTS / (rate * (1 - rate))
    positives_sql = f"sum(weight * label) / {rate}D"
    negatives_sql = f"sum(weight * (1 - label)) / {1 - rate}D"
    encodings = _aggregate_by_feature_value(
        examples, f"ln(({positives_sql} + {prior}D) / ({negatives_sql} + {prior}D))"
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", tol=1e-3
    )
    model = regression.setRegParam(prior / incident_count).fit(
        _with_features(examples, encodings, RISK_FEATURES)
    )
    predictions = model.transform(_with_features(holdout, encodings, RISK_FEATURES))
    return predictions.select(KEY, "injured", col("prediction").alias("risk"))


def estimate_losses(
    staging: DataFrame, learn_before: str = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Estimate the typical loss, given that a loss occurred, for each incident outside the training set.

    Fits a ridge regression on the log of earlier positive losses, solved in one pass by normal equations.
    """
    is_training = (features.before(learn_before) & (col("property_loss") > 0)).alias(
        "known"
    )
    df = staging.select(
        KEY, "property_loss", features.traits(LOSS_FEATURES), _log_units(), is_training
    )
    examples = _build_training_examples(
        df, ["traits", "size"], avg(ln("property_loss")).alias("label")
    )
    holdout = df.where("NOT known")
    summary = examples.selectExpr(
        "sum(weight)", "sum(weight * label) / sum(weight)", "min(label)", "max(label)"
    )
    incident_count, mean, min_label, max_label = summary.first()
    if not incident_count or max_label - min_label < 1e-6:
        return holdout.select(
            KEY, "property_loss", exp(lit(min_label)).alias("estimated_loss")
        )

    encodings = _aggregate_by_feature_value(
        examples,
        f"sum(weight * (label - {mean}D)) / (sum(weight) + {PRIOR_INCIDENTS}D)",
    )
    ridge = LinearRegression(
        weightCol="weight", regParam=PRIOR_INCIDENTS / incident_count, solver="normal"
    )
    model = ridge.fit(_with_features(examples, encodings, LOSS_FEATURES))
    predictions = model.transform(_with_features(holdout, encodings, LOSS_FEATURES))
    clipped_prediction = least(greatest("prediction", lit(min_label)), lit(max_label))
    return predictions.select(
        KEY, "property_loss", exp(clipped_prediction).alias("estimated_loss")
    )


def suggest_situations(
    staging: DataFrame, learn_before: str = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Predict the situation of each incident outside the training set using naive Bayes on actions and outcome.

    Every situation seen in training is a candidate, and ties go to the name that sorts last. An incident
    with only unseen feature values falls back to the most frequent situation.
    """
    situation = col("prime_situation")
    is_training = (features.before(learn_before) & situation.isNotNull()).alias("known")
    df = staging.select(
        KEY, situation, features.traits(SITUATION_FEATURES), is_training
    )
    counts = _aggregate_by_feature_value(
        df.where("known"), "count(*)", "prime_situation"
    )
    totals = number_rows(
        counts.groupBy(situation).agg(F.sum("value").alias("total")),
        [situation],
        "label",
    )

    # A situation's log-odds are a base score that assumes no matches, plus a gain per matching feature value.
    smoothed_total = (
        col("total") + _SMOOTHING * counts.select("trait").distinct().count()
    )
    base = _to_fixed_point(
        ln("total") + len(SITUATION_FEATURES) * ln(_SMOOTHING / smoothed_total)
    ).alias("base")
    gain = _to_fixed_point(log1p(col("value") / _SMOOTHING)).alias("gain")
    labelled = lookup_join(counts, totals, ["prime_situation"])
    gains = materialize(
        labelled.select("label", features.extract_feature_name("trait"), "trait", gain),
        "gains",
    )

    holdout = df.where("NOT known")
    cases = materialize(holdout.select("traits").distinct(), "cases")
    best_labels = materialize(
        predict_classes(cases, totals.select("label", base), gains), "best"
    )
    # Join on a hash: ``traits`` compresses so well that a large table could look small enough to broadcast.
    digest = unhex(sha2(to_json("traits"), 256)).alias("digest")
    predictions = lookup_join(best_labels, totals, ["label"]).select(
        digest, situation.alias("winner")
    )
    majority_class = totals.agg(max_by(situation, struct("total", situation))).scalar()
    joined = lookup_join(
        holdout.select(KEY, situation, digest),
        materialize(predictions, "winners"),
        ["digest"],
    )
    return joined.select(
        KEY, situation, coalesce("winner", majority_class).alias("suggested_situation")
    )


def _to_fixed_point(log_odds: Column) -> Column:
    return rint(log_odds * _FIXED_POINT_SCALE).cast("long")
