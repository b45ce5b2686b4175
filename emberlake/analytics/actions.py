"""Association rules for actions that crews take in the same incident."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from emberlake.operators.joins import lookup_join
from emberlake.runtime.scratch import materialize


def association_rules(staging: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for each ordered pair of actions that co-occur in an incident.

    Pairs are generated within each incident's short action list, once per distinct list. Pairing an action
    with itself gives its own frequency, so a single aggregation yields every count.
    """
    itemsets = (
        staging.groupBy("actions_taken")
        .count()
        .selectExpr("array_distinct(actions_taken) AS actions", "count")
    )
    pairs = itemsets.withColumn("action", explode("actions")).withColumn(
        "other_action", explode("actions")
    )
    counts = materialize(
        pairs.groupBy("action", "other_action").agg(F.sum("count").alias("together")),
        "action_pairs",
    )
    action_counts = counts.where("action = other_action").select("action", "together")
    rules = counts.where("action != other_action")
    for action_col in ("action", "other_action"):
        rules = lookup_join(
            rules, action_counts.toDF(action_col, f"with_{action_col}"), [action_col]
        )
    total_incidents = staging.agg(count("*")).scalar()
    confidence = col("together") / col("with_action")
    expected_count = col("with_action") * (col("with_other_action") / total_incidents)
    return rules.select(
        "action",
        "other_action",
        "together",
        (col("together") / total_incidents).alias("support"),
        confidence.alias("confidence"),
        (col("together") / expected_count).alias("lift"),
    )
