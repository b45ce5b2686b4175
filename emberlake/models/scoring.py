"""Find the exact top-scoring class for each case (a set of feature values) without a case-by-class cross join.

A class's score is its base plus a gain for each matching feature value. Classes are split into blocks by their score
upper bound (``ceiling``). Every case is scored against the first block; other blocks are pruned if their upper bound
is below the case's best score so far. A task scores one tile at a time: a block of classes against a slice of cases.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from emberlake.operators.joins import lookup_join
from emberlake.operators.ranking import number_rows
from emberlake.runtime.scratch import materialize

# These limit memory use per tile and do not affect the result.
CLASSES_PER_BLOCK = 256
CASES_PER_SLICE = 4096


def predict_classes(
    cases: DataFrame, base_scores: DataFrame, gains: DataFrame
) -> DataFrame:
    """Return ``traits`` and the top-scoring ``label`` for each case that shares a feature value with any class.

    ``cases`` holds distinct ``traits`` arrays, with at most one value per feature. ``base_scores`` has a ``base``
    per ``label``, and ``gains`` a positive ``gain`` per ``label``, ``aspect`` and ``trait``. Labels, base scores and
    gains are integers, and ties go to the highest label. All three DataFrames are read multiple times.
    """
    max_feature_gains = gains.groupBy("label", "aspect").agg(
        F.max("gain").alias("gain")
    )
    max_class_gains = max_feature_gains.groupBy("label").agg(
        F.sum("gain").alias("reach")
    )
    upper_bounds = base_scores.join(max_class_gains, "label").selectExpr(
        "label", "base", "base + reach AS ceiling"
    )
    ranked = number_rows(upper_bounds, [desc("ceiling"), "label"], "rank", start=0)
    classes = ranked.withColumn("block", expr(f"rank div {CLASSES_PER_BLOCK}"))
    block_gains = lookup_join(gains, classes, ["label"]).select(
        "block", "trait", "label", "base", "gain"
    )
    weights = materialize(block_gains, "evidence")

    first_pass = cases.withColumn("block", lit(0).cast("long"))
    best = materialize(
        _best_class_per_block(first_pass, weights.where("block = 0"), cases.count()),
        "leaders",
    )
    remaining_blocks = (
        classes.where("block > 0")
        .groupBy("block")
        .agg(F.max("ceiling").alias("ceiling"))
    )
    can_improve = expr("score IS NULL OR score <= ceiling")
    unresolved = best.withColumn(
        "ceiling", remaining_blocks.agg(F.max("ceiling")).scalar()
    )
    unresolved = unresolved.where(col("ceiling").isNotNull() & can_improve).select(
        "traits", "score"
    )
    if unresolved_count := unresolved.count():
        second_pass = unresolved.join(broadcast(remaining_blocks), can_improve).select(
            "traits", "block"
        )
        best = best.unionByName(
            _best_class_per_block(
                second_pass, weights.where("block > 0"), unresolved_count
            )
        )

    best_matches = (
        best.dropna()
        .groupBy("traits")
        .agg(F.max(struct("score", "label")).alias("best"))
    )
    # Among classes with no matching feature value, only the one with the highest base score can rank first.
    best_by_base = base_scores.agg(
        F.max(struct(col("base").alias("score"), "label"))
    ).scalar()
    return best_matches.select(
        "traits", greatest("best", best_by_base)["label"].alias("label")
    )


def _best_class_per_block(
    cases: DataFrame, weights: DataFrame, cases_per_block: int
) -> DataFrame:
    """Return ``score`` and ``label`` of the best class in each case's ``block`` sharing a feature value, or nulls."""

    def score_tile(tile: pa.Table, tile_weights: pa.Table) -> pa.Table:
        if not tile_weights.num_rows:
            nulls = pa.nulls(tile.num_rows, pa.int64())
            return pa.table({"traits": tile["traits"], "score": nulls, "label": nulls})
        labels, first_idx, col_idx = np.unique(
            tile_weights["label"].to_numpy(), return_index=True, return_inverse=True
        )
        vocab = pc.unique(tile_weights["trait"])
        # The last row stays zero, for feature values outside this block's vocabulary.
        gains = np.zeros((len(vocab) + 1, len(labels)), np.int64)
        gains[pc.index_in(tile_weights["trait"], vocab).to_numpy(), col_idx] = (
            tile_weights["gain"].to_numpy()
        )

        vocab_idx = (
            pc.index_in(pc.list_flatten(tile["traits"]), vocab)
            .fill_null(len(vocab))
            .to_numpy()
        )
        lengths = pc.list_value_length(tile["traits"]).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        gain_sums = np.zeros((tile.num_rows, len(labels)), np.int64)
        for index in range(lengths.max()):
            gain_sums += gains[
                np.where(
                    index < lengths,
                    vocab_idx.take(offsets + index, mode="clip"),
                    len(vocab),
                )
            ]

        scores = np.where(
            gain_sums > 0,
            gain_sums + tile_weights["base"].to_numpy()[first_idx],
            np.iinfo(np.int64).min,
        )
        best_labels = labels[::-1][scores[:, ::-1].argmax(axis=1)]
        is_unmatched = ~gain_sums.any(axis=1)
        score, label = (
            pa.array(values, mask=is_unmatched)
            for values in (scores.max(axis=1), best_labels)
        )
        return pa.table({"traits": tile["traits"], "score": score, "label": label})

    num_slices = max(1, ceil(cases_per_block / CASES_PER_SLICE))
    tile_id = (
        col("block") * num_slices + pmod(xxhash64("traits"), lit(num_slices))
    ).alias("tile")
    tile_features = cases.select(
        tile_id, "block", explode("traits").alias("trait")
    ).distinct()
    matched_weights = lookup_join(
        tile_features, weights, ["block", "trait"], "inner"
    ).drop("block")
    tiles = (
        cases.select(tile_id, "traits")
        .groupBy("tile")
        .cogroup(matched_weights.groupBy("tile"))
    )
    return tiles.applyInArrow(
        score_tile, "traits array<string>, score bigint, label bigint"
    )
