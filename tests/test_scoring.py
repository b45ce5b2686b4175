"""Test that blockwise class scoring matches brute-force scoring of every sample against every class."""

import random
from itertools import product

from emberlake.models import scoring
from tests.building import records, table


def test_predicts_highest_scoring_class_across_blocks(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(scoring, "CLASSES_PER_BLOCK", 4)
    monkeypatch.setattr(scoring, "CASES_PER_SLICE", 50)
    rng = random.Random(5)
    # Narrow score ranges produce many ties. Features ending in 7 are unseen: no class has a weight for them.
    base_scores = {label: rng.randint(-5, -1) for label in range(30)}
    weights = {
        (label, f"{feature_group}{rng.randrange(7)}"): rng.randint(1, 3)
        for label in base_scores
        for feature_group in "aabc"
    }
    samples = [
        *product(
            *(
                [f"{feature_group}{value}" for value in range(8)]
                for feature_group in "abc"
            )
        ),
        ("b1",),
        (),
    ]

    def predict_brute_force(sample: tuple) -> int:
        return max(
            base_scores,
            key=lambda label: (
                base_scores[label]
                + sum(weights.get((label, feature), 0) for feature in sample),
                label,
            ),
        )

    predictions_df = scoring.predict_classes(
        table(
            spark, {"traits": "array<string>"}, [(list(sample),) for sample in samples]
        ),
        table(spark, {"label": "bigint", "base": "bigint"}, base_scores.items()),
        table(
            spark,
            {
                "label": "bigint",
                "aspect": "string",
                "trait": "string",
                "gain": "bigint",
            },
            [
                (label, feature[0], feature, weight)
                for (label, feature), weight in weights.items()
            ],
        ),
    )
    known_features = {feature for _, feature in weights}
    expected = [
        (sample, predict_brute_force(sample))
        for sample in samples
        if known_features.intersection(sample)
    ]
    assert sorted(
        (tuple(row["traits"]), row["label"]) for row in records(predictions_df)
    ) == sorted(expected)
