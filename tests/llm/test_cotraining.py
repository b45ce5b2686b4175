"""Tests for co-training, evaluated on unlabelled documents. The spam documents are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, expr

from emberlake.llm.calibration import Calibration, calibrate
from emberlake.llm.cotraining import (
    classify_quality,
    cotrain,
    extract_document_features,
)
from emberlake.runtime.scratch import materialize
from tests.building import collect_as_map, records, table
from tests.llm.texts import make_conflicting_columns, documents, prose

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def page(doc_id: int) -> tuple:
    """Build a document row. Every third is spam with a normal title; IDs from 150 up belong to unlabelled sites."""
    is_spam = doc_id % 3 == 0
    rng = random.Random(doc_id)
    body = (
        " ".join(rng.choices(["BUY!!", "NOW!!", "$$$"], k=200))
        if is_spam
        else " ".join(prose(doc_id, 200).split())
    )
    site = f"{'old' if doc_id < 150 else 'new'}-{'shop' if is_spam else 'journal'}"
    return doc_id, f"welcome\n{body[:700]}", "en", site


def test_content_pseudo_labels_improve_metadata_view_on_unlabelled_sites(spark):
    features_df = extract_document_features(
        documents(spark, map(page, range(600))), ["source"]
    )
    training_df = materialize(
        features_df.withColumn("label", expr("IF(id < 150, int(id % 3 != 0), NULL)")),
        "traits",
    )

    def compute_accuracy(classifier, score_column: str) -> float:
        scores = collect_as_map(
            classifier.score(training_df.where("id >= 150")), "id", score_column
        )
        return sum(
            (score >= 0.5) == (doc_id % 3 != 0) for doc_id, score in scores.items()
        ) / len(scores)

    baseline = cotrain(training_df, exchanges=0)
    cotrained = cotrain(training_df, exchanges=2)
    assert compute_accuracy(baseline, "metadata_score") < 0.7
    assert (
        compute_accuracy(cotrained, "metadata_score")
        == compute_accuracy(cotrained, "score")
        == 1
    )
    assert all(300 < counts["metadata"] <= 450 for counts in cotrained.pseudo_labels)
    assert (
        cotrained.pseudo_labels[0]["content"]
        == 0
        < cotrained.pseudo_labels[1]["content"]
    )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (900, None),
        (901, ""),
        (902, prose(1, 200_000)),
        (None, "nameless"),
        *[(903, "twice")] * 2,
    ]
    labels = [(n, int(n % 3 != 0)) for n in range(60)] + [
        (1, 0),
        (2, 1),
        (None, 1),
        (900, None),
        (901, 7),
        (5_000, 1),
    ]
    docs_df = documents(
        spark,
        [*map(page, range(60)), *edge_cases],
        **make_conflicting_columns("id", "label", "content", "score"),
    )
    scored_rows = records(
        classify_quality(docs_df, table(spark, LABELS_SCHEMA, labels))
    )
    assert len(scored_rows) == 66 and all(0 < row["score"] < 1 for row in scored_rows)
    assert len({row["score"] for row in scored_rows if row["doc_id"] == 903}) == 1


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), ([(1, "a"), (2, "b")], [(1, 1)])]
)
def test_scores_default_to_half_when_a_label_class_is_missing(spark, rows, labels):
    scored_df = classify_quality(
        documents(spark, rows), table(spark, LABELS_SCHEMA, labels)
    )
    assert collect_as_map(scored_df, "doc_id", "score") == {
        doc_id: 0.5 for doc_id, _ in rows
    }


def test_calibration_recovers_true_log_odds(spark):
    random_df = spark.range(50_000).selectExpr(
        "randn(1) AS x", "randn(200) AS y", "rand(300) AS luck"
    )
    labelled_df = random_df.selectExpr(
        "x", "y", "int(luck < 1 / (1 + exp(1 - 2 * x + 0.5 * y))) AS label"
    )
    fitted = calibrate(
        labelled_df, [col("x"), col("y")], Calibration(0, (0, 0)), step=0.1
    )
    assert [fitted.intercept, *fitted.slopes] == pytest.approx([-1, 2, -0.5], abs=0.06)
