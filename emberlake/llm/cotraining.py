"""Document quality classification using co-training (Blum and Mitchell, 1998).

Two linear classifiers use different feature views of a document (see ``quality_views``). In each round, both
pseudo-label the unlabelled documents they predict with high confidence, and each is retrained on the true labels plus
the *other* one's pseudo-labels. Some labels are held out to calibrate each view and weight the two in the final score.

Texts are read once. Each round aggregates the compact feature table over all documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from emberlake.functions.columns import column, literal_array
from emberlake.llm.calibration import Calibration, calibrate
from emberlake.llm.documents import get_valid_labels, text_or_empty, utf8_or_empty
from emberlake.llm.quality_views import (
    NUM_BINS,
    extract_content_features,
    extract_layout_features,
)
from emberlake.llm.tasks import annotate
from emberlake.runtime.scratch import release_materialized, materialize

CONTENT, METADATA = "content", "metadata"
TEACHER_VIEWS = {CONTENT: METADATA, METADATA: CONTENT}
# A view has one weight per feature. Binned features take the first indices, and metadata values are hashed to the rest.
NUM_FEATURES = 1_024
# L2 regularization strength, in units of documents.
RIDGE_PENALTY = 2.0
# One in this many labelled documents is held out of training for calibration.
CALIBRATION_FOLDS = 3

_FIRST_HASHED_FEATURE = NUM_BINS * len(extract_layout_features(b""))


@dataclass(frozen=True)
class ViewClassifier:
    """A least-squares classifier for one view, with its feature weights and score calibration."""

    view: str
    weights: Sequence[float]
    calibration: Calibration = Calibration(0.0, (2.0,))

    @property
    def evidence(self) -> Column:
        """The uncalibrated score: the sum of the weights of a row's active features."""
        weights = literal_array(self.weights, "double")
        return aggregate(self.view, lit(0.0), lambda acc, index: acc + weights[index])

    @property
    def log_odds(self) -> Column:
        """The calibrated log-odds that a row is high quality."""
        return self.calibration.log_odds(self.evidence)


@dataclass(frozen=True)
class QualityClassifier:
    """A co-trained model: both view classifiers, their ``blend``, and pseudo-label counts per round and view."""

    views: Mapping[str, ViewClassifier]
    blend: Calibration
    pseudo_labels: Sequence[Mapping[str, int]]

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``id``, quality probability ``score`` and per-view scores for ``extract_document_features`` rows."""
        score = self.blend.probability(
            *(classifier.log_odds for classifier in self.views.values())
        )
        view_scores = (
            c.calibration.probability(c.evidence).alias(f"{view}_score")
            for view, c in self.views.items()
        )
        return features.select("id", score.alias("score"), *view_scores)


def extract_document_features(
    docs: DataFrame,
    metadata_columns: Sequence[str],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``id`` and its active feature indices in the ``content`` and ``metadata`` views."""

    def encode_text(text: bytes) -> tuple[list[int], ...]:
        views = extract_content_features(text), extract_layout_features(text)
        return tuple(
            [i * NUM_BINS + bin_index for i, bin_index in enumerate(bins)]
            for bins in views
        )

    def hash_feature(name: str) -> Column:
        return (
            pmod(
                F.hash(lit(name), text_or_empty(name)),
                lit(NUM_FEATURES - _FIRST_HASHED_FEATURE),
            )
            + _FIRST_HASHED_FEATURE
        )

    hashed_features = (
        array(*map(hash_feature, metadata_columns)).cast("array<int>").alias("listed")
    )
    df = docs.select(
        column(id_column).alias("id"),
        hashed_features,
        utf8_or_empty(text_column).alias("text"),
    )
    features = annotate(
        df,
        col("text"),
        encode_text,
        f"{CONTENT} array<int>, outline array<int>",
        ["id", "listed"],
    )
    return features.select("id", CONTENT, concat("outline", "listed").alias(METADATA))


def cotrain(
    features: DataFrame, exchanges: int = 3, confidence: float = 0.95
) -> QualityClassifier:
    """Co-train on materialized ``extract_document_features`` rows with a ``label``: 1 good, 0 bad, null unknown.

    A view emits a pseudo-label when its calibrated probability is at least ``confidence``, unless the other view
    meets that threshold for the opposite class. The total weight of a class's pseudo-labels is capped at that of its
    true labels, so a large corpus cannot dominate a small labelled set.
    """
    is_holdout = pmod(xxhash64("id"), lit(CALIBRATION_FOLDS)) == 0
    calibration_rows = materialize(
        features.where(col("label").isNotNull() & is_holdout), "calibration"
    )
    unlabelled = features.where("label IS NULL")
    true_counts = _cooccurrence_counts(
        features.where(~is_holdout), dict.fromkeys(TEACHER_VIEWS, col("label"))
    )

    def train_view(view: str, pseudo_counts: np.ndarray) -> ViewClassifier:
        model = ViewClassifier(
            view, _fit_least_squares(true_counts[view], pseudo_counts)
        )
        return replace(
            model,
            calibration=calibrate(
                calibration_rows, [model.evidence], model.calibration, step=0.01
            ),
        )

    models = {
        view: train_view(view, np.zeros_like(true_counts[view]))
        for view in TEACHER_VIEWS
    }
    history = []
    for _ in range(exchanges):
        pseudo_labels = {
            view: _pseudo_label(models[teacher], models[view], confidence)
            for view, teacher in TEACHER_VIEWS.items()
        }
        counts = _cooccurrence_counts(unlabelled, pseudo_labels)
        models = {view: train_view(view, counts[view]) for view in TEACHER_VIEWS}
        history.append(
            {
                view: int(_count_documents_by_label(counts[view]).sum())
                for view in TEACHER_VIEWS
            }
        )
    log_odds = [classifier.log_odds for classifier in models.values()]
    blend = calibrate(
        calibration_rows, log_odds, Calibration(0.0, (0.5, 0.5)), step=0.25
    )
    release_materialized(calibration_rows)
    return QualityClassifier(models, blend, history)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang"),
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Co-train on ``docs`` and return each row's id, ``score``, ``content_score`` and ``metadata_score``.

    Null texts and null metadata are treated as empty. A document with a null or conflicting label, or a null id,
    is unlabelled. Unless both classes are present, every score is 0.5. Duplicate rows each get the same score, and
    other columns are ignored.
    """
    doc_features = extract_document_features(
        docs, metadata_columns, id_column, text_column
    )
    features = materialize(
        doc_features.join(
            get_valid_labels(labels, id_column, label_column), "id", "left"
        ),
        "traits",
    )
    return cotrain(features).score(features).withColumnRenamed("id", id_column)


def _pseudo_label(
    teacher: ViewClassifier, student: ViewClassifier, confidence: float
) -> Column:
    threshold = log(confidence / (1 - confidence))
    teacher_logit = teacher.log_odds
    student_logit = student.log_odds
    return when((teacher_logit >= threshold) & (student_logit > -threshold), 1).when(
        (teacher_logit <= -threshold) & (student_logit < threshold), 0
    )


def _cooccurrence_counts(
    features: DataFrame, labels: Mapping[str, Column]
) -> dict[str, np.ndarray]:
    """Count rows by view, label and feature pair. These are the sufficient statistics for least squares."""
    examples = (
        struct(
            lit(view_index).alias("view"),
            label.alias("label"),
            col(view).alias("slots"),
        )
        for view_index, (view, label) in enumerate(labels.items())
    )
    labelled = features.select(inline(array(*examples))).where("label IS NOT NULL")
    example_counts = labelled.groupBy("view", "label", "slots").count()
    pairs = example_counts.withColumn("first", explode("slots")).withColumn(
        "second", explode("slots")
    )
    *indices, totals = (
        pairs.groupBy("view", "label", "first", "second").sum("count").toArrow().columns
    )
    counts = np.zeros((len(labels), 2, NUM_FEATURES, NUM_FEATURES))
    counts[tuple(index.to_numpy() for index in indices)] = totals.to_numpy()
    return dict(zip(labels, counts))


def _count_documents_by_label(counts: np.ndarray) -> np.ndarray:
    """Count documents per label, relying on each document falling in exactly one bin of the first feature."""
    return counts[:, :NUM_BINS, :NUM_BINS].sum(axis=(1, 2), keepdims=True)


def _fit_least_squares(
    true_counts: np.ndarray, pseudo_counts: np.ndarray
) -> list[float]:
    """Fit ridge regression weights to mean-centred -1/+1 labels. Unseen features get a weight of 0."""
    if not _count_documents_by_label(true_counts).all():
        return [0.0] * NUM_FEATURES
    pseudo_weight = _count_documents_by_label(true_counts) / np.maximum(
        _count_documents_by_label(pseudo_counts), _count_documents_by_label(true_counts)
    )
    counts = true_counts + pseudo_weight * pseudo_counts
    targets = np.array([-1, 1]) - np.average(
        [-1, 1], weights=_count_documents_by_label(counts).ravel()
    )
    moments = targets @ counts.diagonal(axis1=1, axis2=2)
    return np.linalg.solve(
        counts.sum(axis=0) + RIDGE_PENALTY * np.eye(NUM_FEATURES), moments
    ).tolist()
