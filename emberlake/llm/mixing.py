"""Sample a corpus to match target shares using iterative proportional fitting (Deming and Stephan, 1940).

Spark aggregates token counts per stratum (``cell``), i.e. per combination of source, language and topic. Raking
then fits one factor per source, language and topic so that the expected sample meets all target shares at once.
A stratum's sampling probability is the product of its factors. Documents are scanned twice and never need grouping.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    lit,
    lower,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from emberlake.functions.columns import column
from emberlake.llm.documents import text_or_empty
from emberlake.operators.joins import lookup_join
from emberlake.runtime.scratch import materialize

# Lowercase keywords used to assign a topic. The first matching topic takes precedence.
TOPIC_KEYWORDS = {
    "software": ("password", "token =", "api_key", "function(", "#include"),
    "legal": ("license", "copyright", "rights reserved"),
    "correspondence": ("@", "dear "),
}
OTHER_TOPIC = "general"
MAX_STRATA = 1_000_000
MAX_ITERATIONS = 500
TOLERANCE = 1e-9
# Keeps a value's factor finite when sampling all of its documents still cannot meet its target.
_MAX_FACTOR = 1e30


@dataclass(frozen=True)
class TargetShares:
    """Target weights by column value. Values without a weight, such as null, keep their current share.

    The remaining share is split proportionally among the weighted values that occur in the data.
    """

    weights: Mapping[object, float]

    def __post_init__(self):
        if not all(0 <= weight < np.inf for weight in self.weights.values()):
            raise ValueError("target weights must be finite and not negative")

    def of(self, values: Sequence, shares: np.ndarray) -> np.ndarray:
        """Return the target share of each value, given the current ``shares``."""
        has_weight = np.array([value in self.weights for value in values], bool)
        weights = np.array([self.weights.get(value, 0) for value in values], float) * (
            shares > 0
        )
        return _normalize_weights(
            np.where(
                has_weight,
                _normalize_weights(weights) * shares[has_weight].sum(),
                shares,
            )
        )


@dataclass(frozen=True)
class TemperedShares:
    """Target shares proportional to the current shares raised to ``exponent``: 1 keeps them, 0 makes them uniform."""

    exponent: float

    def of(self, values: Sequence, shares: np.ndarray) -> np.ndarray:
        """Return the target share of each value, given the current ``shares``."""
        return _normalize_weights(shares**self.exponent * (shares > 0))


@dataclass(frozen=True)
class Mixture:
    """The fitted sampling ``probability`` of each stratum (``cell``).

    ``shortfall`` is the largest difference between a value's expected and target token counts, as a fraction of
    the budget. It exceeds ``TOLERANCE`` if the targets require more tokens than are available for some values.
    """

    dimensions: Sequence[str]
    cells: DataFrame
    shortfall: float

    def weigh(
        self, docs: DataFrame, key: Sequence[str] = ("doc_id",), seed: int = 0
    ) -> DataFrame:
        """Add the sampling ``probability`` and a ``sampled`` flag to every row. Unseen strata get probability 0.

        Sampling uses a hash of ``seed`` and the ``key`` columns, so it is deterministic regardless of
        partitioning, and rows with the same key and stratum are included or excluded together.
        """
        passthrough_cols = [
            name
            for name in docs.columns
            if name.lower() not in ("probability", "sampled")
        ]
        draw = shiftrightunsigned(xxhash64(lit(seed), *map(column, key)), 11) / float(
            1 << 53
        )
        row = struct(*map(column, passthrough_cols))
        draws_df = docs.select(
            row.alias("row"),
            _stratum_key(self.dimensions).alias("cell"),
            draw.alias("draw"),
        )
        joined_df = lookup_join(draws_df, self.cells, ["cell"]).fillna(
            {"probability": 0.0}
        )
        return joined_df.selectExpr(
            "row.*", "probability", "draw < probability AS sampled"
        )


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, TargetShares | TemperedShares],
    budget_share: float,
    tokens_column: str = "n_tokens",
    max_cells: int = MAX_STRATA,
) -> Mixture:
    """Fit sampling probabilities that keep ``budget_share`` of all tokens and meet the per-column ``targets``.

    Null is a regular dimension value, null or negative token counts are treated as 0, and duplicate rows all count.
    Documents are never upsampled, so probabilities are capped at 1. Only per-stratum totals are collected to the
    driver; more than ``max_cells`` strata raises ``ValueError``.
    """
    if not targets or not 0 < budget_share <= 1:
        raise ValueError(
            "a mixture needs a target, and a budget share above 0 and at most 1"
        )
    dimensions = list(targets)
    token_sum = F.sum(greatest(column(tokens_column).cast("long"), lit(0))).alias(
        "tokens"
    )
    totals_df = docs.groupBy(_stratum_key(dimensions).alias("cell")).agg(token_sum)
    strata = totals_df.orderBy("cell").limit(max_cells + 1).toArrow()
    if strata.num_rows > max_cells:
        raise ValueError(
            f"{', '.join(dimensions)} have over {max_cells} combinations; group the rare values first"
        )
    token_counts = strata["tokens"].to_numpy().astype(float)
    budget = budget_share * token_counts.sum()
    margins = []
    for values, target in zip(
        strata["cell"].combine_chunks().flatten(), targets.values()
    ):
        encoded = values.dictionary_encode(null_encoding="encode")
        codes = encoded.indices.fill_null(0).to_numpy()
        current_shares = _normalize_weights(np.bincount(codes, token_counts))
        margins.append(
            (codes, budget * target.of(encoded.dictionary.to_pylist(), current_shares))
        )
    probabilities, max_error = rake(token_counts, margins, TOLERANCE * budget)
    fitted_df = docs.sparkSession.createDataFrame(
        strata.append_column("probability", pa.array(probabilities))
    )
    return Mixture(
        dimensions,
        materialize(fitted_df, "mixture"),
        max_error / budget if budget else 0.0,
    )


def rake(
    token_counts: np.ndarray,
    margins: Sequence[tuple[np.ndarray, np.ndarray]],
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Return each stratum's sampling probability and the largest absolute error in any value's expected token count.

    Each margin describes one dimension: the value code of each stratum, and the target token count of each value.
    """
    factors = [np.ones(len(target)) for _, target in margins]

    def compute_probabilities() -> np.ndarray:
        return np.minimum(
            1,
            np.prod(
                [factor[codes] for factor, (codes, _) in zip(factors, margins)], axis=0
            ),
        )

    def compute_expected_tokens(codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, token_counts * compute_probabilities())

    for _ in range(MAX_ITERATIONS):
        for factor, (codes, target) in zip(factors, margins):
            expected = compute_expected_tokens(codes)
            correction = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            np.minimum(factor * correction, _MAX_FACTOR, out=factor)
        max_error = max(
            np.abs(compute_expected_tokens(codes) - target).max(initial=0)
            for codes, target in margins
        )
        if max_error <= tolerance:
            break
    return compute_probabilities(), float(max_error)


def with_tokens_and_topic(
    docs: DataFrame,
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` (the word count) and a keyword-based ``topic`` to a corpus that lacks these columns."""
    text = text_or_empty(text_column)

    def classify_topic(lower_text: Column) -> Column:
        matches = {
            topic: reduce(or_, map(lower_text.contains, phrases))
            for topic, phrases in keywords.items()
        }
        return coalesce(
            *(when(is_match, topic) for topic, is_match in matches.items()),
            lit(OTHER_TOPIC),
        )

    # Bind the text to a lambda argument so it is lowercased once rather than once per keyword.
    topic = transform(array(lower(text)), classify_topic)[0]
    return docs.withColumns(
        {"n_tokens": regexp_count(text, lit(r"\S+")).cast("long"), "topic": topic}
    )


def _stratum_key(dimensions: Sequence[str]) -> Column:
    return struct(*map(column, dimensions))


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / (weights.sum() or 1)
