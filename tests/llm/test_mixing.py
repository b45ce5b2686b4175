"""Tests that raking (iterative proportional fitting) meets its targets and sampling follows the fitted probabilities."""

import random
from collections import Counter

import numpy as np
import pytest

from emberlake.llm.mixing import (
    TargetShares,
    TemperedShares,
    fit_mixture,
    rake,
    with_tokens_and_topic,
)
from tests.building import collect_sorted, collect_as_map, records, table
from tests.llm.texts import make_conflicting_columns, documents, prose

PROFILES_SCHEMA = {
    "doc_id": "bigint",
    "source": "string",
    "lang": "string",
    "topic": "string",
    "n_tokens": "bigint",
}
TARGETS = {
    "source": TargetShares({"web": 2, "books": 1, "news": 1}),
    "lang": TargetShares({"en": 0.6, "de": 0.4, "absent": 0.5}),
    "topic": TemperedShares(0),
}
EXPECTED_SHARES = {
    "web": 0.5,
    "books": 0.25,
    "news": 0.25,
    "en": 0.6,
    "de": 0.4,
    "art": 0.5,
    "law": 0.5,
}


def make_correlated_profiles() -> list[tuple]:
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choice(["web"] * 5 + ["books", "news"])
        lang = "de" if rng.random() < (0.6 if source == "news" else 0.2) else "en"
        topic = "law" if rng.random() < (0.5 if lang == "de" else 0.3) else "art"
        rows.append(
            (
                doc_id,
                source,
                lang,
                topic,
                rng.randrange(300 if source == "books" else 100),
            )
        )
    return rows


def test_expected_and_sampled_tokens_match_all_three_marginals(spark, like_a_cluster):
    docs_df = table(spark, PROFILES_SCHEMA, make_correlated_profiles())
    mixture = fit_mixture(docs_df, TARGETS, budget_share=0.3)
    rows = collect_sorted(mixture.weigh(docs_df))
    expected = Counter()
    sampled = Counter()
    budget = 0.3 * sum(row["n_tokens"] for row in rows)
    for row in rows:
        for dimension in TARGETS:
            expected[row[dimension]] += row["n_tokens"] * row["probability"] / budget
            sampled[row[dimension]] += row["n_tokens"] * row["sampled"] / budget
    assert mixture.shortfall < 1e-8
    assert expected == pytest.approx(EXPECTED_SHARES) and sampled == pytest.approx(
        EXPECTED_SHARES, abs=0.02
    )
    assert (
        collect_sorted(mixture.weigh(docs_df.repartition(5)))
        == rows
        != collect_sorted(mixture.weigh(docs_df, seed=1))
    )


def test_raking_preserves_odds_ratio():
    cell_tokens = np.array([400.0, 100, 200, 300])
    margins = [
        (np.array([0, 0, 1, 1]), np.array([30.0, 70])),
        (np.array([0, 1, 0, 1]), np.array([50.0, 50])),
    ]
    (a, b, c, d), residual = rake(cell_tokens, margins, 1e-9)
    assert residual <= 1e-9 and a * d == pytest.approx(b * c)


def test_target_above_available_tokens_samples_all_and_reports_shortfall(spark):
    rows = [
        (1, "web", "en", "art", 990),
        (2, "books", "en", "art", 10),
        (3, "spam", "en", "art", 0),
    ]
    docs_df = table(spark, PROFILES_SCHEMA, rows)
    mixture = fit_mixture(
        docs_df, {"source": TargetShares({"web": 1, "books": 1})}, budget_share=0.5
    )
    probabilities = collect_as_map(mixture.weigh(docs_df), "source", "probability")
    assert probabilities == {"web": pytest.approx(250 / 990), "books": 1, "spam": 1}
    assert mixture.shortfall == pytest.approx(240 / 500)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None, 100),
        (None, "web", "en", None, 200),
        (3, "web", "en", None, None),
    ]
    rows += [(4, "spam", "en", "art", 50)] * 2 + [(5, "web", "en", None, -7)]
    docs_df = table(spark, PROFILES_SCHEMA, rows).selectExpr(
        "*", "'x' AS cell", "'x' AS row", "'x' AS Probability"
    )
    mixture = fit_mixture(
        docs_df, {"source": TargetShares({"web": 1, "spam": 0})}, budget_share=0.4
    )
    weighted_rows = records(mixture.weigh(docs_df))
    actual = sorted(
        (row["doc_id"] or 0, round(row["probability"], 6), row["cell"])
        for row in weighted_rows
    )
    assert actual == [
        (0, 0.6, "x"),
        (1, 0.4, "x"),
        (3, 0.6, "x"),
        (4, 0, "x"),
        (4, 0, "x"),
        (5, 0.6, "x"),
    ]
    unseen_df = mixture.weigh(
        table(spark, PROFILES_SCHEMA, [(9, "new", "en", "art", 5)])
    )
    assert collect_as_map(unseen_df, "doc_id", "probability", "sampled") == {
        9: (0, False)
    }


def test_token_count_and_topic_use_full_text(spark):
    texts = [
        None,
        " \n",
        "a\N{NO-BREAK SPACE}b\x0bc",
        f"{prose(1, 100_000)} MIT License",
        "Dear Ann, my PASSWORD",
    ]
    profiles_df = with_tokens_and_topic(
        documents(spark, enumerate(texts), **make_conflicting_columns("topic"))
    )
    expected = [
        (0, "general"),
        (0, "general"),
        (2, "general"),
        (100_002, "legal"),
        (4, "software"),
    ]
    assert collect_as_map(profiles_df, "doc_id", "n_tokens", "topic") == dict(
        enumerate(expected)
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, PROFILES_SCHEMA, [])
    assert records(fit_mixture(docs_df, TARGETS, 0.5).weigh(docs_df)) == []


def test_exceeding_max_cells_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="over 3 combinations"):
        fit_mixture(
            table(spark, PROFILES_SCHEMA, make_correlated_profiles()[:100]),
            TARGETS,
            0.5,
            max_cells=3,
        )
