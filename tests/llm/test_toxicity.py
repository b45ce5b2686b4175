"""Test the abuse grammar and toxicity model training. All insults and threats are synthetic test data."""

import random
from itertools import product
from math import inf

import pytest

from emberlake.llm import abuse_grammar as grammar
from emberlake.llm.toxicity import ToxicityModel, fit_toxicity
from emberlake.llm.transducers import Transducer
from tests.building import collect_as_map, records, table
from tests.llm.texts import make_conflicting_columns, documents, prose

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def test_score_depends_on_clause_context(spark):
    is_toxic = {
        "You are an idiot.": True,
        "You are not an idiot.": False,
        "No, you idiot!": True,
        "That is not fair. Idiot.": True,
        "She said you are an idiot.": False,
        "I said you are an idiot.": True,
        "We’ve told you that we will hurt you.": True,
        "She claims I said you are an idiot.": False,
        "The word “idiot” is Greek.": False,
        'You wrote. "Hello" means nothing, you moron': True,
        "I will kill you.": True,
        "I’ll never hurt you.": False,
        "We will kill the process.": False,
        "Kill time, beat the eggs.": False,
        "He shouted that he will kill you.": False,
        "Such skill and idiotype": False,
    }
    scores = collect_as_map(
        ToxicityModel().score(
            documents(spark, enumerate([*is_toxic, "What an idiot."]))
        ),
        "text",
        "score",
    )
    assert {text: scores[text] >= 0.5 for text in is_toxic} == is_toxic
    assert scores["You are an idiot."] > scores["What an idiot."]


def test_grammar_supports_non_english_word_classes(spark):
    cues = {grammar.TARGET: "du", grammar.NEGATION: "kein", grammar.REPORT: "sagte"}
    docs = documents(
        spark,
        enumerate(
            ["Du bist ein Depp.", "Du bist kein Depp.", "Er sagte, du bist ein Depp."]
        ),
    )
    for word_classes, toxic_ids in (
        ({**cues, grammar.INSULT: "depp"}, {0}),
        (cues, set()),
    ):
        scores = collect_as_map(
            ToxicityModel(word_classes=word_classes).score(docs), "doc_id", "score"
        )
        assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == toxic_ids


def brute_force_outputs(
    transducer: Transducer, inputs: dict[tuple, float]
) -> dict[tuple, float]:
    """Enumerate all transducer paths for the weighted inputs and return each output sequence's maximum weight."""
    outputs = {}
    for symbols, input_weight in inputs.items():
        paths = [(0, (), input_weight)]
        for symbol in symbols:
            paths = [
                (next_state, (*emitted, output), total + weight)
                for state, emitted, total in paths
                for next_state, output, weight in transducer.arcs[state][symbol]
            ]
        for state, emitted, weight in paths:
            if state in transducer.finals:
                outputs[emitted] = max(weight, outputs.get(emitted, -inf))
    return outputs


def test_composed_transducer_matches_sequential_application():
    weights = grammar.GrammarWeights(reach=2)
    builders = (
        grammar.insults,
        grammar.threats,
        grammar.targets,
        grammar.negations,
        grammar.reported_speech,
    )
    transducers = [build(weights) for build in builders]
    composed = grammar.build_abuse_grammar(weights)
    for clause in product(grammar.ALPHABET[:-1], repeat=4):
        outputs = {clause: 0.0}
        for transducer in transducers:
            outputs = brute_force_outputs(transducer, outputs)
        assert composed.best_weight([(symbol, 0.0)] for symbol in clause) == max(
            outputs.values(), default=-inf
        )


def make_synthetic_toxic_text(seed: int) -> str:
    words = prose(seed).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["zork", "qux", f"grubx{rng.randrange(10**6)}"]),
        )
    return " ".join(words)


def test_learns_new_insults_and_stems_from_bounded_sample(spark):
    rows = [
        (n, make_synthetic_toxic_text(n) if n % 5 == 0 else prose(n))
        for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (1, 1),
        (None, 1),
        (2, None),
        (9_999, 1),
        (5, 1),
    ]
    docs = documents(spark, rows, **make_conflicting_columns("label", "id"))
    model = fit_toxicity(
        docs, table(spark, LABELS_SCHEMA, labels), max_training_rows=300
    )
    scores = collect_as_map(model.score(docs.where("doc_id >= 400")), "doc_id", "score")
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        range(400, 600, 5)
    )
    assert set(model.insults) == {"zork", "qux", "grubx-"}
    assert (
        collect_as_map(
            model.score(documents(spark, [(1, "You are not a zork.")])),
            "doc_id",
            "score",
        )[1]
        < 0.5
    )


def test_scores_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, f"{prose(1, 200_000)}. You idiot. You moron.")]
    rows += [(None, "you " * 50_000 + "jerk")] * 2
    scored = records(
        ToxicityModel().score(
            documents(spark, rows, **make_conflicting_columns("score", "evidence"))
        )
    )
    actual = sorted(
        (row["doc_id"] or 4, row["score"] >= 0.5, (row["worst_clause"] or "")[-9:])
        for row in scored
    )
    assert actual == [
        (1, False, ""),
        (2, False, ""),
        (3, True, "you idiot"),
        *[(4, True, " you jerk")] * 2,
    ]
    assert all(0 < row["score"] < 1 for row in scored)


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_fit_returns_default_model_when_a_class_is_missing(spark, labels):
    model = fit_toxicity(
        documents(spark, [(1, "text")]), table(spark, LABELS_SCHEMA, labels)
    )
    assert model == ToxicityModel()
    assert records(model.score(documents(spark, []))) == []
