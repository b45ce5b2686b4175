"""Test the quality rules against hand-computed counts and synthetic low-quality text."""

import random
from base64 import b64encode

import pytest

from emberlake.llm.quality_rules import QualityRules, drop_low_quality, judge_quality
from tests.building import collect_sorted, get_executed_plan, collect_as_map, records
from tests.llm.texts import make_conflicting_columns, documents, prose

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_noise_text(num_words: int) -> str:
    rng = random.Random(1)
    return " ".join(b64encode(rng.randbytes(30)).decode() for _ in range(num_words))


def make_boilerplate_text(num_lines: int) -> str:
    return "\n".join(
        f"visit our wonderful discount pharmacy today number {line}"
        for line in range(num_lines)
    )


def numbers(start: int, count: int) -> str:
    return " ".join(map(str, range(start, start + count)))


def test_counts_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "": (0, 0, 0, 0, 0, True),
        "é🔥\N{NO-BREAK SPACE}x\x0b<b>#\x1c": (2, 9, 3, 0, 0, True),
        "a\n \na\n \na \na": (4, 4, 0, 2, 0, True),
        "a " * 8: (8, 8, 0, 0, 0, True),
        "a " * 9 + "b": (10, 10, 0, 0, 9, True),
        numbers(100, 19): (19, 57, 0, 0, 0, True),
        numbers(100, 20): (20, 60, 0, 0, 0, False),
        f"{numbers(100, 85)}\n{numbers(100, 15)}": (100, 300, 0, 0, 30, False),
        f"{numbers(100, 84)}\n{numbers(100, 15)}": (99, 297, 0, 0, 30, True),
    }
    assert (
        collect_as_map(
            judge_quality(documents(spark, enumerate(cases))), "text", *COUNT_COLUMNS
        )
        == cases
    )


def test_compression_bands_reject_text_that_passes_word_count_rules(spark):
    cases = {
        **{
            prose(num_words, num_words): None
            for num_words in (20, 60, 400, 5_000, 300_000)
        },
        make_boilerplate_text(300): "repetitive",
        make_noise_text(200): "incompressible",
        f"{make_boilerplate_text(150)} {make_noise_text(200)}": "odd_chunks",
        f"{prose(0, 20_000)} {make_noise_text(200)}": None,
        f"{prose(0, 20_000)} {make_noise_text(1_500)}": "odd_chunks",
    }
    actual = collect_as_map(
        judge_quality(documents(spark, enumerate(cases))),
        "doc_id",
        "base_failed",
        "kept",
        "reason",
    )
    assert actual == {
        doc_id: (False, reason is None, reason)
        for doc_id, reason in enumerate(cases.values())
    }


def test_thresholds_depend_on_document_length(spark):
    rules = QualityRules(
        bands=[(100, 0.0, 9.0), (1_000, 0.0, 9.0), (2_000, 0.9, 9.0)],
        chunk_bytes=1 << 20,
    )
    verdicts_df = judge_quality(
        documents(spark, [(1, prose(1, 100)), (2, prose(2, 1_000))]), rules
    )
    assert collect_as_map(verdicts_df, "doc_id", "reason") == {1: None, 2: "repetitive"}


def test_conflicting_columns_are_overwritten_by_judge_and_preserved_by_drop(spark):
    docs = documents(
        spark,
        [(None, prose(1))] * 2 + [(2, "short"), (3, None)],
        **make_conflicting_columns("kept", "N_Words"),
    )
    verdicts = sorted(
        (row["kept"], row["n_words"]) for row in records(judge_quality(docs))
    )
    assert verdicts == [(False, 0), (False, 1), *[(True, 120)] * 2]
    assert collect_sorted(drop_low_quality(docs)) == collect_sorted(
        docs.where("doc_id IS NULL")
    )


@pytest.mark.parametrize("operator", [judge_quality, drop_low_quality])
def test_operator_handles_empty_input_and_does_not_shuffle(spark, operator):
    assert records(operator(documents(spark, []))) == []
    assert "Exchange" not in get_executed_plan(
        operator(spark.range(3).selectExpr("string(id) AS text"))
    )
