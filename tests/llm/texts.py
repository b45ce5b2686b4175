"""Test helpers for generating synthetic documents and edge-case inputs that every operator must handle."""

import random
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession

from tests.building import table

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

_SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo".split()
_WORDS = [
    "".join(syllables)
    for length in (1, 2, 3)
    for syllables in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(_WORDS) + 3)))


def prose(seed: int, words: int = 120) -> str:
    """Generate seed-specific text with sentences, line breaks and Zipf-distributed words."""
    rng = random.Random(seed)
    sampled_words = rng.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=words)
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in sampled_words
    ).strip()


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly selected words in the text with new ones."""
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, rows, **extra_columns: str) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text, ...)`` tuples, with optional constant columns."""
    schema = {**DOCUMENTS_SCHEMA, **dict.fromkeys(extra_columns, "string")}
    return table(
        spark,
        schema,
        ({**dict(zip(DOCUMENTS_SCHEMA, row)), **extra_columns} for row in rows),
    ).repartition(3)


def make_conflicting_columns(*names: str) -> dict[str, str]:
    """Return extra columns whose names collide with an operator's columns or require quoting."""
    return dict.fromkeys([*names, "_0", "_value", "row_key", "a.b"], "extra")
