"""Tests for exact deduplication against a brute-force reference, including hash collisions and skewed data."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from emberlake.llm.exact_dedup import (
    Directory,
    HashIndex,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.building import get_executed_plan, records
from tests.llm.texts import make_conflicting_columns, documents, prose

LONG_TEXT = prose(0, 200_000)
EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, " \t\r\n\x0b\x0c"), (4, "\N{NO-BREAK SPACE}")],
    *[(5, "a b"), (6, "ab "), (7, "ab"), (8, "AB"), (None, "a\tb")],
    *[
        (9, "twice"),
        (9, "twice"),
        (None, "nameless"),
        (None, "other"),
        (10, "🔥"),
        (10, "é"),
    ],
    *[(11, LONG_TEXT), (12, LONG_TEXT + "\n"), (13, LONG_TEXT + "x")],
]
SKEWED_ROWS = [
    (n, "hot" + " " * (n % 7) if n % 3 == 0 else prose(n % 400, 5)) for n in range(900)
]


def brute_force_dedup(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return Counter(
        (
            doc_id,
            min(members)[2],
            len(members),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(members))
    )


def test_edge_case_groups_match_brute_force_without_python_udfs(spark):
    groups_df = exact_duplicates(
        documents(
            spark,
            EDGE_CASE_ROWS,
            **make_conflicting_columns("key", "content", "kept", "bucket"),
        )
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_dedup(EDGE_CASE_ROWS)
    assert not re.search("Python|Arrow|Pandas|RDD", get_executed_plan(groups_df))


@pytest.mark.parametrize("key_bits", [2, 7, 63])
def test_index_handles_hash_collisions_and_skew(
    spark, tmp_path, like_a_cluster, key_bits
):
    HashIndex.build(documents(spark, SKEWED_ROWS), str(tmp_path), key_bits=key_bits)
    index = HashIndex.open(spark, str(tmp_path))
    assert Counter(
        (key.id, *rest) for key, *rest in index.groups().collect()
    ) == brute_force_dedup(SKEWED_ROWS)
    entries = records(index.entries)
    assert (max(entry["link"] for entry in entries) > 1) == (key_bits < 63)
    assert max(Counter(entry["owner"] for entry in entries).values()) < len(entries) / 4
    assert index.copies_of("h o t").count() == 300


def test_directory_doubles_only_as_needed_to_split_overflowing_buckets():
    directory = Directory.grown(63, [4, 4, 1, 1, 1, 1, 1, 1], capacity=4)
    assert (directory.depth, directory.slots) == (3, [0, 3, 2, 2, 1, 1, 1, 1])
    assert Directory.grown(63, [1] * 8, capacity=4).slots == [0, 1]
    assert Directory.grown(63, [9], capacity=4).slots == [0]


def test_drop_exact_duplicates_keeps_one_complete_row_per_group(spark, like_a_cluster):
    docs_df = documents(spark, EDGE_CASE_ROWS, **make_conflicting_columns("kept"))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert "Exchange" not in get_executed_plan(deduped_df).partition("Join")[0]
    expected = [
        EDGE_CASE_ROWS[index] for index in (2, 3, 4, 7, 9, 11, 12, 13, 14, 16, 17)
    ]
    assert Counter(
        (row["doc_id"], row["text"], row["kept"]) for row in records(deduped_df)
    ) == Counter((*row, "extra") for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert records(exact_duplicates(documents(spark, []))) == []
