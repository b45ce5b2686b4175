"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from emberlake.llm import tiles
from emberlake.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from emberlake.llm.lsh_forest import LshForest, SortedTries
from tests.building import records
from tests.llm.texts import make_conflicting_columns, documents, replace_words, prose


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().split()
    return frozenset(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_similar_pairs(texts: list[str | None]) -> dict[tuple[int, int], float]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    overlaps = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in pairs
        if 0.8 <= len(a) / len(b) <= 1.25
    )
    return {
        (i, j): overlap / (total - overlap)
        for i, j, overlap, total in overlaps
        if 5 * overlap >= 4 * (total - overlap)
    }


def brute_force_clusters(rows: list[tuple]) -> Counter:
    """Return the expected (ID, cluster ID, degree, cluster size, is kept) rows. ``rows`` must be sorted by ID."""
    edges = brute_force_similar_pairs([text for _, text in rows])
    labels = list(range(len(rows)))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    degrees = Counter(node for edge in edges for node in edge)
    sizes = Counter(labels)
    return Counter(
        (rows[i][0], rows[root][0], degrees[i], sizes[root], i == root)
        for i, root in enumerate(labels)
    )


def make_varied_texts() -> list[str]:
    chain = [prose(1, 200)]
    for step in range(12):
        chain.append(replace_words(chain[-1], 3, step))
    near_duplicates = [
        replace_words(prose(2, 150), 1 + seed % 3, seed) for seed in range(90)
    ]
    shared_prefix_texts = [
        f"{prose(3, 80)} {prose(seed, 25)}" for seed in range(100, 130)
    ]
    return [
        *chain,
        *near_duplicates,
        *near_duplicates[:1] * 70,
        *shared_prefix_texts,
        *map(prose, range(200, 220)),
    ]


@pytest.fixture(scope="module")
def varied(spark) -> JaccardJoin:
    return JaccardJoin.of(
        documents(spark, enumerate(make_varied_texts())), block_texts=16
    )


def test_clusters_and_degrees_match_brute_force(varied, like_a_cluster):
    assert Counter(map(tuple, varied.classes().collect())) == brute_force_clusters(
        list(enumerate(make_varied_texts()))
    )


def test_pairs_expanded_by_membership_match_brute_force(varied):
    members = defaultdict(list)
    for doc_id, representative in varied.membership().collect():
        members[representative].append(doc_id)
    actual = [
        (pair, 1.0)
        for duplicate_ids in members.values()
        for pair in combinations(sorted(duplicate_ids), 2)
    ]
    for left, right, jaccard in varied.pairs().collect():
        actual += [
            (tuple(sorted((a, b))), jaccard)
            for a in members[left]
            for b in members[right]
        ]
    assert sorted(actual) == sorted(
        brute_force_similar_pairs(make_varied_texts()).items()
    )


def test_large_near_duplicate_group_is_split_into_small_tiles(varied):
    assignments_df = tiles.assign_all_pair_tiles(
        varied.leaves, tiles.pack(varied.candidates, varied.block_texts)
    )
    assert (
        max(
            Counter(
                (row["low_block"], row["high_block"]) for row in records(assignments_df)
            ).values()
        )
        <= 3 * 16
    )


def test_skipping_connected_nodes_keeps_the_same_rows(varied):
    expected = sorted(
        row[0]
        for row in brute_force_clusters(list(enumerate(make_varied_texts())))
        if row[-1]
    )
    assert sorted(key.id for (key,) in varied.kept_keys().collect()) == expected


def test_tile_assignments_scale_linearly_with_cluster_size(spark):
    leaves_df = spark.range(20_000).selectExpr("id AS node", "0L AS branch")
    blocks_df = leaves_df.selectExpr(
        "node", "node div 100 AS block", "IF(node >= 100, 7L, NULL) AS clan"
    )
    assert (
        tiles.assign_hub_tiles(leaves_df, blocks_df).count()
        == tiles.assign_cross_cluster_tiles(leaves_df, blocks_df).count()
        == 39_900
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(4, 100_000)
    nine_words = "a b c d e f g h i"
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "a b"),
            (5, "a  b\n"),
            (6, "b a"),
            (7, "twice"),
            (7, "twice"),
        ],
        *[
            (8, nine_words),
            (9, nine_words[:-2]),
            (10, nine_words[:-4]),
            (11, long_text),
            (12, replace_words(long_text, 500, 0)),
        ],
        *[(13, long_text[: len(long_text) // 2]), (None, "a b"), (None, "nameless")],
    ]
    docs_df = documents(
        spark, rows, **make_conflicting_columns("node", "digest", "kept", "block")
    )
    assert Counter(
        map(tuple, JaccardJoin.of(docs_df).classes().collect())
    ) == brute_force_clusters(rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row["doc_id"] for row in records(deduped_df)) == Counter(
        [1, 4, 6, 7, 8, 10, 11, 13, None]
    )


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin.of(documents(spark, []))
    assert records(join.classes()) == records(join.pairs()) == []


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_collision_rate_at_threshold_meets_target_recall(recall):
    forest = LshForest(recall=recall, trees=8)
    collisions = 0
    for trial in range(2_000):
        words = [f"{trial}-{index}".encode() for index in range(104)]
        collisions += (forest.branches(words) == forest.branches(words[:84])).any()
    assert collisions / 2_000 == pytest.approx(
        1 - forest.missed(0.8, forest.branch_digits), abs=0.015
    )
    assert (
        forest.missed(0.8, forest.branch_digits)
        <= 1 - recall
        < forest.missed(0.8, forest.branch_digits + 1)
    )


def test_text_with_many_near_threshold_matches_uses_shorter_prefixes():
    forest = LshForest(recall=0.6, trees=4)
    base_text = prose(5, 100)
    texts = [base_text, *(replace_words(base_text, 2, seed) for seed in range(200))]
    branches = np.stack([forest.branches(text.encode().split()) for text in texts])
    assert (branches[1:] == branches[0]).any(axis=1).sum() < 190
    edges = forest.links(
        [text.encode() for text in texts], np.triu(np.ones((201, 201), bool), 1)
    )
    assert (edges.left == 0).sum() >= 199


def test_sorted_tries_find_exactly_the_shared_prefixes():
    labels = np.random.default_rng(0).integers(3, size=(40, 2, 5))
    for prefix_length in range(1, 6):
        expected = (
            (labels[:, None, :, :prefix_length] == labels[None, :, :, :prefix_length])
            .all(axis=3)
            .any(axis=2)
        )
        assert (SortedTries(labels).share_prefix(prefix_length) == expected).all()


def test_unreachable_recall_raises():
    with pytest.raises(ValueError, match="add trees"):
        LshForest(threshold=0.1, trees=4)
