"""A task-local LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

A text has one *label* per tree: a string of MinHash digits. Two texts of Jaccard similarity s share the first
d digits of a label with probability s^d, so similar texts are close together in the sorted trie of some tree.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Odd multipliers that mix bits: 2^64 and 2^32 divided by the golden ratio.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B1)
_SHINGLE_BATCH_SIZE = 512
_BITSET_BATCH_WORDS = 1 << 18


class SimilarPairs(NamedTuple):
    """Pairs of texts, identified by list index, with their exact Jaccard similarity."""

    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


@dataclass(frozen=True)
class LshForest:
    """Similarity criteria and search parameters for an LSH forest.

    ``recall`` is the minimum probability of finding a pair exactly at the ``threshold``. Recall increases with
    similarity: with the defaults, a pair at 0.9 is missed less than once in ten billion times.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.missed(self.threshold, 1) > 1 - self.recall
        ):
            raise ValueError(
                f"{self} cannot reach its recall; raise the threshold or add trees"
            )

    def missed(
        self, jaccard: float | np.ndarray, prefix_len: int
    ) -> float | np.ndarray:
        """Return the probability that texts of this similarity share no ``prefix_len``-digit prefix in any tree."""
        return (1 - jaccard**prefix_len) ** self.trees

    @cached_property
    def branch_digits(self) -> int:
        """The longest prefix length that meets the target recall. Texts sharing such a prefix must go to one task."""
        return next(
            d
            for d in range(self.depth, 0, -1)
            if self.missed(self.threshold, d) <= 1 - self.recall
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the 32-bit hashes."""
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.trees * self.depth, dtype=np.uint32
            )
            | 1
        )

    def words(self, text: bytes) -> list[bytes]:
        """Split a text into words, padding short texts to the length of one shingle."""
        words = text.split()
        return words + [b""] * (self.shingle_words - len(words))

    def labels(self, words: Sequence[bytes]) -> np.ndarray:
        """Compute the MinHash signature of a text, as one row of 16-bit digits per tree."""
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = hashes
        for offset in range(1, self.shingle_words):
            shingles = shingles[:-1] * _MIX_64 + hashes[offset:]
        shingles = (shingles >> 32).astype(np.uint32)[:, None]
        min_hashes = np.full(len(self._permutations), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                shingles[start : start + _SHINGLE_BATCH_SIZE] * self._permutations
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (
            (min_hashes * _MIX_32 >> 16)
            .astype(np.uint16)
            .reshape(self.trees, self.depth)
        )

    def branches(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the text's LSH bucket in each tree: a hash of the first ``branch_digits`` digits of its label."""
        hashes = np.arange(1, self.trees + 1, dtype=np.uint64) * _MIX_64
        for digits in self.labels(words).T[: self.branch_digits]:
            hashes = (hashes ^ digits) * _MIX_64
        return hashes.view(np.int64)

    def links(self, texts: Sequence[bytes], pair_mask: np.ndarray) -> SimilarPairs:
        """Find similar pairs among ``texts``, considering only those set in the boolean matrix ``pair_mask``.

        Each text's search starts with its full labels and shortens the prefix digit by digit, verifying new
        candidates. It stops once the expected number of missed matches is at most ``1 - recall``. That estimate
        assumes one match at the threshold and extrapolates further misses from each match found, so a text with
        many borderline matches is searched at shorter prefixes than others.
        """
        words = [self.words(text) for text in texts]
        tries = SortedTries(np.stack([self.labels(text_words) for text_words in words]))
        shingle_sets = ShingleSets(words, self.shingle_words)
        unchecked = pair_mask.copy()
        is_active = np.ones(len(texts), bool)
        matches = SimilarPairs(np.empty(0, int), np.empty(0, int), np.empty(0))
        for prefix_len in range(self.depth, 0, -1):
            left, right = np.nonzero(
                unchecked
                & (is_active[:, None] | is_active)
                & tries.share_prefix(prefix_len)
            )
            unchecked[left, right] = False
            candidates = SimilarPairs(left, right, shingle_sets.jaccard(left, right))
            is_similar = candidates.jaccard >= self.threshold
            matches = SimilarPairs(
                *(
                    np.concatenate([old, new[is_similar]])
                    for old, new in zip(matches, candidates)
                )
            )
            is_active &= (
                self._expected_misses(matches, len(texts), prefix_len) > 1 - self.recall
            )
            if not (is_active.any() and unchecked.any()):
                break
        return matches

    def _expected_misses(
        self, matches: SimilarPairs, num_texts: int, prefix_len: int
    ) -> np.ndarray:
        miss_prob = self.missed(matches.jaccard, prefix_len)
        miss_odds = miss_prob / (1 - miss_prob)
        misses = np.bincount(matches.left, miss_odds, num_texts) + np.bincount(
            matches.right, miss_odds, num_texts
        )
        return self.missed(self.threshold, prefix_len) + misses


class SortedTries:
    """Per-tree tries represented as sorted labels, where each trie node is a contiguous range."""

    def __init__(self, labels: np.ndarray):
        by_tree = labels.transpose(1, 0, 2)
        self.order = np.lexsort(by_tree.transpose(2, 0, 1)[::-1])
        ordered = np.take_along_axis(by_tree, self.order[:, :, None], axis=1)
        self.digits_shared = np.logical_and.accumulate(
            ordered[:, 1:] == ordered[:, :-1], axis=2
        ).sum(axis=2)

    def share_prefix(self, prefix_len: int) -> np.ndarray:
        """Return a boolean matrix marking the text pairs that share a ``prefix_len``-digit prefix in any tree."""
        nodes = np.zeros(self.order.shape, np.int32)
        np.put_along_axis(
            nodes,
            self.order[:, 1:],
            np.cumsum(self.digits_shared < prefix_len, axis=1),
            axis=1,
        )
        return (nodes[:, :, None] == nodes[:, None, :]).any(axis=0)


class ShingleSets:
    """Shingle sets stored as one bitset per text. Shingles are compared by their words, not by hashes."""

    def __init__(self, words: Sequence[Sequence[bytes]], shingle_words: int):
        word_codes = _codes(
            pa.array(
                [word for text_words in words for word in text_words], pa.large_binary()
            )
        )
        codes = word_codes
        for offset in range(1, shingle_words):
            codes = _codes(pa.array(codes[:-1] * len(word_codes) + word_codes[offset:]))
        word_text_ids = np.repeat(
            np.arange(len(words)), [len(text_words) for text_words in words]
        )
        start_text_ids = word_text_ids[: len(codes)]
        end_text_ids = word_text_ids[shingle_words - 1 :]
        members = (
            pa.array(
                (codes * len(words) + start_text_ids)[start_text_ids == end_text_ids]
            )
            .unique()
            .to_numpy()
        )
        shingles, text_ids = np.divmod(members, len(words))
        self.sizes = np.bincount(text_ids)
        # A shingle that occurs in only one text cannot be in an intersection, so it needs no bit.
        is_shared = np.bincount(shingles) > 1
        positions = (np.cumsum(is_shared) - 1)[shingles][is_shared[shingles]]
        text_ids = text_ids[is_shared[shingles]]
        self.bits = np.zeros((len(words), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            self.bits,
            (text_ids, positions // 64),
            np.uint64(1) << (positions % 64).astype(np.uint64),
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair."""
        intersection_sizes = np.empty(len(left))
        batch_size = _BITSET_BATCH_WORDS // self.bits.shape[1] + 1
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            intersection_sizes[batch] = np.bitwise_count(
                self.bits[left[batch]] & self.bits[right[batch]]
            ).sum(axis=1)
        return intersection_sizes / (
            self.sizes[left] + self.sizes[right] - intersection_sizes
        )


def _codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
