"""Rule-based quality filtering using word counts and zstandard compression ratios.

The compression ratio of prose lies in a narrow band that decreases with text length. Boilerplate and spam fall
below the band; encoded data and noise fall above it. A text that is half spam and half noise can have a normal
overall ratio, so fixed-size chunks are also checked against the band for their own length.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from math import log

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from emberlake.llm.documents import WHITE_SPACE, utf8_or_empty
from emberlake.llm.tasks import annotate

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
# (length in bytes, min ratio, max ratio) allowed for prose, where the ratio is compressed size / original size.
# Bounds for other lengths are interpolated over log length. Very short texts grow when compressed.
PROSE_BANDS = (
    (1, 0.60, 10.0),
    (64, 0.45, 1.25),
    (256, 0.36, 1.00),
    (1_024, 0.28, 0.78),
    (4_096, 0.22, 0.68),
    (16_384, 0.18, 0.64),
    (65_536, 0.15, 0.62),
)
ZSTANDARD_LEVEL = 3

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, reason string, compression_ratio double, repetitive_share double, incompressible_share double
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: Sequence[tuple[int, float, float]] = PROSE_BANDS
    chunk_bytes: int = 2_048
    max_odd_chunk_share: float = 0.3


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``carry`` columns (default: all) plus each row's quality metrics and rule results. Does not shuffle.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line) and ``n_repeat_words`` (words in eight-word windows that occur more than once).
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: the text passes all rules. Otherwise, ``reason`` names the first rule that failed.
    - ``compression_ratio``, and the fractions of bytes in chunks below and above their band.

    A null or empty text has zero counts and a null ratio, and fails as too short. Duplicate rows get identical results.
    """
    return annotate(
        docs,
        utf8_or_empty(text_column),
        _QualityEvaluator(rules),
        _METRICS_SCHEMA,
        carry,
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with all their columns unchanged."""
    temp_cols = [f"_{i}" for i in range(len(docs.columns))]
    evaluated_df = judge_quality(
        docs.toDF(*temp_cols), rules, temp_cols[docs.columns.index(text_column)]
    )
    return evaluated_df.where("kept").select(*temp_cols).toDF(*docs.columns)


class _QualityEvaluator:
    """Computes quality metrics for texts, reusing one compressor per task."""

    def __init__(self, rules: QualityRules):
        self.rules = rules
        lengths, self.lowest, self.highest = np.array(sorted(rules.bands)).T
        self.log_lengths = np.log(lengths)

    @cached_property
    def compressor(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(ZSTANDARD_LEVEL, write_content_size=False)

    def __call__(self, text: bytes) -> tuple:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_repeat_words = _count_repeated_words(words)
        ratio, band_position = self.placed(text) if text else (None, 0)
        repetitive_share, incompressible_share = self.odd_chunk_shares(
            text, band_position
        )
        violations = {
            "too_short": len(words) < self.rules.min_words,
            "repeated_words": 100 * n_repeat_words
            > self.rules.max_repeat_percent * len(words),
            "repetitive": band_position < 0,
            "incompressible": band_position > 0,
            "odd_chunks": repetitive_share + incompressible_share
            > self.rules.max_odd_chunk_share,
        }
        reason = next(
            (rule for rule, is_violated in violations.items() if is_violated), None
        )
        return (
            len(words),
            len(text.translate(None, WHITE_SPACE.encode()).decode(errors="replace")),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            n_repeat_words,
            violations["too_short"] or violations["repeated_words"],
            reason is None,
            reason,
            ratio,
            repetitive_share,
            incompressible_share,
        )

    def placed(self, data: bytes) -> tuple[float, int]:
        """Return the compression ratio and whether it is below (-1), in (0) or above (1) the band for this length."""
        ratio = len(self.compressor.compress(data)) / len(data)
        log_length = log(len(data))
        if ratio < np.interp(log_length, self.log_lengths, self.lowest):
            return ratio, -1
        return ratio, int(ratio > np.interp(log_length, self.log_lengths, self.highest))

    def odd_chunk_shares(
        self, text: bytes, overall_band_position: int
    ) -> tuple[float, float]:
        chunk_size = self.rules.chunk_bytes
        if len(text) <= chunk_size:
            return float(overall_band_position < 0), float(overall_band_position > 0)
        bytes_by_band_position = Counter()
        for start in range(0, len(text), chunk_size):
            chunk = text[start : start + chunk_size]
            bytes_by_band_position[self.placed(chunk)[1]] += len(chunk)
        return bytes_by_band_position[-1] / len(text), bytes_by_band_position[1] / len(
            text
        )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a duplicate n-gram. Candidates are found by hash, then verified by exact match."""
    if len(words) <= WINDOW_WORDS:
        return 0
    ngrams = zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS)))
    hashes = np.fromiter(map(hash, ngrams), np.int64, len(words) - WINDOW_WORDS + 1)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not duplicate_hashes.size:
        return 0
    first_start_by_ngram: dict[bytes, int] = {}
    duplicate_mask = np.zeros(len(hashes), np.int8)
    for start in np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist():
        first_start = first_start_by_ngram.setdefault(
            b" ".join(words[start : start + WINDOW_WORDS]), start
        )
        if first_start != start:
            duplicate_mask[first_start] = duplicate_mask[start] = 1
    return int(
        np.count_nonzero(np.convolve(duplicate_mask, np.ones(WINDOW_WORDS, np.int8)))
    )
