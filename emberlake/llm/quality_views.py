"""Extract the two document views used for co-training, each as a fixed-length list of binned features.

The *content* view holds lexical statistics of the full text. The *metadata* view uses only what a crawl listing
shows about a page: its source, title (the first line), size and layout.
"""

from collections import Counter
from math import log2, sqrt
from operator import eq
from string import ascii_uppercase, digits, punctuation

# Ratios and sizes are discretized to bin indices below this value.
NUM_BINS = 16

_SENTENCE_MARKS = b".,"
_CHARACTER_CLASSES = (
    ascii_uppercase.encode(),
    digits.encode(),
    _SENTENCE_MARKS,
    punctuation.encode().translate(None, _SENTENCE_MARKS),
)
_SHORT_WORD_BYTES = 3


def extract_content_features(text: bytes) -> list[int]:
    """Return binned features for character classes, word lengths, and word and bigram repetition."""
    words = text.split()
    counts = Counter(words)
    word_stats = (
        len(words) - len(counts),
        max(counts.values(), default=1) - 1,
        sum(map(eq, words, words[1:])),
        len(words[1:]) - len(set(zip(words, words[1:]))),
        sum(count for word, count in counts.items() if len(word) <= _SHORT_WORD_BYTES),
    )
    return [
        *_character_class_bins(text),
        *(_ratio_bin(count, len(words)) for count in word_stats),
    ]


def extract_layout_features(text: bytes) -> list[int]:
    """Return binned features for page size, mean line length, and title length, repetition and character classes."""
    title = text.lstrip().partition(b"\n")[0]
    title_words = title.split()
    return [
        _size_bin(len(text)),
        _size_bin(len(text) / (text.count(b"\n") + 1)),
        _size_bin(len(title)),
        _ratio_bin(len(title_words) - len(set(title_words)), len(title_words)),
        *_character_class_bins(title),
    ]


def _character_class_bins(text: bytes) -> list[int]:
    return [
        _ratio_bin(len(text) - len(text.translate(None, chars)), len(text))
        for chars in _CHARACTER_CLASSES
    ]


def _ratio_bin(count: int, total: int) -> int:
    """Bin ``count / total`` on a square-root scale, which has the highest resolution near 0."""
    return int(NUM_BINS / 2 * sqrt(count / total)) if total else NUM_BINS - 1


def _size_bin(size: float) -> int:
    return min(int(log2(size + 1)), NUM_BINS - 1)
