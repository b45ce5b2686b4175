"""SentencePiece BPE encoding (using a prefix table) and decoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of its
own text (Berglund and van der Merwe, 2023). Dropping the last piece from a prefix's encoding therefore gives the
encoding of a shorter prefix, so only the *last piece* of each prefix is stored. An Aho-Corasick automaton finds
the pieces that end at each position, and the one compatible with the preceding piece is added to the table.
Token ids are then recovered by backtracking. Encoding time is linear in the length of the text.
"""

import codecs
import re
from array import array
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property, partial
from math import inf

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce

from emberlake.functions.columns import column
from emberlake.llm.documents import utf8_or_empty
from emberlake.llm.piece_model import SPACE_MARK, Kind, PieceModel
from emberlake.llm.tasks import annotate

# Per-task cache limits: the total characters in cached words, and the number of tested piece pairs.
MEMO_SIZE = 3_000_000
MEMO_PAIRS = 1_500_000

_REPLACE_EACH_BYTE = "emberlake-replace-each-byte"
codecs.register_error(
    _REPLACE_EACH_BYTE, lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
)


def encode(
    docs: DataFrame,
    model: PieceModel,
    add_start: bool = False,
    add_end: bool = True,
    text_column: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each text and return the ``carry`` columns (default: all) plus the token ``ids``. Does not shuffle.

    A null or empty text yields only the requested BOS and EOS ids. Duplicate rows are encoded independently.
    """
    encoder = Encoder(model, add_start, add_end)
    return annotate(
        docs,
        utf8_or_empty(text_column),
        lambda text: (encoder(text),),
        "ids array<int>",
        carry,
    )


def decode(
    rows: DataFrame,
    model: PieceModel,
    ids_column: str = "ids",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Decode each row's token ids and return the ``carry`` columns (default: all) plus the ``decoded`` text.

    A null array is treated as empty, null ids are skipped, and out-of-vocabulary ids decode as the unknown piece.
    """
    decoder = Decoder(model)
    ids = coalesce(array_compact(column(ids_column).cast("array<long>")), F.array())
    return annotate(
        rows, ids, lambda token_ids: (decoder(token_ids),), "decoded string", carry
    )


def encode_and_decode(
    docs: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``encode`` (with an EOS id) and ``decode`` in a single Python pass, showing each text as a model sees it."""
    encoder, decoder = Encoder(model), Decoder(model)

    def round_trip(text: bytes) -> tuple[np.ndarray, str]:
        ids = encoder(text)
        return ids, decoder(ids)

    return annotate(
        docs,
        utf8_or_empty(text_column),
        round_trip,
        "ids array<int>, decoded string",
        carry,
    )


class _BoundedCache(dict):
    """Memoizes a function. The cache is cleared whenever the total length of its keys exceeds ``MEMO_SIZE``."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function, self.size = function, 0

    def __missing__(self, key):
        self.size += len(key)
        if self.size > MEMO_SIZE:
            self.clear()
            self.size = len(key)
        result = self[key] = self.function(key)
        return result


def _word_pattern(pieces: Collection[str]) -> re.Pattern:
    """Return the finest pre-tokenization regex that never splits a piece, so words can be encoded and cached separately.

    The candidates split after every run of letters, only before spaces, or not at all.
    """
    characters = {*"".join(pieces), *map(chr, range(128))} - {SPACE_MARK}
    non_letters = re.escape(
        "".join(sorted(c for c in characters if not c.isalpha() and c <= "\uffff"))
    )
    regexes = (
        f"{SPACE_MARK}*[{non_letters}]*[^{SPACE_MARK}{non_letters}]*",
        f"{SPACE_MARK}*[^{SPACE_MARK}]*",
        ".*",
    )
    patterns = (re.compile(f"(?=.){regex}", re.DOTALL) for regex in regexes)
    return next(pattern for pattern in patterns if all(map(pattern.fullmatch, pieces)))


def _merge_history(
    scores: Mapping[str, float], piece: str
) -> list[tuple[str, str, float]]:
    """Run BPE on the piece's characters and return (first symbol, last symbol, next merge score) for each step."""
    symbols, steps = list(piece), []
    while True:
        pair_scores = [
            scores.get(left + right, -inf) for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(pair_scores, default=-inf)
        steps.append((symbols[0], symbols[-1], best_score))
        if best_score == -inf:
            return steps
        index = pair_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class _PairValidator:
    """Checks whether two pieces can be adjacent in a BPE encoding.

    The automaton holds a reference to this object, and the garbage collector cannot traverse an automaton. This
    object must not reference the encoder, or the resulting reference cycle would leak every task's caches.
    """

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.history = _BoundedCache(partial(_merge_history, scores))
        self.pairs_tested = 0

    def __call__(self, left: str, right: str) -> bool:
        """Return whether both pieces form before any merge across their boundary. Ties go to the leftmost merge."""
        self.pairs_tested += 1
        right_steps = self.history[right]
        is_right_reachable = right_steps[-1][0] == right
        if not (left and is_right_reachable):
            return is_right_reachable
        left_steps = self.history[left]
        left_index = 0
        right_index = 0
        while True:
            _, left_symbol, left_score = left_steps[left_index]
            right_symbol, _, right_score = right_steps[right_index]
            boundary_score = self.scores.get(left_symbol + right_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1


class Encoder:
    """Encodes UTF-8 text as token ids."""

    def __init__(
        self, model: PieceModel, add_start: bool = False, add_end: bool = True
    ):
        self.ids = model.ids_of(Kind.NORMAL)
        self.compatible = _PairValidator(
            {piece: model.scores[token_id] for piece, token_id in self.ids.items()}
        )
        self.byte_ids = {
            int(piece[1:-1], 16): token_id
            for piece, token_id in model.ids_of(Kind.BYTE).items()
        }
        if any(character not in self.ids for character in set("".join(self.ids))):
            raise ValueError(
                "the model has pieces whose characters are not pieces themselves"
            )
        self.prefix = SPACE_MARK if model.dummy_prefix else ""
        self.start = array("i", [model.start_id] * add_start).tobytes()
        self.end = array("i", [model.end_id] * add_end).tobytes()
        self.word = _word_pattern(self.ids)
        self.encoded = _BoundedCache(self._encoded)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Automaton that matches all pieces by end position, giving (piece, length, predecessor compatibility cache)."""
        automaton = ahocorasick.Automaton()
        for piece in self.ids:
            automaton.add_word(
                piece,
                (
                    piece,
                    len(piece),
                    _BoundedCache(partial(self.compatible, right=piece)),
                ),
            )
        automaton.make_automaton()
        return automaton

    def __call__(self, text: bytes) -> np.ndarray:
        normalized = (
            self.prefix + text.decode(errors="replace").replace(" ", SPACE_MARK)
            if text
            else ""
        )
        packed_ids = b"".join(
            map(self.encoded.__getitem__, self.word.findall(normalized))
        )
        return np.frombuffer(self.start + packed_ids + self.end, np.intc)

    def prefix_table(self, word: str) -> list[str]:
        """Return the last piece of the prefix ending at each character, or "" for an out-of-vocabulary character.

        The table ends with an empty sentinel, so index -1 serves as the piece before the start of the word.
        """
        if self.compatible.pairs_tested > MEMO_PAIRS:
            del self.automaton
            self.compatible.pairs_tested = 0
        table = [""] * (len(word) + 1)
        for end, (piece, length, can_follow) in self.automaton.iter(word):
            if not table[end] and can_follow[table[end - length]]:
                table[end] = piece
        return table

    def _encoded(self, word: str) -> bytes:
        table, ids, end = self.prefix_table(word), array("i"), len(word) - 1
        while end >= 0:
            if piece := table[end]:
                ids.append(self.ids[piece])
                end -= len(piece)
            else:
                ids.extend(self.byte_ids[byte] for byte in reversed(word[end].encode()))
                end -= 1
        ids.reverse()
        return ids.tobytes()


class Decoder:
    """Decodes token ids to text. Each invalid UTF-8 byte becomes one replacement character."""

    def __init__(self, model: PieceModel):
        surfaces = [piece.replace(SPACE_MARK, " ").encode() for piece in model.pieces]
        for piece, token_id in model.ids_of(Kind.BYTE).items():
            surfaces[token_id] = bytes([int(piece[1:-1], 16)])
        self.unknown_id = model.kinds.index(Kind.UNKNOWN)
        surfaces[self.unknown_id] = model.unknown_surface.encode()
        self.surfaces = np.array(surfaces, object)
        self.is_control = np.equal(model.kinds, Kind.CONTROL)
        self.has_dummy_prefix = [
            model.dummy_prefix and piece.startswith(SPACE_MARK)
            for piece in model.pieces
        ]

    def __call__(self, ids: np.ndarray) -> str:
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        # Control pieces produce no text, but the bytes on either side must not combine into one character.
        controls = np.flatnonzero(self.is_control[ids]).tolist()
        runs = [
            ids[prev + 1 : end]
            for prev, end in zip([-1, *controls], [*controls, len(ids)])
            if prev + 1 < end
        ]
        text = "".join(
            b"".join(self.surfaces[run].tolist()).decode(errors=_REPLACE_EACH_BYTE)
            for run in runs
        )
        return text[1:] if runs and self.has_dummy_prefix[runs[0][0]] else text
