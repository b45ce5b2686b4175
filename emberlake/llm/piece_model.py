"""Parse the vocabulary of a SentencePiece BPE model file."""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO

from pyspark.sql import SparkSession

from emberlake.runtime import files

SPACE_MARK = "▁"

# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_START_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_MERGE_TYPE = 2


class Kind(IntEnum):
    """Piece types, numbered as in the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """The text, merge score and kind of each token id. ``dummy_prefix`` prepends a space to texts when encoding."""

    pieces: Sequence[str]
    scores: Sequence[float]
    kinds: Sequence[int]
    start_id: int = 1
    end_id: int = 2
    dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Load a model from any path that Spark can read."""
        return cls.parse(files.read_bytes(spark, path))

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model. Raise ``ValueError`` if its tokenization cannot be reproduced exactly."""
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALIZER)
        )
        kinds = [entry.get(_KIND, Kind.NORMAL.value) for entry in entries]
        unsupported = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _MERGE_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "rewrites characters or spaces": normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, 1),
            "does not mark leading spaces": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1),
            "has user-defined or unused pieces": Kind.USER_DEFINED in kinds
            or Kind.UNUSED in kinds,
        }
        if errors := [message for message, applies in unsupported.items() if applies]:
            raise ValueError(f"the model {' and '.join(errors)}")
        return cls(
            [entry[_TEXT].decode() for entry in entries],
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
            kinds,
            trainer.get(_START_ID, cls.start_id),
            trainer.get(_END_ID, cls.end_id),
            bool(normalizer.get(_DUMMY_PREFIX, cls.dummy_prefix)),
            trainer.get(_UNKNOWN_SURFACE, cls.unknown_surface.encode()).decode(),
        )

    def ids_of(self, kind: Kind) -> dict[str, int]:
        """Return a mapping from piece to token id for all pieces of the given kind."""
        return {
            piece: token_id
            for token_id, piece in enumerate(self.pieces)
            if self.kinds[token_id] == kind
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield number, _read_varint(stream)
        else:
            yield number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return value
        shift += 7
    raise ValueError("the model file is cut short")
