"""Parse and serialize WARC records (ISO 28500). Headers can be read without loading the payload.

A compressed archive holds one gzip member per record. If a member stores its length in the ``sl`` extra field, as
those written by this module do, its payload can be skipped without decompressing it.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl": magic, method and flags; mtime, level and OS; the field's length,
# name and size. The member's compressed and uncompressed sizes follow.
_MEMBER_START = b"\x1f\x8b\x08\x04"
_MEMBER_ORIGIN = b"\0\0\0\0\0\xff"
_SKIP_FIELD = b"\x0c\0sl\x08\0"
_TWO_SIZES = struct.Struct("<II")
_MEMBER_HEADER_BYTES = (
    len(_MEMBER_START + _MEMBER_ORIGIN + _SKIP_FIELD) + _TWO_SIZES.size
)
_INFLATE_CHUNK_BYTES = 1_024
_READ_CHUNK_BYTES = 16_384


class Record:
    """A WARC record with parsed headers. Its content block is readable only until the next record is requested."""

    def __init__(self, stream: BinaryIO):
        self.headers = _parse_header_fields(iter(stream.readline, b""))
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        self._stream, self._unread = stream, int(self.headers["content-length"])

    def http_head(self) -> tuple[str | None, dict[str, str] | None]:
        """Read the HTTP start line and headers, if the block holds an HTTP message. Call at most once."""
        if not (
            self._unread
            and self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, None
        return self._line().decode(errors="replace").strip(), _parse_header_fields(
            iter(self._line, b"")
        )

    def rest(self) -> bytes:
        """Read the remainder of the block. After ``http_head``, this is the raw payload."""
        content = self._stream.read(self._unread)
        if len(content) < self._unread:
            raise ValueError("a record is cut short")
        self._unread = 0
        return content

    def skip(self) -> None:
        """Skip the remainder of the block."""
        if self._unread:
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
            self.rest()

    def _line(self) -> bytes:
        line = self._stream.readline(self._unread)
        self._unread -= len(line)
        return line


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzip-compressed archive."""
    size, offset = archive.seek(0, io.SEEK_END), 0
    while offset < size:
        archive.seek(offset)
        header = archive.read(_MEMBER_HEADER_BYTES)
        if not (
            header.startswith(_MEMBER_START)
            and header[: -_TWO_SIZES.size].endswith(_SKIP_FIELD)
        ):
            archive.seek(offset)
            yield from _consecutive_records(
                gzip.open(archive) if header.startswith(_GZIP_MAGIC) else archive
            )
            return
        member_bytes, _ = _TWO_SIZES.unpack(header[-_TWO_SIZES.size :])
        offset += member_bytes
        if member_bytes < len(header) or offset > size:
            raise ValueError("a record is cut short")
        member = io.BufferedReader(_GzipMember(header, archive), _INFLATE_CHUNK_BYTES)
        if _starts_record(member):
            yield Record(member)


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding a ``Content-Length`` header for the block."""
    return (
        format_head("WARC/1.1", {**headers, "Content-Length": str(len(block))})
        + block
        + 2 * _LINE_END
    )


def format_head(start_line: str, fields: Mapping[str, str | None]) -> bytes:
    """Serialize a WARC or HTTP start line and headers, omitting null fields and percent-encoding line breaks."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
    ]
    return b"".join(
        line.replace("\r", "%0D").replace("\n", "%0A").encode() + _LINE_END
        for line in lines
    )


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its length in the ``sl`` extra field."""
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = _TWO_SIZES.pack(zlib.crc32(record), len(record))
    sizes = _TWO_SIZES.pack(
        _MEMBER_HEADER_BYTES + len(deflated) + len(trailer), len(record)
    )
    return b"".join(
        [_MEMBER_START, _MEMBER_ORIGIN, _SKIP_FIELD, sizes, deflated, trailer]
    )


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses one gzip member. The checksum is verified when the end is reached."""

    def __init__(self, header: bytes, archive: BinaryIO):
        self.archive = archive
        self.inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self.inflater.decompress(header)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflated = b""
        while not (inflated or self.inflater.eof):
            compressed = self.inflater.unconsumed_tail or self.archive.read(
                _READ_CHUNK_BYTES
            )
            if not compressed:
                raise ValueError("a record is cut short")
            inflated = self.inflater.decompress(compressed, len(buffer))
        buffer[: len(inflated)] = inflated
        return len(inflated)


def _consecutive_records(stream: BinaryIO) -> Iterator[Record]:
    while _starts_record(stream):
        record = Record(stream)
        yield record
        record.skip()


def _starts_record(stream: BinaryIO) -> bool:
    """Consume blank lines and the WARC version line. Return False at the end of the stream."""
    line = next((line for line in iter(stream.readline, b"") if line.strip()), None)
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"expected a record, but found {line[:40]!r}")
    return line is not None


def _parse_header_fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to a blank line, keyed by lower-case name. Unfold folded lines and join repeated fields."""
    fields: dict[str, str] = {}
    name = None
    for line in lines:
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name is not None:
            fields[name] += " " + text.strip(" \t")
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
