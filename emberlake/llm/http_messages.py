"""Metadata parsing and payload decoding for archived HTTP messages (RFC 9110 and RFC 9112)."""

import io
import re
import zlib
from collections.abc import Mapping

_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})(?: |$)")


def status_code(start_line: str | None) -> int | None:
    """Return the status code of a response, or ``None`` for a request."""
    match = _STATUS_LINE.match(start_line or "")
    return int(match[1]) if match else None


def media_type(headers: Mapping[str, str]) -> str | None:
    """Return the lowercase Content-Type, without parameters such as charset."""
    return headers.get("content-type", "").partition(";")[0].strip().lower() or None


def decoded(payload: bytes, headers: Mapping[str, str], max_bytes: int) -> bytes | None:
    """Decode the payload's chunked, gzip and deflate encodings.

    Return ``None`` if an encoding is unsupported, or the payload is corrupt or decompresses to over ``max_bytes``.
    """
    encodings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    try:
        for encoding in reversed(encodings.lower().replace(",", " ").split()):
            if encoding == "identity" or not payload:
                continue
            payload = (
                _decode_chunked(payload)
                if encoding == "chunked"
                else _decompress(payload, encoding, max_bytes)
            )
    except (ValueError, zlib.error):
        return None
    return payload


def _decode_chunked(payload: bytes) -> bytes:
    stream, chunks = io.BytesIO(payload), []
    while size := int(stream.readline().partition(b";")[0], 16):
        if not 0 < size < len(payload):
            raise ValueError("a chunk has an impossible size")
        chunks.append(stream.read(size))
        if stream.readline().strip():
            raise ValueError("a chunk is longer than it says")
    return b"".join(chunks)


def _decompress(payload: bytes, encoding: str, max_bytes: int) -> bytes:
    window_bits = _window_bits(payload, encoding)
    content = bytearray()
    while payload:
        decompressor = zlib.decompressobj(window_bits)
        content += decompressor.decompress(payload, max_bytes - len(content) + 1)
        if len(content) > max_bytes or not decompressor.eof:
            raise ValueError("the content is too large or cut short")
        payload = decompressor.unused_data
    return bytes(content)


def _window_bits(payload: bytes, encoding: str) -> int:
    if encoding in ("gzip", "x-gzip"):
        return zlib.MAX_WBITS | 16
    if encoding != "deflate":
        raise ValueError(f"the coding {encoding} is not known")
    # Some servers omit the zlib header that the deflate encoding requires.
    has_header = (
        payload[0] & 0x0F == zlib.DEFLATED and int.from_bytes(payload[:2]) % 31 == 0
    )
    return zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
