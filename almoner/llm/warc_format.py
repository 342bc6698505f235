"""Encode and parse individual WARC records, either uncompressed or as one gzip member per record."""

import io
import re
import zlib
from collections.abc import Mapping
from itertools import islice
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
PLAIN_MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 4096
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
# A real header matches once, plus once per URI ending like a version line. The cap limits rescans of the same bytes.
_MAX_VERSION_LINES = 8
_CONTENT_LENGTH = re.compile(rb"(?i)\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n")


class Record(NamedTuple):
    """A record's header and content block, and the file offset at which the next record must start."""

    header: bytes
    block: bytes
    successor: int


def encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header with its terminating blank line, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lower-case field name."""
    lines = (
        re.sub(rb"\r\n[ \t]+", b" ", header).decode(errors="replace").split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines if line)
    }


def encode_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Encode a complete record, gzip-compressed unless ``gzip_level`` is None."""
    uncompressed = (
        encode_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + BLANK_LINE
    )
    return (
        uncompressed
        if gzip_level is None
        else zlib.compress(uncompressed, gzip_level, _GZIP_WBITS)
    )


def _parse_block_bounds(buffer: bytearray) -> tuple[int, int] | None:
    """Return the block's start and end, or None if the header is incomplete. Raise ValueError if it is malformed."""
    if len(buffer) > len(PLAIN_MAGIC) + 2 and not _VERSION_LINE.match(buffer):
        raise ValueError("no version line")
    excess_match = next(
        islice(_VERSION_LINE.finditer(buffer), _MAX_VERSION_LINES, None), None
    )
    header_end = buffer.find(BLANK_LINE, 0, excess_match and excess_match.start())
    if header_end < 0 and excess_match:
        raise ValueError("a run of version lines")
    if header_end < 0:
        return None
    block_start = header_end + len(BLANK_LINE)
    length_match = _CONTENT_LENGTH.search(buffer, 0, block_start)
    if not length_match:
        raise ValueError("no length")
    return block_start, block_start + int(length_match[1])


def _read_more(file: BinaryIO, size_hint: int = 0) -> bytes:
    if chunk := file.read(max(_READ_BYTES, size_hint)):
        return chunk
    raise ValueError("cut off")


def _read_plain(
    file: BinaryIO, offset: int, file_bytes: int, with_block: bool
) -> Record:
    buffer = bytearray()
    while not (bounds := _parse_block_bounds(buffer)):
        buffer += _read_more(file, len(buffer))
    block_start, block_end = bounds
    file.seek(min(offset + block_end, file_bytes))
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise ValueError("wrong length")
    block = b""
    if with_block:
        file.seek(offset + block_start)
        block = file.read(block_end - block_start)
    return Record(
        bytes(buffer[:block_start]), block, offset + block_end + len(BLANK_LINE)
    )


def _read_gzip_member(file: BinaryIO, with_block: bool) -> Record:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    buffer = bytearray()
    size = 0
    bounds = None
    while not decompressor.eof:
        chunk = decompressor.decompress(_read_more(file))
        size += len(chunk)
        if with_block or not bounds:
            buffer += chunk
        bounds = bounds or _parse_block_bounds(buffer)
        if bounds and size > bounds[1] + len(BLANK_LINE):
            break
    if not bounds or size != bounds[1] + len(BLANK_LINE):
        raise ValueError("not exactly one record")
    block = bytes(buffer[slice(*bounds)]) if with_block else b""
    return Record(
        bytes(buffer[: bounds[0]]),
        block,
        file.seek(-len(decompressor.unused_data), io.SEEK_CUR),
    )


def read_record_at(
    file: BinaryIO, offset: int, file_bytes: int, gzipped: bool, with_block: bool
) -> Record | None:
    """Return the well-formed record at ``offset``, or None. ``with_block=False`` keeps memory usage low."""
    file.seek(offset)
    try:
        return (
            _read_gzip_member(file, with_block)
            if gzipped
            else _read_plain(file, offset, file_bytes, with_block)
        )
    except (ValueError, zlib.error):
        return None
