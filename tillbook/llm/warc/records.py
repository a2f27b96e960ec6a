"""Parse and serialize WARC records. Headers can be read without reading the content block.

Files are uncompressed or gzip. In gzip files written here, each record is a separate member whose
"sl" extra field stores its compressed and uncompressed sizes, as in the archives of common
crawlers. This lets a reader skip the record without decompressing it.
"""

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from io import SEEK_CUR
from typing import BinaryIO
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with no timestamp, ending just before the two sizes in its only extra field.
_GZIP_MEMBER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
)
_TWO_SIZES, _TWO_SIZES_BYTES = "<II", 8
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
# Read headers in small chunks to avoid decompressing much of a block that may be skipped.
_HEADER_STEP, _BLOCK_STEP = 512, 1 << 14
_MAX_HEADER_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def read_records(
    file: BinaryIO, should_read_block: Callable[[dict[str, str]], bool]
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's headers (with lowercase names) and its block, or None if skipped."""
    stream = _DecompressingReader(file)
    while (header_bytes := stream.read_head()) is not None:
        version, headers = parse_headers(header_bytes)
        if (
            not version.startswith("WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(
                f"A record starts with {header_bytes[:40]!r} or has no length."
            )
        size = int(headers["content-length"])
        yield headers, (
            stream.read(size) if should_read_block(headers) else stream.skip(size)
        )


def parse_headers(header_bytes: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP header into its start line and fields, comma-joining repeated fields."""
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\n")
    fields: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line.strip(), fields


def split_payload(headers: Mapping[str, str], block: bytes) -> tuple[int | None, bytes]:
    """Return the HTTP status, if any, and the de-chunked body. A non-HTTP block is returned as is."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    header_bytes, *body = _BLANK_LINE.split(block, maxsplit=1)
    start_line, fields = parse_headers(header_bytes)
    status_match = re.match(r"HTTP/\S+ +(\d{3})", start_line)
    is_chunked = "chunked" in fields.get("transfer-encoding", "").lower()
    return status_match and int(status_match[1]), (
        _decode_chunked(b"".join(body)) if is_chunked else b"".join(body)
    )


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, percent-encoding control characters so none can end a header line."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (
        _CONTROL_CHARS.sub(lambda match: quote(match[0]), f"{k}: {v}")
        for k, v in fields.items()
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def build_gzip_member(record: bytes, level: int) -> bytes:
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack(_TWO_SIZES, zlib.crc32(record), len(record))
    member_size = (
        len(_GZIP_MEMBER_PREFIX) + _TWO_SIZES_BYTES + len(deflated) + len(trailer)
    )
    return (
        _GZIP_MEMBER_PREFIX
        + struct.pack(_TWO_SIZES, member_size, len(record))
        + deflated
        + trailer
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Some crawlers store it already decoded but keep the header."""
    chunks, position = [], 0
    size_pattern = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(;[^\n]*)?\r?\n")
    while (size_match := size_pattern.match(body, position)) and (
        size := int(size_match[1], 16)
    ):
        chunks.append(body[size_match.end() : size_match.end() + size])
        position = min(size_match.end() + size, len(body))
    return b"".join(chunks) if size_match or chunks else body


class _DecompressingReader:
    """Buffered reader over a seekable plain or gzip file that decompresses on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        self._buffer = bytearray()
        self._inflater = None
        # The current gzip member's end offset and remaining uncompressed bytes, if its header has sizes.
        self._member_end = self._member_left = 0

    def read_head(self) -> bytes | None:
        """Return the next header, including its trailing blank line, or None at end of file."""
        search_start = 0
        while True:
            if self._buffer[:1].isspace():
                self._buffer, search_start = self._buffer.lstrip(), 0
            if delimiter := _BLANK_LINE.search(self._buffer, search_start):
                return self.read(delimiter.end())
            search_start = max(0, len(self._buffer) - 3)
            if search_start > _MAX_HEADER_BYTES or not self._fill(_HEADER_STEP):
                if self._buffer:
                    raise CorruptArchiveError("A header does not end.")
                return None

    def read(self, size: int) -> bytes:
        while len(self._buffer) < size:
            if not self._fill(_BLOCK_STEP):
                raise CorruptArchiveError("The file ends inside a record.")
        content = bytes(self._buffer[:size])
        del self._buffer[:size]
        return content

    def skip(self, size: int) -> None:
        remaining = size - len(self._buffer)
        if remaining > 0 and not self._compressed:
            self._buffer.clear()
            self._jump_to(self._file.tell() + remaining)
        elif 0 < remaining <= self._member_left <= remaining + len(b"\r\n\r\n"):
            self._buffer.clear()
            self._inflater, self._member_left = None, 0
            self._jump_to(self._member_end)
        else:
            for start in range(0, size, _BLOCK_STEP):
                self.read(min(_BLOCK_STEP, size - start))

    def _jump_to(self, position: int) -> None:
        try:
            self._file.seek(position - 1)
        except OSError as error:
            raise CorruptArchiveError("The file ends inside a record.") from error
        if not self._file.read(1):
            raise CorruptArchiveError("The file ends inside a record.")

    def _fill(self, chunk_size: int) -> bool:
        raw = self._file.read(chunk_size)
        if not raw and self._inflater:
            raise CorruptArchiveError("The file ends inside a gzip member.")
        self._buffer += self._inflate(raw) if raw and self._compressed else raw
        return bool(raw)

    def _inflate(self, raw: bytes) -> bytes:
        if not self._inflater:
            self._inflater, self._member_left = (
                zlib.decompressobj(16 + zlib.MAX_WBITS),
                0,
            )
            sizes = raw[len(_GZIP_MEMBER_PREFIX) :][:_TWO_SIZES_BYTES]
            if (
                len(sizes) == _TWO_SIZES_BYTES
                and raw[3] & 4
                and raw[10:16] == _GZIP_MEMBER_PREFIX[10:]
            ):
                member_size, self._member_left = struct.unpack(_TWO_SIZES, sizes)
                self._member_end = self._file.tell() - len(raw) + member_size
        try:
            content = self._inflater.decompress(raw)
        except zlib.error as error:
            raise CorruptArchiveError(f"A gzip member is damaged: {error}.") from error
        self._member_left -= len(content)
        if self._inflater.eof:
            self._file.seek(-len(self._inflater.unused_data), SEEK_CUR)
            self._inflater = None
        return content
