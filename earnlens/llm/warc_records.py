"""Parse and serialize WARC records (ISO 28500), uncompressed or with one gzip member per record."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

_CHUNK_BYTES = 2**12
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the WARC standard's optional "sl" field: compressed and uncompressed sizes.
_SIZED_HEADER_FORMAT = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER_FORMAT)
_DEFLATE_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"

_FIELD_NAME_PATTERN = re.compile(r"[!#$%&'*+.^_`|~0-9A-Za-z-]+")
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated, corrupt or not a WARC file."""


class Record(NamedTuple):
    """A parsed record. Header names are lowercased, and repeated headers are comma-joined."""

    headers: dict[str, str]
    block: bytes | None


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record. Percent-encodes header control characters to prevent header injection."""
    lines = ["WARC/1.1"]
    for name, value in headers.items():
        if not _FIELD_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} cannot be the name of a header")
        lines.append(
            f"{name}: "
            + _CONTROL_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        )
    lines.append(f"Content-Length: {len(block)}")
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as one gzip member, with its sizes in the header so readers can skip it."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record))
    sizes = (_SIZED_HEADER_BYTES + len(body), len(record))
    return (
        struct.pack(_SIZED_HEADER_FORMAT, _DEFLATE_WITH_EXTRA, _SKIP_LENGTHS, *sizes)
        + body
    )


def read_records(
    file: BinaryIO,
    start: int,
    end: int,
    predicate: Callable[[dict[str, str]], bool],
    include_blocks: bool,
) -> Iterator[Record]:
    """Yield the records in a byte range of `file` whose headers satisfy `predicate`.

    Content blocks are returned only if `include_blocks` is set. Blocks that are not returned are
    skipped, and only need decompressing when their gzip member does not declare its size.
    """
    stream = _open_stream(file, start, end)
    while raw_headers := stream.read_head():
        headers = _parse_headers(raw_headers)
        size = int(headers["content-length"])
        is_match = predicate(headers)
        if is_match and include_blocks:
            block = stream.read(size)
            if stream.read(len(BLANK_LINE)) != BLANK_LINE:
                raise CorruptArchiveError(
                    "a record does not end where its Content-Length says"
                )
            yield Record(headers, block)
        else:
            stream.skip(size + len(BLANK_LINE))
            if is_match:
                yield Record(headers, None)


def iter_record_offsets(file: BinaryIO, size: int) -> Iterator[int | None]:
    """Yield the start offset of each complete record, or None if it starts inside a gzip member."""
    stream, start = _open_stream(file, 0, size), 0
    while raw_headers := stream.read_head():
        stream.skip(
            int(_parse_headers(raw_headers)["content-length"]) + len(BLANK_LINE)
        )
        yield start
        start = stream.entry_point()


def _open_stream(file: BinaryIO, start: int, end: int) -> _PlainStream:
    file.seek(start)
    return (_GzipStream if file.read(2) == _GZIP_MAGIC else _PlainStream)(
        file, start, end
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", raw_headers.decode(errors="replace").strip("\r\n")
    ).split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(
            f"expected a WARC header with a Content-Length, found {raw_headers[:40]!r}"
        )
    return headers


class _PlainStream:
    """Buffered reader over a byte range of an uncompressed file."""

    def __init__(self, file: BinaryIO, start: int, end: int):
        self._file = file
        self._position = start
        self._end = end
        self._buffer = bytearray()

    def read_head(self) -> bytes:
        """Read through the next blank line. Return empty bytes at the end of the range."""
        while (separator_index := self._buffer.find(BLANK_LINE)) < 0:
            if len(
                self._buffer
            ) > _CHUNK_BYTES and not self._buffer.lstrip().startswith(b"WARC/"):
                raise CorruptArchiveError(
                    f"expected a WARC header, found {bytes(self._buffer[:40])!r}"
                )
            if not self._fill(max(_CHUNK_BYTES // 4, len(self._buffer))):
                if self._buffer.strip():
                    raise CorruptArchiveError("the file ends within a header")
                return b""
        return self.read(separator_index + len(BLANK_LINE))

    def read(self, size: int) -> bytes:
        while len(self._buffer) < size:
            if not self._fill(max(size - len(self._buffer), _CHUNK_BYTES)):
                raise CorruptArchiveError("the file ends within a record")
        data = bytes(self._buffer[:size])
        del self._buffer[:size]
        return data

    def skip(self, size: int) -> None:
        while size > len(self._buffer):
            size -= len(self._buffer)
            self._buffer.clear()
            if self._step_over(size):
                return
            if not self._fill(min(size, 256 * _CHUNK_BYTES)):
                raise CorruptArchiveError("the file ends within a record")
        del self._buffer[:size]

    def entry_point(self) -> int | None:
        """Return the offset of the next unread byte, or None if a reader cannot start there."""
        return self._position - len(self._buffer)

    def _fill(self, size: int) -> bool:
        """Append up to `size` bytes to the buffer. Return False at the end of the range."""
        data = self._peek(size)
        self._position += len(data)
        self._buffer += data
        return bool(data)

    def _step_over(self, size: int) -> bool:
        """Try to seek `size` bytes past the buffer without reading them. Return True on success."""
        can_skip = self._position + size <= self._end
        self._position += size * can_skip
        return can_skip

    def _peek(self, size: int) -> bytes:
        self._file.seek(self._position)
        return self._file.read(min(size, self._end - self._position))


class _GzipStream(_PlainStream):
    """Buffered reader that decompresses the gzip members in a byte range of a file."""

    _inflater = None

    def entry_point(self) -> int | None:
        while not (self._buffer or self._inflater is None or self._inflater.eof):
            self._fill(_CHUNK_BYTES)
        return None if self._buffer else self._position

    def _fill(self, size: int) -> bool:
        data = self._peek(size + _SIZED_HEADER_BYTES)
        if self._inflater is None or self._inflater.eof:
            if not data:
                return False
            self._open_member(data)
        try:
            decompressed = self._inflater.decompress(data, size)
        except zlib.error as error:
            raise CorruptArchiveError(str(error)) from error
        if not (data or decompressed):
            raise CorruptArchiveError("the file ends within a gzip member")
        inflater = self._inflater
        unconsumed = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        self._position += len(data) - len(unconsumed)
        self._left_in_member -= len(decompressed)
        self._buffer += decompressed
        return True

    def _open_member(self, data: bytes) -> None:
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        header = data.ljust(_SIZED_HEADER_BYTES)
        *signature, compressed_size, uncompressed_size = struct.unpack_from(
            _SIZED_HEADER_FORMAT, header
        )
        self._member_end = self._position + compressed_size
        self._left_in_member = (
            uncompressed_size
            if signature == [_DEFLATE_WITH_EXTRA, _SKIP_LENGTHS]
            else -1
        )

    def _step_over(self, size: int) -> bool:
        can_skip = size == self._left_in_member and self._member_end <= self._end
        if can_skip:
            self._position, self._inflater = self._member_end, None
        return can_skip
