"""Byte-level encoding and streaming parsing of WARC records (ISO 28500)."""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from urllib.parse import quote

VERSION = "WARC/1.1"
COMPRESSION_LEVEL = 3

_HEADER_TERMINATOR = b"\r\n\r\n"
_CONTROL_CHAR_ESCAPES = {code: quote(chr(code)) for code in (*range(0x20), 0x7F)}

# A gzip header (RFC 1952) whose extra field "LF" holds the compressed and uncompressed member size.
# Other readers ignore the field; this reader uses it to skip a record without decompressing it.
_GZIP_HEADER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff"
_MEMBER_PREFIX = _GZIP_HEADER + b"\x14\0LF\x10\0"
_MEMBER_SIZES = struct.Struct("<QQ")
_MEMBER_HEADER_BYTES = len(_MEMBER_PREFIX) + _MEMBER_SIZES.size
_MEMBER_TRAILER = struct.Struct("<II")

# Suffix of an empty gzip member: an empty deflate block, then a zero checksum and size.
_EMPTY_MEMBER_SUFFIX = b"\x03\0" + _MEMBER_TRAILER.pack(0, 0)
SPLITS_PER_FILE = 64

_HEADER_CHUNK_BYTES = 512
_INPUT_CHUNK_BYTES = 4096
_SKIP_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not valid WARC."""


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting null headers and escaping control characters."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [
        line if line.isprintable() else line.translate(_CONTROL_CHAR_ESCAPES)
        for line in lines
    ]
    record = b"".join(
        (
            "\r\n".join([VERSION, *lines]).encode(),
            _HEADER_TERMINATOR,
            block,
            _HEADER_TERMINATOR,
        )
    )
    deflated = zlib.compress(record, COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    sizes = _MEMBER_SIZES.pack(
        _MEMBER_HEADER_BYTES + len(deflated) + _MEMBER_TRAILER.size, len(record)
    )
    trailer = _MEMBER_TRAILER.pack(zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return b"".join((_MEMBER_PREFIX, sizes, deflated, trailer))


def encode_footer(end_offsets: Sequence[int]) -> bytes:
    """Encode an empty gzip member whose extra field "LS" is a sparse index of record end offsets.

    The last of ``end_offsets`` is the start of the footer. Other readers see only an empty member.
    """
    field = struct.pack(f"<{len(end_offsets)}QB", *end_offsets, len(end_offsets))
    field_header = struct.pack("<H2sH", len(field) + 4, b"LS", len(field))
    return b"".join((_GZIP_HEADER, field_header, field, _EMPTY_MEMBER_SUFFIX))


def read_split_offsets(file: io.IOBase, size: int) -> list[int]:
    """Return the split offsets in a file's footer, or an empty list if it has no valid footer."""
    file.seek(max(0, size - len(encode_footer([0] * SPLITS_PER_FILE))))
    tail = file.read()
    field = tail.removesuffix(_EMPTY_MEMBER_SUFFIX)
    if not field or not 0 < 8 * field[-1] < len(field):
        return []
    offsets = struct.unpack(f"<{field[-1]}Q", field[-1 - 8 * field[-1] : -1])
    footer = encode_footer(offsets)
    # In concatenated archives, the last footer indexes only its own segment.
    return (
        list(offsets[:-1])
        if tail.endswith(footer) and offsets[-1] + len(footer) == size
        else []
    )


def iter_records(
    file: io.BufferedReader, end: int | None = None
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a function that reads its block.

    A block that is not read before the iterator advances is skipped. The file may be uncompressed,
    gzipped per record or gzipped as a whole. Reading runs from the current file position to
    ``end``, which must be a split offset or the end of the file.
    """
    reader = _DecompressingReader(file, end)
    while (raw_headers := reader.read_head()) is not None:
        headers = _parse_fields(raw_headers)
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record does not state its length")
        length, start = int(headers["content-length"]), reader.position
        yield headers, lambda length=length: reader.read(length)
        reader.skip(start + length + len(_HEADER_TERMINATOR) - reader.position)


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the HTTP body, decoding chunked transfer encoding. Non-HTTP blocks are unchanged."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block
    raw_headers, _, body = block.partition(_HEADER_TERMINATOR)
    if "chunked" not in _parse_fields(raw_headers).get("transfer-encoding", "").lower():
        return body
    stream, chunks = io.BytesIO(body), []
    try:
        while (size := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        # Some crawlers store the decoded body but keep the Transfer-Encoding header.
        return body
    return b"".join(chunks)


def _parse_fields(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


class _DecompressingReader:
    """Reads a plain or gzipped file, decompressing only as many bytes as requested."""

    def __init__(self, file: io.BufferedReader, end: int | None):
        self._file, self._end = file, end
        self._gzipped = file.peek(2)[:2] == _MEMBER_PREFIX[:2]
        self._ready = self._input = b""
        self._inflater = self._member_end = None
        self._member_left = 0
        self.position = 0

    def read_head(self) -> bytes | None:
        while (end := self._ready.find(_HEADER_TERMINATOR)) < 0 and b"WARC/".startswith(
            self._ready[:5]
        ):
            if not (chunk := self._more(_HEADER_CHUNK_BYTES)):
                break
            self._ready += chunk
        if not self._ready:
            return None
        if end < 0 or not self._ready.startswith(b"WARC/"):
            raise CorruptArchiveError(
                f"no record header at byte {self.position} of the content"
            )
        return self.read(end + len(_HEADER_TERMINATOR))[:end]

    def read(self, count: int) -> bytes:
        parts, self._ready = [self._ready[:count]], self._ready[count:]
        remaining = count - len(parts[0])
        while remaining:
            parts.append(self._more(remaining))
            if not parts[-1]:
                raise CorruptArchiveError("the file ends inside a record")
            remaining -= len(parts[-1])
        self.position += count
        return b"".join(parts)

    def skip(self, count: int) -> None:
        unbuffered_bytes = count - len(self._ready)
        reaches_member_end = (
            self._member_end is not None and unbuffered_bytes == self._member_left
        )
        # If the block was read, decompress the rest of the member so that its CRC is verified.
        if unbuffered_bytes > len(_HEADER_TERMINATOR) and (
            reaches_member_end or not self._gzipped
        ):
            self._file.seek(
                (self._member_end or self._file.tell() + unbuffered_bytes) - 1
            )
            if not self._file.read(1):
                raise CorruptArchiveError("the file ends inside a record")
            self._ready, self._inflater = b"", None
            self.position += count
        else:
            for skipped in range(0, count, _SKIP_CHUNK_BYTES):
                self.read(min(_SKIP_CHUNK_BYTES, count - skipped))

    def _more(self, max_bytes: int) -> bytes:
        if not self._gzipped:
            return self._file.read(max_bytes)
        while self._inflater or self._begin_member():
            compressed = self._input or self._file.read(_INPUT_CHUNK_BYTES)
            try:
                data = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            self._input = self._inflater.unconsumed_tail
            self._member_left -= len(data)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = None
            elif not compressed and not data:
                raise CorruptArchiveError("the file ends inside a gzip member")
            if data:
                return data
        return b""

    def _begin_member(self) -> bool:
        if (start := self._file.tell()) == self._end:
            return False
        self._input, self._member_end = self._file.read(_MEMBER_HEADER_BYTES), None
        if len(self._input) == _MEMBER_HEADER_BYTES and self._input.startswith(
            _MEMBER_PREFIX
        ):
            size, self._member_left = _MEMBER_SIZES.unpack_from(
                self._input, len(_MEMBER_PREFIX)
            )
            self._member_end = start + size
        if self._input:
            self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        return bool(self._input)
