"""Serialize WARC 1.1 records (ISO 28500) and recover all valid records from a possibly corrupt file."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_WBITS = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*([^\x00-\x08\x0a-\x1f]*)\r\n")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 20
_STEP_BYTES = 1 << 13


class Record(NamedTuple):
    """A valid record: its start offset (or its gzip member's), its fields keyed by lowercase name, and its block."""

    offset: int
    fields: dict[str, str]
    http_headers: bytes
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and its first validation error."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation."""


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``fields`` that are None and adding the length and digest of ``block``."""
    headers = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join((_VERSION_LINES[-1], lines.encode(), b"\r\n", block, _BLANK_LINE))


def recover_records(
    archive: BinaryIO, start: int = 0, stop: int | None = None
) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges of a seekable plain or gzipped file, in order.

    A valid record has a version line, well-formed fields including all required ones, a matching length and digests,
    and a terminator; a gzip member must also pass its checksum. After a validation failure, scanning resumes one byte
    later to find the next valid member or record. All skipped bytes are reported as a single corrupt range. Only one
    record is held in memory at a time.

    ``start`` and ``stop`` select a byte range and must not fall inside a record or a corrupt range.
    """
    stop = archive.seek(0, io.SEEK_END) if stop is None else stop
    position, gap = start, None
    while position < stop:
        try:
            for record in _read_records_at(archive, position):
                if gap:
                    yield gap._replace(length=position - gap.offset)
                    gap = None
                yield record
            position = archive.tell()
        except (_CorruptRecordError, zlib.error) as error:
            gap = gap or CorruptRange(position, 0, str(error))
            position = _find_next_record_start(archive, position + 1, stop)
    if gap:
        yield gap._replace(length=stop - gap.offset)


def last_record_end(archive: BinaryIO, start: int, stop: int) -> int:
    """Return the end offset of the last valid record or gzip member starting in ``[start, stop)``, or 0 if none.

    ``start`` may be any offset. If it falls inside a payload that is itself an archive, the result may too.
    """
    position, end = start, 0
    while position < stop:
        try:
            if sum(1 for _ in _read_records_at(archive, position)):
                end = archive.tell()
            position = archive.tell()
        except (_CorruptRecordError, zlib.error):
            position = _find_next_record_start(archive, position + 1, stop)
    return end


def _find_next_record_start(archive: BinaryIO, position: int, stop: int) -> int:
    for chunk_start in range(position, stop, _STEP_BYTES):
        archive.seek(chunk_start)
        if match := _RECORD_START.search(
            archive.read(_STEP_BYTES + len(_VERSION_LINES[0]))
        ):
            return chunk_start + match.start()
    return stop


def _read_records_at(archive: BinaryIO, offset: int) -> Iterator[Record]:
    """Yield the plain record or the gzip member's records at ``offset``, leaving the file positioned after them."""
    archive.seek(offset)
    is_gzip = archive.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    archive.seek(offset)
    if not is_gzip:
        yield _read_record(archive, offset)
        return
    member = io.BufferedReader(_GzipMemberReader(archive))
    lookahead = member.peek(1)
    while lookahead:
        record = _read_record(member, offset)
        # Peeking verifies the member's checksum before its last record is yielded.
        lookahead = member.peek(1)
        yield record


class _GzipMemberReader(io.RawIOBase):
    """A stream that decompresses the single gzip member at a file's current position."""

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._inflater = zlib.decompressobj(GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read(
                _STEP_BYTES
            )
            if not compressed:
                raise _CorruptRecordError("gzip member cut short")
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_record(stream: BinaryIO, offset: int) -> Record:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    fields = _read_fields(stream)
    block = _read_block(stream, int(fields["content-length"]))
    _check_digest(fields, "warc-block-digest", block)
    http_headers, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    # For partial or chunked payloads, the declared digest covers different bytes from the ones stored.
    is_partial = (
        fields["warc-type"] == "revisit"
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    if not is_partial and b"chunked" not in http_headers.lower():
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(offset, fields, http_headers, payload)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
            continue
        match = _FIELD_PATTERN.fullmatch(line)
        name = match and match[1].lower()
        # A required field appears twice when a truncated header runs into the next record.
        if not match or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptRecordError("malformed field")
        fields[name] = (
            f"{fields[name]}, {match[2].strip()}"
            if name in fields
            else match[2].strip()
        )
    if not all(map(fields.get, _REQUIRED_FIELDS)) or not re.fullmatch(
        "[0-9]{1,15}", fields["content-length"]
    ):
        raise _CorruptRecordError("mandatory field missing")
    return fields


def _read_block(stream: BinaryIO, length: int) -> bytes:
    if length > _READ_BYTES and stream.seekable():
        # Check the terminator first so that a corrupt length cannot load the rest of the file into memory.
        start = stream.tell()
        stream.seek(min(start + length, stream.seek(0, io.SEEK_END)))
        _check_terminator(stream)
        stream.seek(start)
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    _check_terminator(stream)
    return b"".join(chunks)


def _check_terminator(stream: BinaryIO) -> None:
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("block does not have its stated length")


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise _CorruptRecordError(f"{name} does not match")
