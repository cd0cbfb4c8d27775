"""Write pages to WARC archives with payload deduplication, and read archives that may be corrupt."""

from __future__ import annotations

import io
import logging
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.llm.batches import MAX_CHUNK_BYTES, Batches, map_batches
from stayledger.llm.expressions import sanitize_text
from stayledger.llm.warc_records import (
    GZIP_WBITS,
    CorruptRange,
    Record,
    format_record,
    last_record_end,
    recover_records,
    format_sha1_digest,
)
from stayledger.operators.joins import skew_safe_join
from stayledger.runtime.files import Location
from stayledger.runtime.scratch import materialize
from stayledger.runtime.sizes import get_shuffle_partitions

# Crawlers roll over to a new file at about 1 GB, so typical files stay below this limit and are read in one pass.
SPLIT_BYTES = 2 << 30

_log = logging.getLogger(__name__)

_RECORD_ENDS_SCHEMA = pa.schema(
    [("path", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_MEMBERS_SCHEMA = pa.schema([("member", pa.binary())])
_ENTRIES_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("http_headers", pa.string()),
        ("payload", pa.binary()),
        ("length", pa.int64()),
        ("reason", pa.string()),
    ]
)
_PAGE_ID = "Page-ID"
_REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f\s]")
_EMPTY_MEMBER = zlib.compress(b"", wbits=GZIP_WBITS)
_ROW_OVERHEAD_BYTES = 1_000


class Archives(NamedTuple):
    """Records and corrupt byte ranges from WARC files. Both DataFrames are lazy and scan the files separately.

    ``records`` has ``file``, ``offset``, ``fields`` (keyed by lowercase name), ``http_headers`` and ``payload``.
    ``gaps`` has the ``file``, ``offset``, ``length`` and ``reason`` of each quarantined byte range.
    """

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one gzipped record per row of ``pages`` to ``.warc.gz`` files in ``folder``, which must not exist yet.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: rows with the smallest ``page_id`` (nulls last) become response records and the rest become
    revisit records. A null ``url`` is written as ``about:blank``, and whitespace in URLs is percent-encoded.
    Duplicate rows each get a record, other columns are ignored, and empty input produces an empty archive. Spark
    commits the files, so task retries do not create duplicate records.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_members(batches: Batches) -> Batches:
        for batch in batches:
            rows = ([cell.as_py() for cell in row] for row in zip(*batch.columns))
            members = [
                _member_without_last_byte(_format_page_record(date, *row))
                for row in rows
            ]
            yield pa.record_batch([pa.array(members, pa.binary())], _MEMBERS_SCHEMA)

    members = map_batches(
        _with_revisit_targets(pages, min_revisit_bytes), encode_members, _MEMBERS_SCHEMA
    )
    members.select(F.col("member").cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    for name in Location(pages.sparkSession, folder).names():
        archive_path = Location(
            pages.sparkSession, f"{folder}/{name.removesuffix('.txt')}.warc.gz"
        )
        Location(pages.sparkSession, f"{folder}/{name}").move_to(archive_path)


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> Archives:
    """Recover every valid record from the ``.warc`` and ``.warc.gz`` files under ``path``.

    Corruption never fails the job: the bytes up to the next valid record are logged and reported as a gap. Tasks
    stream the files. A file larger than ``split_bytes`` is split across tasks, at the cost of an extra pass to find
    record boundaries. If Arrow cannot open the filesystem, Spark loads whole files instead, limited to 2 GB each.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    splits = files.select(
        "path",
        F.lit(0).cast("long").alias("start"),
        F.col("length").alias("stop"),
        "content",
    )
    if _arrow_can_open(Location(spark, path).absolute):
        file_ranges = splits.drop("content")
        is_large = F.col("stop") > split_bytes
        splits = file_ranges.filter(~is_large).unionByName(
            _split_at_record_boundaries(file_ranges.filter(is_large), split_bytes)
        )
        splits = splits.withColumn("content", F.lit(None).cast("binary"))
    entries = map_batches(splits, _read_splits, _ENTRIES_SCHEMA)
    return Archives(
        entries.filter(F.col("reason").isNull()).drop("length", "reason"),
        entries.filter(F.col("reason").isNotNull()).select(
            "file", "offset", "length", "reason"
        ),
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Select the response and revisit records and extract their common fields into columns.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit, whose own ``payload`` is
    empty. ``page_id`` and ``refers_to`` are null in archives from other writers.
    """
    fields = F.col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    content_length = F.regexp_extract(
        "http_headers", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    return records.filter(is_revisit | (fields["warc-type"] == "response")).select(
        fields[_PAGE_ID.lower()].try_cast("long").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        F.when(is_revisit, content_length)
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.substring_index(fields["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        fields["warc-type"].alias("record_type"),
        fields[_REFERS_TO_PAGE_ID.lower()].try_cast("long").alias("refers_to"),
        "payload",
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's ID, URL and payload, plus the ID and URL of the original page if it is a revisit."""
    payload = sanitize_text("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    page_ref = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    duplicates = (
        hashed_pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(page_ref).alias("first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select("content", "first")
    )
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("first.page_id")), F.col("first")
    )
    joined = skew_safe_join(hashed_pages, materialize(duplicates), ["content"])
    return joined.select("page_id", "url", "payload", original.alias("original"))


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = format_sha1_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        _PAGE_ID: page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            _REFERS_TO_PAGE_ID: original["page_id"],
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    return format_record(
        fields, f"{http_headers}\r\n\r\n".encode() + (b"" if original else payload)
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return _UNSAFE_FIELD_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _member_without_last_byte(record: bytes) -> bytes:
    """Gzip ``record`` and drop the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with the high byte of its uncompressed length. If that is nonzero, an empty member is appended.
    """
    member = zlib.compress(record, wbits=GZIP_WBITS)
    return (member + _EMPTY_MEMBER if member[-1] else member)[:-1]


def _arrow_can_open(path: str) -> bool:
    try:
        FileSystem.from_uri(_as_uri(path))
    except (pa.ArrowException, OSError, ValueError):
        return False
    return True


def _as_uri(path: str) -> str:
    return quote(path, safe="/:@")


def _open(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    filesystem, file_path = FileSystem.from_uri(_as_uri(path))
    return io.BufferedReader(filesystem.open_input_file(file_path), MAX_CHUNK_BYTES)


def _split_at_record_boundaries(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split files into record-aligned ranges of about ``split_bytes``, as rows of ``path``, ``start`` and ``stop``.

    Each fixed-size chunk reports where its last record ends. A chunk that starts inside a payload may misread payload
    bytes as records, but those end before the enclosing record reported by an earlier chunk, so the running maximum
    is a safe split point.
    """
    num_partitions = get_shuffle_partitions(files.sparkSession)
    file_size = F.col("stop")
    starts = F.explode(
        F.sequence("start", file_size - 1, F.lit(split_bytes).cast("long"))
    )
    chunks = files.select("path", starts.alias("start"), file_size).repartition(
        num_partitions, "path", "start"
    )

    def find_record_ends(batches: Batches) -> Batches:
        for path, start, length in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            stop = start + split_bytes
            with _open(path, None) as archive:
                end = last_record_end(archive, start, stop) if stop < length else length
            yield pa.record_batch([[path], [start], [end]], _RECORD_ENDS_SCHEMA)

    file_window = Window.partitionBy("path").orderBy("start")
    boundaries = map_batches(chunks, find_record_ends, _RECORD_ENDS_SCHEMA).withColumn(
        "stop", F.max("end").over(file_window)
    )
    splits = boundaries.select(
        "path", F.lag("stop", default=0).over(file_window).alias("start"), "stop"
    )
    return materialize(splits.filter(F.col("start") < F.col("stop"))).repartition(
        num_partitions, "path", "start"
    )


def _read_splits(batches: Batches) -> Batches:
    for batch in batches:
        for path, start, stop, content in (
            [cell.as_py() for cell in row] for row in zip(*batch.columns)
        ):
            with _open(path, content) as archive:
                yield from _batch_entries(
                    _iter_entries(path, recover_records(archive, start, stop))
                )


def _iter_entries(
    path: str, entries: Iterable[Record | CorruptRange]
) -> Iterator[dict]:
    for entry in entries:
        if isinstance(entry, CorruptRange):
            _log.warning(
                "%s: %d bytes at %d quarantined: %s",
                path,
                entry.length,
                entry.offset,
                entry.reason,
            )
            yield {"file": path, **entry._asdict()}
        else:
            yield {
                "file": path,
                **entry._asdict(),
                "http_headers": entry.http_headers.decode("latin-1"),
            }


def _batch_entries(entries: Iterable[dict]) -> Batches:
    batch, batch_bytes = [], 0
    for entry in entries:
        batch.append(entry)
        batch_bytes += _ROW_OVERHEAD_BYTES + len(entry.get("payload", b""))
        if batch_bytes >= MAX_CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _ENTRIES_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _ENTRIES_SCHEMA)
