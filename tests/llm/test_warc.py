"""Tests for WARC round trips and corruption recovery. All pages and corruption are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest

from stayledger.llm import queries, warc
from stayledger.llm.warc_records import (
    CorruptRange,
    Record,
    format_record,
    recover_records,
)
from tests.llm.corpus import to_sorted_tuples, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
CRAWL_TIME = datetime(2026, 5, 28, tzinfo=UTC)


def digest(page: str | None) -> str:
    return base64.b32encode(hashlib.sha1((page or "").encode()).digest()).decode()


def record(record_id: int, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2026-05-28T00:00:00Z",
    }
    return format_record(
        fields, generate_text(record_id, 80).encode() if block is None else block
    )


def read_records_and_gaps(content: bytes) -> tuple[list[int], list[tuple[int, int]]]:
    entries = list(recover_records(io.BytesIO(content)))
    record_ids = [
        int(entry.fields["warc-record-id"])
        for entry in entries
        if isinstance(entry, Record)
    ]
    return record_ids, [
        entry[:2] for entry in entries if isinstance(entry, CorruptRange)
    ]


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
@pytest.mark.parametrize(
    "damage",
    [
        lambda part: part[: len(part) // 2],
        lambda part: part[:30],
        lambda part: part[:-1],
        lambda part: part[3:],
        lambda part: part[:-20] + bytes([part[-20] ^ 1]) + part[-19:],
        lambda part: part[:-6] + bytes([part[-6] ^ 1]) + part[-5:],
        lambda part: b"\0" * 20_000,
        lambda part: b"junk WARC/1.1\r\nWARC-Type: x\r\n\x1f\x8b\x08 junk",
    ],
)
@pytest.mark.parametrize("place", [0, 2, 4])
def test_corrupt_record_yields_one_gap_and_other_records_are_recovered(
    wrap, damage, place
):
    parts = [wrap(record(record_id)) for record_id in range(5)]
    parts[place] = damage(parts[place])
    gap = (sum(map(len, parts[:place])), len(parts[place]))
    assert read_records_and_gaps(b"".join(parts)) == (
        [record_id for record_id in range(5) if record_id != place],
        [gap],
    )


def test_bit_flip_loses_at_most_one_gzip_member():
    content = b"".join(gzip.compress(record(record_id)) for record_id in range(6))
    rng = random.Random(1)
    for _ in range(400):
        corrupted = bytearray(content)
        corrupted[rng.randrange(len(content))] ^= 1 << rng.randrange(8)
        record_ids, gaps = read_records_and_gaps(bytes(corrupted))
        assert len(record_ids) + len(gaps) == 6 and len(gaps) <= 1


def test_recovers_records_after_oversized_content_length():
    malformed_record = record(1, b"abc").replace(
        b"Content-Length: 3", b"Content-Length: 99999999999"
    )
    assert read_records_and_gaps(record(0) + malformed_record + record(2))[0] == [0, 2]


def test_nested_archives_mixed_compression_and_multi_record_gzip_members():
    nested = record(1, record(8) + gzip.compress(record(9)))
    assert read_records_and_gaps(
        nested + gzip.compress(record(2) + record(3)) + record(4)
    ) == ([1, 2, 3, 4], [])
    assert read_records_and_gaps(b"") == ([], [])


@pytest.mark.parametrize("min_bytes", [0, 2])
def test_edge_case_pages_round_trip(spark, as_if_large, tmp_path, min_bytes):
    duplicate_html = "é\r\n\r\nWARC/1.1\r\n\0"
    large_html = "x" * (17 << 20)
    rows = [(n, f"http://example.com/{n}", duplicate_html) for n in range(100, 160)]
    rows += [
        (1, None, None),
        (2, "http://example.com/a b\r\nX: y", ""),
        (3, "", large_html),
        (None, None, duplicate_html),
    ]
    rows += [
        (4, "u", "twice"),
        (4, "u", "twice"),
        (None, "v", "nameless"),
        (None, "w", "nameless"),
    ]
    output_dir = str(tmp_path / "with space")
    warc.write_archives(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)),
        output_dir,
        CRAWL_TIME,
        min_bytes,
    )

    def build_expected_row(page_id, page) -> tuple:
        original_id = {duplicate_html: 100, "": None if min_bytes else 1}.get(page)
        refers_to = None if original_id == page_id else original_id
        size = len((page or "").encode())
        return (
            page_id,
            size,
            digest(page),
            "revisit" if refers_to else "response",
            refers_to,
        )

    archives = warc.read_archives(spark, output_dir)
    pages = warc.extract_pages(archives.records)
    assert to_sorted_tuples(pages.drop("url", "payload").collect()) == to_sorted_tuples(
        build_expected_row(row[0], row[2]) for row in rows
    )
    assert (
        pages.filter("page_id = 2").first().url
        == "http://example.com/a%20b%0D%0AX:%20y"
    )
    assert pages.filter("page_id = 100").first().payload == duplicate_html.encode()
    assert archives.gaps.isEmpty()
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "with space").glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Record-ID: ") == len(rows)


@pytest.mark.parametrize("streamed", [True, False])
def test_recovers_records_and_reports_gaps_in_corrupt_files(
    spark, tmp_path, monkeypatch, streamed
):
    monkeypatch.setattr(warc, "_arrow_can_open", lambda path: streamed)
    (tmp_path / "a.warc").write_bytes(record(1) + b"noise" + record(2))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(record(3))[:50] + gzip.compress(record(4))
    )
    archives = warc.read_archives(spark, str(tmp_path))
    assert sorted(
        row.fields["warc-record-id"] for row in archives.records.collect()
    ) == ["1", "2", "4"]
    gaps = [
        (gap.file.rpartition("/")[2], gap.offset, gap.length)
        for gap in archives.gaps.collect()
    ]
    assert sorted(gaps) == [("a.warc", len(record(1)), 5), ("b.warc.gz", 0, 50)]


@pytest.mark.parametrize("split_bytes", [97, 2_500])
def test_split_reads_match_sequential_read(spark, tmp_path, split_bytes):
    nested = record(3, record(80) + gzip.compress(record(81)) + record(82))
    expected = []
    for file_name, encode in {
        "plain.warc": bytes,
        "stored.warc.gz": lambda part: gzip.compress(part, 0),
    }.items():
        valid_records = [encode(record(record_id)) for record_id in range(4, 12)]
        content = b"".join(
            [
                b"noise",
                encode(record(1)),
                encode(record(2))[:300],
                encode(nested),
                b"\0" * 900,
                *valid_records,
                b"x",
            ]
        )
        (tmp_path / file_name).write_bytes(content)
        assert read_records_and_gaps(content)[0] == [1, *range(3, 12)]
        expected += [
            (file_name, entry.offset, entry[-1])
            for entry in recover_records(io.BytesIO(content))
        ]
    archives, file_name = (
        warc.read_archives(spark, str(tmp_path), split_bytes),
        "substring_index(file, '/', -1)",
    )
    records = archives.records.selectExpr(
        file_name, "offset", "payload", "spark_partition_id() AS task"
    ).collect()
    gaps = archives.gaps.selectExpr(file_name, "offset", "reason", "length").collect()
    assert to_sorted_tuples(row[:3] for row in records + gaps) == to_sorted_tuples(
        expected
    )
    assert sorted(gap.length for gap in gaps) == [1, 1, 5, 5, 300, 300, 900, 900]
    assert len({row.task for row in records}) > 2


def test_sample_pages(spark, sample_exports):
    pages = sorted(queries.read_table(spark, sample_exports, "pages").collect())
    first_id_by_content = {}
    expected = []
    for page_id, _, page in pages:
        expected.append(
            (
                page_id,
                len(page.encode()),
                digest(page),
                "revisit" if page in first_id_by_content else "response",
            )
        )
        first_id_by_content.setdefault(page, page_id)
    assert to_sorted_tuples(
        queries.warc_round_trip(spark, sample_exports).drop("refers_to").collect()
    ) == to_sorted_tuples(expected)


def test_empty_input(spark, tmp_path):
    warc.write_archives(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "none"), CRAWL_TIME
    )
    assert warc.read_archives(spark, str(tmp_path / "none")).records.collect() == []
