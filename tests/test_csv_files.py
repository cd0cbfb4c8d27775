"""Reading folders of CSV files. The broken lines are made up for the tests."""

from __future__ import annotations

import csv
import gzip
import io
from datetime import date, datetime
from random import Random

import pytest

from stayledger.plans.staging import read_csv_feeds
from stayledger.schemas import GUEST, ROOM, STAY
from stayledger.sources import csv_records
from stayledger.sources.csv_files import read_csv_folder
from stayledger.sources.csv_lines import ColumnBinding, parse_lines, rejected_lines
from tests import hotel
from tests.hotel import values

HEADER = ",".join(ROOM.headers)


def room(room_id: int) -> str:
    return f"{room_id},Suite,1,King,99.5,Available,2,WiFi,2026-05-01"


def read_room_line_numbers(
    spark, folder, binding: ColumnBinding = ColumnBinding.BY_NAME, last_id: int = 0
) -> list[tuple]:
    parsed_df = parse_lines(
        read_csv_folder(spark, str(folder), ROOM, binding, last_id), ROOM
    )
    return sorted(
        values(parsed_df.filter("reason IS NULL"), "file_id", "line_no", "room_id")
    )


@pytest.mark.parametrize(
    "threshold", ["10m", -1], ids=["broadcast index", "shuffled index"]
)
def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, configure, threshold
):
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    lines = [
        HEADER,
        *("" if line_no % 9 == 0 else room(line_no) for line_no in range(2, 600)),
    ]
    (tmp_path / "rooms 2026-05-28.csv").write_text("\n".join(lines))
    original_conf = spark.conf.getAll
    assert read_room_line_numbers(spark, tmp_path) == [
        (1, n, n) for n in range(2, 600) if n % 9
    ]
    assert spark.conf.getAll == original_conf
    lines_df = read_csv_folder(spark, str(tmp_path), ROOM)
    assert lines_df.sparkSession is spark and (
        threshold == -1 or lines_df.rdd.getNumPartitions() > 10
    )


def test_new_file_ids_follow_natural_sort_order_above_existing_ids(spark, tmp_path):
    names = [
        "file_id=50/only part",
        "north_2026-05-28.csv",
        "part9.csv",
        "part010.csv",
        "May 9/rooms.csv",
        "May 28/rooms.csv",
        "rooms_2026-12-31_235959_00000001.csv",
        "rooms_2027-01-01_000500_00000002.csv",
        "south_2026-05-28.csv",
    ]
    for i, name in enumerate(names):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"{HEADER}\n{room(i)}")
    assert read_room_line_numbers(spark, tmp_path) == [
        (50 + i, 2, i) for i in range(len(names))
    ]
    assert [row[0] for row in read_room_line_numbers(spark, tmp_path, last_id=70)] == [
        50,
        *range(71, 79),
    ]


def test_handles_crlf_bom_gzip_and_empty_files(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(f"\ufeff{HEADER}\r\n{room(11)}\r\n".encode())
    (tmp_path / "2.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{room(12)}\n".encode())
    )
    (tmp_path / "3.csv").touch()
    (tmp_path / "rooms.csv").write_text(f"{HEADER}\n{room(10)}")
    assert read_room_line_numbers(spark, tmp_path) == [
        (1, 2, 11),
        (2, 2, 12),
        (3, 2, 10),
    ]


def test_sibling_files_with_same_numeric_suffix_keep_separate_ids_and_headers(
    spark, tmp_path
):
    (tmp_path / "May 28").mkdir()
    (tmp_path / "May 28" / "north_7.csv").write_text(f"{HEADER}\n{room(1)}")
    (tmp_path / "May 28" / "south+%_7.csv").write_text(
        f"Remarks,{HEADER}\nquiet,{room(2)}"
    )
    assert read_room_line_numbers(spark, tmp_path) == [(1, 2, 1), (2, 2, 2)]


def test_parts_in_file_id_partition_are_read_as_one_file(spark, tmp_path):
    (tmp_path / "file_id=7").mkdir()
    for part, text in {1: f"{HEADER}\n{room(1)}\n", 2: room(2), 10: room(3)}.items():
        (tmp_path / "file_id=7" / f"part{part}").write_text(text)
    assert read_room_line_numbers(spark, tmp_path) == [(7, 2, 1), (7, 3, 2), (7, 4, 3)]


def test_name_binding_uses_header_and_positional_binding_skips_it(spark, tmp_path):
    swapped_header = (
        HEADER.replace("RoomID", "?")
        .replace("FloorNumber", '" RoomID "')
        .replace("?", "FloorNumber")
    )
    (tmp_path / "1.csv").write_text(f"{swapped_header}\n{room(55)}")
    (tmp_path / "2.csv").write_text(f"{room(56)}\n{room(57)}")
    assert read_room_line_numbers(spark, tmp_path) == [(1, 2, 1)]
    assert read_room_line_numbers(spark, tmp_path, ColumnBinding.BY_POSITION) == [
        (1, 2, 55),
        (2, 2, 57),
    ]


def test_rejected_lines_keep_raw_text_and_reason(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        "\n".join([HEADER, room(1), '2,"cut short', room(3) + ",surplus", "", room(4)])
    )
    (tmp_path / "2.csv").write_text("\n".join(["", HEADER]))
    assert sorted(
        values(rejected_lines(read_csv_folder(spark, str(tmp_path), ROOM)))
    ) == [
        (1, 3, '2,"cut short', "malformed"),
        (1, 4, room(3) + ",surplus", "field_count"),
        (1, 5, "", "field_count"),
        (2, 2, HEADER, "rejected_file"),
    ]


def test_feeds_in_one_directory_are_identified_by_filename(warehouse, tmp_path):
    hotel.write_csv(tmp_path / "Guest_List.csv", GUEST, hotel.GUESTS)
    hotel.write_csv(tmp_path / "rooms.csv", ROOM, hotel.ROOMS)
    hotel.write_csv(tmp_path / "Checkins.csv", STAY, hotel.STAYS)
    (tmp_path / "notes.txt").write_text("not a delivery")
    feeds = read_csv_feeds(warehouse.snapshot(), str(tmp_path), ColumnBinding.BY_NAME)
    assert [feed.rows.count() for feed in feeds] == [5, 4, 11]


def test_extra_date_formats_are_optional_and_populate_change_time(spark, tmp_path):
    # The first timestamp falls in a DST gap in the session time zone.
    raw_dates = [
        "2026-03-08 02:30:00",
        " 29-May-2026 08:15 ",
        "2026-05-30",
        "31-Feb-2026 08:15",
    ]
    hotel.write_csv(
        tmp_path / "1.csv",
        STAY,
        [{"last_updated": text, "checkin_datetime": text} for text in raw_dates],
    )
    lines_df = read_csv_folder(spark, str(tmp_path), STAY)

    def parse_dates(*formats: str) -> list[tuple]:
        parsed_df = parse_lines(lines_df, STAY, formats).orderBy("line_no")
        return values(parsed_df, "last_updated", "change_time", "checkin_datetime")

    dst_gap_ts = datetime(2026, 3, 8, 2, 30)
    regular_ts = datetime(2026, 5, 29, 8, 15)
    default_format_row = (date(2026, 5, 30), None, datetime(2026, 5, 30))
    null_row = (None, None, None)
    assert parse_dates() == [
        (None, None, dst_gap_ts),
        null_row,
        default_format_row,
        null_row,
    ]
    extra_format_rows = [(ts.date(), ts, ts) for ts in (dst_gap_ts, regular_ts)]
    assert parse_dates("yyyy-MM-dd HH:mm:ss", "dd-MMM-yyyy HH:mm") == [
        *extra_format_rows,
        default_format_row,
        null_row,
    ]


@pytest.mark.parametrize("chunk_lines", [3, 100_000])
def test_multiline_fields_round_trip(spark, tmp_path, monkeypatch, chunk_lines):
    monkeypatch.setattr(csv_records, "CHUNK_LINES", chunk_lines)
    rng, buffer = Random(2), io.StringIO()
    texts = ["".join(rng.choices('\n\n",a', k=rng.randint(1, 12))) for _ in range(600)]
    rows = [(n, texts[n], 1, "King", 1, "Free", 2, texts[-n], "") for n in range(300)]
    csv.writer(buffer, lineterminator="\n").writerows([ROOM.headers, *rows])
    (tmp_path / "1.csv").write_text(buffer.getvalue())
    merged_df = csv_records.merge_multiline_records(
        read_csv_folder(spark, str(tmp_path), ROOM)
    )
    actual = values(
        parse_lines(merged_df, ROOM).orderBy("line_no"),
        "room_id",
        "room_type",
        "amenities",
    )
    assert actual == [(row[0], row[1], row[7]) for row in rows]


def test_unbalanced_quotes_do_not_affect_other_lines_in_multiline_mode(spark, tmp_path):
    multiline_row = room(4).replace("WiFi", '"Wi\nFi"')
    inch_mark_row = room(1).replace("WiFi", '40" TV')
    (tmp_path / "1.csv").write_text(
        "\n".join(
            [HEADER, inch_mark_row, '2,"cut', room(3), multiline_row, '5,"cut', room(6)]
        )
    )
    merged_df = csv_records.merge_multiline_records(
        read_csv_folder(spark, str(tmp_path), ROOM)
    )
    lines = values(
        parse_lines(merged_df, ROOM).orderBy("line_no"),
        "line_no",
        "room_id",
        "line_text",
    )
    assert lines == [
        (2, 1, None),
        (3, None, '2,"cut'),
        (4, 3, None),
        (5, 4, None),
        (7, None, '5,"cut'),
        (8, 6, None),
    ]
