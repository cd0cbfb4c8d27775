"""Small edge-case exports with nulls, duplicates, ties, extreme values, hot keys and malformed CSV lines.

All names, contact details and corrupted lines are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stayledger.schemas import (
    AMOUNT,
    DATE,
    INT,
    TIMESTAMP_NTZ,
    LONG,
    RECORD_POSITION_SCHEMA,
    TEXT,
    Entity,
    build_schema,
)
from stayledger.sources.exports import (
    CSV_LINE_SCHEMA,
    CSV_LINE_NAMES,
    EXPORT_NAMES,
    MASTER_UPDATE_NAMES,
    STAY_UPDATE_SCHEMA,
    get_update_schema,
)

SCHEMAS = {
    **{
        name: build_schema(entity.schema, RECORD_POSITION_SCHEMA)
        for entity, name in EXPORT_NAMES.items()
    },
    **{name: get_update_schema(entity) for entity, name in MASTER_UPDATE_NAMES.items()},
    **dict.fromkeys(CSV_LINE_NAMES.values(), CSV_LINE_SCHEMA),
    "stay_updates": STAY_UPDATE_SCHEMA,
}

_NUMERIC_STRINGS = [
    "+7",
    "-0",
    "007",
    " 12 ",
    "\t3",
    "1.0",
    "1e2",
    "1,000",
    "٣",
    "#REF!",
    " ",
    " NULL",
    "--1",
    "0x1F",
    "5d",
]
EDGE_CASE_CELLS = {
    LONG: [
        *_NUMERIC_STRINGS,
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 30 + "4",
    ],
    INT: [*_NUMERIC_STRINGS, "2147483647", "2147483648", "-2147483648"],
    AMOUNT: [
        *_NUMERIC_STRINGS,
        "1.005",
        "-1.005",
        "-0.004",
        "5.",
        ".5",
        "99999999.994",
        "99999999.995",
        "NaN",
        "9" * 45,
    ]
    + ["0.004" + "9" * 60, "0" * 50 + "1.5"],
    DATE: [
        "2026-02-30",
        "02/29/2024",
        "02/29/2026",
        "13/01/2026",
        "2026-5-1",
        " 2026-05-01 ",
        "2026-05-01 10:00",
    ]
    + [
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "20260501",
        "2026/05/01",
        "today",
    ],
    TIMESTAMP_NTZ: [
        "2026-05-01",
        "05/01/2026T10:30",
        "2026-03-08 02:30:00",
        "2026-05-01 24:00",
        "2026-05-01 10:60",
    ]
    + [
        "2026-05-01 23:59:60",
        "2026-05-01 10:00:00.1234567",
        "2026-05-01 10:00:00.000001",
        "2026-05-01 10",
    ]
    + [
        "2026-05-01 10:00:00Z",
        "2026-05-01  10:00",
        "2026-05-01 10:00.5",
        "2026-05-01 9:00",
        "0001-01-01 00:00",
    ],
    TEXT: [
        "NULL",
        "null",
        "",
        "Null",
        " NULL",
        'say "hi"',
        "a,b",
        '"',
        '""',
        ",",
        "back\\slash",
        " x ",
        "é",
        "\u2028",
    ],
}
_NAMES = [
    "Ada",
    " Ada\t",
    "ada",
    "Zoë",
    "Zoe\u0308",
    "",
    " ",
    "李",
    "O'Hara",
    "😀" * 101,
    "Bo ",
]
_AMOUNTS = [
    "0.00",
    "0.01",
    "-0.01",
    "-33.35",
    "100.00",
    "100.01",
    "75.50",
    "1200.00",
    "99999999.99",
    "-99999999.99",
]
_STATUSES = ["CheckedIn", "CheckedOut"] * 4 + [
    "Reserved",
    "Cancelled",
    "NoShow",
    "checkedin",
    " CheckedOut",
    "",
]
_BOOKING_SOURCES = [
    "Online",
    "OTA",
    " ota ",
    "MOBILE APP",
    "Walk-in",
    "Wal\u212a-in",
    "ONLİNE",
    "\tOTA",
    "",
    " ",
    "Unknown",
]
_STAY_DURATIONS = [
    0,
    0.2,
    18,
    431,
    432,
    10_800,
    86_400,
    86_700,
    87_000,
    172_400,
    604_800,
    605_300,
    4e6,
    -14_400,
    -2e5,
    2e9,
]
_CHECKIN_TIMES = [datetime(2026, 5, day, 14) for day in range(20, 31)] + [
    datetime(1969, 12, 31, 23, 59, 59, 900_000),
    datetime(2025, 5, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 31, 23, 59, 59, 999_999),
    datetime(2026, 1, 31, 12),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 5, 28),
    datetime(2026, 5, 29),
    datetime(2026, 7, 1),
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every export table, keyed by table name."""
    random = Random(seed)
    rows_by_table = {
        "guest_master": _inject_nulls_and_duplicates(
            random, [_generate_guest(random) for _ in range(150)]
        ),
        "room_master": _inject_nulls_and_duplicates(
            random, [_generate_room(random) for _ in range(70)]
        ),
        "stay_records": _inject_nulls_and_duplicates(
            random, [_generate_stay(random, range(-2, 260)) for _ in range(700)]
        ),
        "stay_updates": _inject_nulls_and_duplicates(
            random, [_generate_stay(random, range(200, 300)) for _ in range(400)]
        ),
    }
    for row in rows_by_table["stay_updates"]:
        row["export_date"] = date(2026, 5, 29) + timedelta(
            days=(0, 1, 3)[row["record_no"] % 3]
        )
    for entity, name in CSV_LINE_NAMES.items():
        rows_by_table[name] = _generate_csv_lines(
            random, entity, rows_by_table[EXPORT_NAMES[entity]]
        )
    for name, generate_row in {
        "guest_updates": _generate_guest,
        "room_updates": _generate_room,
    }.items():
        rows_by_table[name] = _inject_nulls_and_duplicates(
            random, [generate_row(random) for _ in range(70)]
        )
        for row in rows_by_table[name]:
            row["export_date"] = date(2026, 5, 29) + timedelta(
                days=row["record_no"] % 2
            )
    return rows_by_table


def write_exports(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each table as three Parquet files. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            table = pa.Table.from_pylist(
                rows_by_table.get(name, [])[part::3], to_arrow_schema(schema)
            )
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def _sample_skewed_id(random: Random, ids: range) -> int:
    return 1 if random.random() < 1 / 3 else random.choice(ids)


def _generate_guest(random: Random) -> dict:
    personal_email = f" {random.choice('Uuİ')}{random.randrange(12)}@example.test"
    return {
        "guest_id": _sample_skewed_id(random, range(-1, 90)),
        "first_name": random.choice(_NAMES),
        "last_name": random.choice(_NAMES),
        "gender": random.choice(["Female", "Male", "Prefers not to say"]),
        "date_of_birth": random.choice(
            [date(1901, 1, 1), date(1980, 2, 29), date(1991, 7, 4)]
        ),
        "email": random.choice(["none@example.test", " ", personal_email]),
        "phone_number": random.choice(
            ["n/a", f"+0 ({random.randrange(60)})", f"\t0{random.randrange(60)} "]
        ),
        "address_line1": random.choice(["1 Mill lane", "1, MILL LANE", "x" * 201]),
        "address_line2": None,
        "city": random.choice(["Aton", "Beeford"]),
        "state": "North",
        "country": random.choice(["Aland"] * 5 + ["aland", "Aland ", "Borduria"]),
        "id_proof_type": random.choice(["Passport", "Passport1", ""]),
        "id_proof_number": random.choice(["", *map(str, range(25))]),
        "registration_date": date(2024, 1, random.randint(1, 3)),
    }


def _generate_room(random: Random) -> dict:
    return {
        "room_id": _sample_skewed_id(random, range(30)),
        "room_type": random.choice(
            ["Suite", "Suite", "suite", "Standard", "Standard ", "Unknown"]
        ),
        "floor_number": random.randint(-1, 3),
        "bed_type": random.choice(["King", ""]),
        "base_rate": Decimal(random.choice(_AMOUNTS)),
        "room_status": random.choice(["Occupied", " OCCUPIED", "Available"]),
        "max_occupancy": random.choice([0, 2, 3, -(2**31)]),
        "amenities": random.choice(['WiFi, 40" TV', "", "w" * 501]),
        "last_cleaned_date": date(2026, 5, random.randint(26, 28)),
    }


def _generate_stay(random: Random, ids: range) -> dict:
    checkin = random.choice(_CHECKIN_TIMES)
    return {
        "stay_id": _sample_skewed_id(random, ids),
        "guest_id": _sample_skewed_id(random, range(-1, 60)),
        "room_id": _sample_skewed_id(random, range(25)),
        "checkin_datetime": checkin,
        "checkout_datetime": (
            checkin + timedelta(seconds=random.choice(_STAY_DURATIONS))
            if random.random() < 0.9
            else None
        ),
        "booking_source": random.choice(_BOOKING_SOURCES),
        "number_of_guests": random.choice([0, 1, 2, 4, -1, 2**31 - 1]),
        **{
            name: Decimal(random.choice(_AMOUNTS))
            for name in ("room_rate", "extra_charges", "discount_amount")
        },
        "total_amount": Decimal(random.choice(_AMOUNTS + ["100.00"] * 6)),
        "payment_mode": random.choice(["Cash", "cash", "Card"]),
        "status": random.choice(_STATUSES),
        "last_updated": date(2026, 5, 28)
        + timedelta(days=random.choice([-90, -40, -1, 0, 0, 1, 2, 3, 4])),
    }


def _inject_nulls_and_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    """Return ``rows`` numbered and shuffled, with random nulls, duplicates and one heavily duplicated row."""
    records = [
        {
            **{
                name: None if random.random() < 0.06 else value
                for name, value in row.items()
            },
            "record_no": record_no,
        }
        for record_no, row in enumerate(rows)
    ]
    records += random.sample(records, len(rows) // 10) + records[:1] * (len(rows) // 4)
    random.shuffle(records)
    return records


def _generate_csv_lines(random: Random, entity: Entity, rows: list[dict]) -> list[dict]:
    standard_header = entity.headers
    headers = {
        1: standard_header,
        2: [f" {name} " for name in reversed(standard_header)],
        3: [f'"{name}"' for name in ["Remarks", *standard_header, standard_header[1]]],
        10: standard_header[:-1],
        11: [name.lower() for name in standard_header],
        12: [*standard_header[:-1], f'"{standard_header[-1]}'],
        20_260_528: standard_header,
    }
    lines_by_file = {file_id: [",".join(header)] for file_id, header in headers.items()}
    for row in rows:
        file_id = random.choice([*headers, 1, 1, 2, 3])
        column_names = [name.strip(' "').lower() for name in headers[file_id]]
        line = ",".join(
            _generate_csv_cell(random, entity, row, name) for name in column_names
        )
        malformed_lines = [
            "",
            line + ",",
            line[: random.randrange(len(line))],
            '"' + line,
            '"a"b' + line,
        ]
        lines_by_file[file_id].append(
            random.choice(malformed_lines) if random.random() < 0.1 else line
        )
    lines_by_file[30] = [",".join(standard_header)]
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
        if (file_id, line_no) not in {(20_260_528, 1), (2, 3)}
    ]


def _generate_csv_cell(random: Random, entity: Entity, row: dict, header: str) -> str:
    field = next(
        (field for field in entity.fields if field.header.lower() == header), None
    )
    if field is None or random.random() < 0.12:
        text = random.choice(EDGE_CASE_CELLS[field.kind if field else TEXT])
    else:
        text = (
            random.choice(["", "NULL", "null"])
            if row[field.name] is None
            else str(row[field.name])
        )
    must_quote = "," in text or text.startswith('"')
    return (
        '"' + text.replace('"', '""') + '"'
        if must_quote or random.random() < 0.1
        else text
    )
