"""Synthetic hotel data with four guests and four rooms, small enough to compute expected results by hand."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayledger.plans.staging import Feed
from stayledger.schemas import (
    GUEST,
    RECORD_POSITION_SCHEMA,
    ROOM,
    STAY,
    Entity,
    build_schema,
)

RUN_TIME = datetime(2026, 5, 28, 12)
RUN_DATE = RUN_TIME.date()
NEXT_RUN_TIME = datetime(2026, 5, 29, 12)


def stay(
    stay_id: int | None,
    guest_id: int | None = 1,
    room_id: int | None = 101,
    checkin: str | None = "05-28 09:00",
    checkout: str | None = None,
    source: str = "Online",
    rate: int = 100,
    total: int | str | None = 100,
    payment_mode: str = "Card",
    status: str | None = "CheckedIn",
    updated: str | None = "05-28",
) -> dict:
    """Build a stay record. Timestamps and dates omit the year, which is always 2026."""
    return {
        "stay_id": stay_id,
        "guest_id": guest_id,
        "room_id": room_id,
        "checkin_datetime": checkin and datetime.fromisoformat(f"2026-{checkin}"),
        "checkout_datetime": checkout and datetime.fromisoformat(f"2026-{checkout}"),
        "booking_source": source,
        "number_of_guests": 2,
        "room_rate": Decimal(rate),
        "extra_charges": Decimal(0),
        "discount_amount": Decimal(0),
        "total_amount": None if total is None else Decimal(total),
        "payment_mode": payment_mode,
        "status": status,
        "last_updated": updated and date.fromisoformat(f"2026-{updated}"),
    }


GUESTS = [
    {"guest_id": 1, "first_name": "Asha", "last_name": "Rao", "country": "India"},
    {"guest_id": 2, "first_name": "  Ben ", "last_name": " Cole", "country": "UK"},
    {"guest_id": 3, "first_name": None, "last_name": "Diaz", "country": "Spain"},
    {
        "guest_id": 4,
        "first_name": "Eve",
        "last_name": "Two",
        "registration_date": date(2024, 1, 1),
    },
    {
        "guest_id": 4,
        "first_name": "Eve",
        "last_name": "One",
        "registration_date": date(2020, 1, 1),
    },
]
ROOMS = [
    {
        "room_id": 101,
        "room_type": "Deluxe",
        "bed_type": "King",
        "amenities": 'WiFi, 40" TV',
    },
    {"room_id": 102, "room_type": "Suite", "bed_type": "Queen"},
    {"room_id": 103},
    {"room_id": 104, "room_type": "Standard"},
]
CLEAN_STAYS = [
    stay(
        1,
        1,
        101,
        "05-26 14:00",
        "05-28 11:00",
        "Online",
        100,
        201,
        "Card",
        "CheckedOut",
        "05-28",
    ),
    stay(
        1, 1, 101, "05-26 14:00", None, "Online", 100, 201, "Card", "CheckedIn", "05-26"
    ),
    stay(
        2,
        2,
        102,
        "05-28 09:00",
        None,
        "Walk-in",
        200,
        200,
        "Cash",
        "CheckedIn",
        "05-28",
    ),
    stay(
        3,
        3,
        103,
        "05-20 00:00",
        "05-28 00:00",
        "Online",
        50,
        450,
        "Card",
        "CheckedOut",
        "05-28",
    ),
    stay(
        4,
        4,
        101,
        "05-28 10:00",
        "05-30 10:00",
        "Agent",
        100,
        200,
        "UPI",
        "Cancelled",
        "05-28",
    ),
    stay(
        8,
        2,
        102,
        "05-10 12:00",
        "05-10 08:00",
        "Online",
        70,
        70,
        "Cash",
        "CheckedOut",
        "05-10",
    ),
]
INVALID_STAYS = [
    stay(5, 5, 102, "05-01 12:00", "05-02 12:00", status="CheckedOut"),
    stay(6, 1, 199, "05-02 12:00", "05-03 12:10", status="CheckedOut"),
    stay(7, 1, 101, None, "05-05 10:00", status="CheckedOut"),
    stay(9, 2, 101, "05-11 12:00", "05-12 12:00", total=-10, status="CheckedOut"),
    stay(10, 4, 102, "05-13 12:00", "05-14 12:00", total=None, status="CheckedOut"),
]
STAYS = CLEAN_STAYS + INVALID_STAYS

# A checkout, a payment mode change, a new stay, and an amount correction dated too early for an incremental load.
NEXT_RUN_STAYS = [
    stay(
        2,
        2,
        102,
        "05-28 09:00",
        "05-29 09:00",
        "Walk-in",
        200,
        200,
        "Cash",
        "CheckedOut",
        "05-29",
    ),
    stay(
        3,
        3,
        103,
        "05-20 00:00",
        "05-28 00:00",
        "Online",
        50,
        450,
        "Cash",
        "CheckedOut",
        "05-29",
    ),
    stay(11, checkin="05-29 10:00", updated="05-29"),
    stay(
        8,
        2,
        102,
        "05-10 12:00",
        "05-10 08:00",
        "Online",
        70,
        75,
        "Cash",
        "CheckedOut",
        "05-28",
    ),
]


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def add_record_numbers(rows: Sequence[dict], start: int = 1) -> list[dict]:
    """Return ``rows`` with a sequential ``record_no``, preserving any existing value."""
    return [
        {"record_no": record_no, **row} for record_no, row in enumerate(rows, start)
    ]


def records(spark: SparkSession, entity: Entity, rows: Sequence[dict]) -> DataFrame:
    return create_df(
        spark,
        build_schema(entity.schema, RECORD_POSITION_SCHEMA),
        add_record_numbers(rows),
    )


def create_feeds(spark: SparkSession, stays: Sequence[dict]) -> list[Feed]:
    rows_by_entity = {GUEST: GUESTS, ROOM: ROOMS, STAY: stays}
    return [
        Feed.from_records(entity, records(spark, entity, rows))
        for entity, rows in rows_by_entity.items()
    ]


def write_csv(path: Path, entity: Entity, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [
                entity.headers,
                *([row.get(name) for name in entity.columns] for row in rows),
            ]
        )


def write_csv_input(input_dir: Path, stays: Sequence[dict]) -> str:
    for entity, rows in {GUEST: GUESTS, ROOM: ROOMS, STAY: stays}.items():
        write_csv(input_dir / f"{entity.name}s" / "1.csv", entity, rows)
    return str(input_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order as tuples, converting decimals to floats for comparison with literals."""
    rows = df.select(*columns or df.columns).collect()
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]
