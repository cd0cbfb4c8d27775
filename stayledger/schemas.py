"""The three kinds of record that a booking system exports: guests, rooms and stays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """A schema made of the fields of ``parts`` followed by the named ``columns``."""
    inherited = [field for part in parts for field in part]
    return StructType(
        inherited + [StructField(name, kind) for name, kind in columns.items()]
    )


@dataclass(frozen=True)
class Field:
    """A column: its name in tables, its name in CSV headers, its type and its declared text length."""

    name: str
    header: str
    kind: DataType
    max_length: int | None = None
    trimmed: bool = False


@dataclass(frozen=True)
class Entity:
    """A kind of record. Of several rows with one ``key``, that with the latest ``recency`` date is current."""

    name: str
    key: str
    recency: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The names in tables."""
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        """The standard CSV header."""
        return [field.header for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The typed columns."""
        return build_schema(**{field.name: field.kind for field in self.fields})


# The columns of each export in their standard order, with their CSV headers and declared text lengths.
GUEST = Entity(
    name="guest",
    key="guest_id",
    recency="registration_date",
    fields=(
        Field("guest_id", "GuestID", LONG),
        Field("first_name", "FirstName", TEXT, 100),
        Field("last_name", "LastName", TEXT, 100),
        Field("gender", "Gender", TEXT, 10),
        Field("date_of_birth", "DateOfBirth", DATE),
        Field("email", "Email", TEXT, 200),
        Field("phone_number", "PhoneNumber", TEXT, 20, trimmed=True),
        Field("address_line1", "AddressLine1", TEXT, 200),
        Field("address_line2", "AddressLine2", TEXT, 200),
        Field("city", "City", TEXT, 100),
        Field("state", "State", TEXT, 100),
        Field("country", "Country", TEXT, 100),
        Field("id_proof_type", "IDProofType", TEXT, 50),
        Field("id_proof_number", "IDProofNumber", TEXT, 50),
        Field("registration_date", "RegistrationDate", DATE),
    ),
)

ROOM = Entity(
    name="room",
    key="room_id",
    recency="last_cleaned_date",
    fields=(
        Field("room_id", "RoomID", LONG),
        Field("room_type", "RoomType", TEXT, 50),
        Field("floor_number", "FloorNumber", INT),
        Field("bed_type", "BedType", TEXT, 50),
        Field("base_rate", "BaseRate", AMOUNT),
        Field("room_status", "RoomStatus", TEXT, 20),
        Field("max_occupancy", "MaxOccupancy", INT),
        Field("amenities", "Amenities", TEXT, 500),
        Field("last_cleaned_date", "LastCleanedDate", DATE),
    ),
)

STAY = Entity(
    name="stay",
    key="stay_id",
    recency="last_updated",
    fields=(
        Field("stay_id", "StayID", LONG),
        Field("guest_id", "GuestID", LONG),
        Field("room_id", "RoomID", LONG),
        Field("checkin_datetime", "CheckinDateTime", TIMESTAMP_NTZ),
        Field("checkout_datetime", "CheckoutDateTime", TIMESTAMP_NTZ),
        Field("booking_source", "BookingSource", TEXT, 50),
        Field("number_of_guests", "NumberOfGuests", INT),
        Field("room_rate", "RoomRate", AMOUNT),
        Field("extra_charges", "ExtraCharges", AMOUNT),
        Field("discount_amount", "DiscountAmount", AMOUNT),
        Field("total_amount", "TotalAmount", AMOUNT),
        Field("payment_mode", "PaymentMode", TEXT, 50),
        Field("status", "Status", TEXT, 20),
        Field("last_updated", "LastUpdated", DATE),
    ),
)

ENTITIES = (GUEST, ROOM, STAY)

# Where a row stood in its delivery; higher was written later.
RECORD_POSITION_SCHEMA = build_schema(record_no=LONG)
FILE_POSITION_SCHEMA = build_schema(file_id=LONG, line_no=LONG)

# What ranks the states of a stay that share a date: the time of the change, if a file gave one, and the position.
CHANGE_TIME_SCHEMA = build_schema(change_time=TIMESTAMP_NTZ)
STAY_VERSION_SCHEMA = build_schema(CHANGE_TIME_SCHEMA, FILE_POSITION_SCHEMA)

# A stay with its guest, its room and its length.
ENRICHED_STAY_SCHEMA = build_schema(
    stay_id=LONG,
    guest_id=LONG,
    guest_full_name=TEXT,
    gender=TEXT,
    email=TEXT,
    city=TEXT,
    country=TEXT,
    room_id=LONG,
    room_type=TEXT,
    bed_type=TEXT,
    floor_number=INT,
    amenities=TEXT,
    checkin_datetime=TIMESTAMP_NTZ,
    checkout_datetime=TIMESTAMP_NTZ,
    stay_duration_hours=AMOUNT,
    stay_duration_days=AMOUNT,
    booking_source=TEXT,
    number_of_guests=INT,
    room_rate=AMOUNT,
    extra_charges=AMOUNT,
    discount_amount=AMOUNT,
    total_amount=AMOUNT,
    payment_mode=TEXT,
    status=TEXT,
    last_updated=DATE,
)

# What an audit entry says about its stay.
STAY_CHANGE_SCHEMA = build_schema(
    operation_type=TEXT,
    old_status=TEXT,
    new_status=TEXT,
    old_total_amount=AMOUNT,
    new_total_amount=AMOUNT,
)
