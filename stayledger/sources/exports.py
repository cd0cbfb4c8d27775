"""Read the booking system's Parquet exports with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayledger.schemas import (
    DATE,
    FILE_POSITION_SCHEMA,
    GUEST,
    RECORD_POSITION_SCHEMA,
    ROOM,
    STAY,
    TEXT,
    Entity,
    build_schema,
)

EXPORT_NAMES = {GUEST: "guest_master", ROOM: "room_master", STAY: "stay_records"}
MASTER_UPDATE_NAMES = {GUEST: "guest_updates", ROOM: "room_updates"}
CSV_LINE_NAMES = {GUEST: "guest_csv", ROOM: "room_csv", STAY: "stay_csv"}

STAY_RECORD_SCHEMA = build_schema(STAY.schema, RECORD_POSITION_SCHEMA)
STAY_UPDATE_SCHEMA = build_schema(STAY_RECORD_SCHEMA, export_date=DATE)
CSV_LINE_SCHEMA = build_schema(FILE_POSITION_SCHEMA, line_text=TEXT)


def get_update_schema(entity: Entity) -> StructType:
    """Return the schema of a nightly export of ``entity``."""
    return build_schema(entity.schema, RECORD_POSITION_SCHEMA, export_date=DATE)


@dataclass(frozen=True)
class Exports:
    """Reader for a folder of raw exports, with one Parquet file or folder per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def guests(self) -> DataFrame:
        """The guest master: one row per registration."""
        return self.records(GUEST)

    @property
    def rooms(self) -> DataFrame:
        """The room master: one row per listing."""
        return self.records(ROOM)

    @property
    def stays(self) -> DataFrame:
        """The full export: one row per exported version of a stay."""
        return self.records(STAY)

    @property
    def updates(self) -> DataFrame:
        """The nightly incremental stay exports since the full export, identified by ``export_date``."""
        return self._read("stay_updates", STAY_UPDATE_SCHEMA)

    @property
    def master_updates(self) -> dict[Entity, DataFrame]:
        """The nightly exports of the guest and room masters: new and changed records, with their ``export_date``."""
        return {
            entity: self._read(name, get_update_schema(entity))
            for entity, name in MASTER_UPDATE_NAMES.items()
        }

    def records(self, entity: Entity) -> DataFrame:
        """Read the typed export of ``entity``, including each row's ``record_no``."""
        return self._read(
            EXPORT_NAMES[entity], build_schema(entity.schema, RECORD_POSITION_SCHEMA)
        )

    def csv_lines(self, entity: Entity) -> DataFrame:
        """Read the archive of source CSV files, with one row per line."""
        return self._read(CSV_LINE_NAMES[entity], CSV_LINE_SCHEMA)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
