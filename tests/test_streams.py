"""Tests for streaming jobs: late data, duplicates, failures and restarts."""

from __future__ import annotations

import os
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from stayledger.plans.load import run_load
from stayledger.plans.publish import read_report_inputs
from stayledger.plans.staging import summarize_staged_files
from stayledger.reports.daily import IN_HOUSE_KPIS
from stayledger.schemas import GUEST, ROOM, STAY
from stayledger.sources.warehouse import Transaction
from stayledger.streaming import loads
from tests import hotel
from tests.hotel import stay, values


@pytest.fixture
def masters(spark):
    return hotel.records(spark, GUEST, hotel.GUESTS), hotel.records(
        spark, ROOM, hotel.ROOMS
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_file_is_staged_exactly_once_across_restarts(
    spark, warehouse, tmp_path, monkeypatch, committed
):
    original_commit = Transaction.commit

    def interrupt_commit(transaction: Transaction) -> None:
        if committed:
            original_commit(transaction)
        raise InterruptedError

    hotel.write_csv(tmp_path / "inbox" / "2.csv", STAY, hotel.NEXT_RUN_STAYS)
    job = loads.stage_csv_files(spark, str(tmp_path / "inbox"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", interrupt_commit)
        job.drain(warehouse)
    hotel.write_csv(tmp_path / "inbox" / "1.csv", STAY, hotel.STAYS)
    job.drain(warehouse)
    job.drain(warehouse)
    assert sorted(
        values(summarize_staged_files(warehouse.snapshot()), "file_id", "staged_rows")
    ) == [(1, 4), (2, 11)]


def test_late_file_with_old_modification_time_is_staged(spark, warehouse, tmp_path):
    hotel.write_csv(tmp_path / "inbox" / "2.csv", STAY, hotel.NEXT_RUN_STAYS)
    job = loads.stage_csv_files(spark, str(tmp_path / "inbox"))
    job.drain(warehouse)
    hotel.write_csv(tmp_path / "inbox" / "1.csv", STAY, hotel.STAYS)
    os.utime(tmp_path / "inbox" / "1.csv", (1e9, 1e9))
    job.drain(warehouse)
    assert summarize_staged_files(warehouse.snapshot()).count() == 2
