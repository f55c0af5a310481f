"""Tests for streaming query restarts. Each run reopens its tables to simulate a new process."""

from __future__ import annotations

import json
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ledgertrail.incremental.ledger import StoredLedger
from ledgertrail.incremental.links import StoredLinks
from ledgertrail.incremental.monitors import RestingFundsMonitor
from ledgertrail.streaming import feeds
from tests.support.ledgers import DAY, HOUR, create_arrow_table, to_naive_utc
from tests.support.results import rows


def write_bookings(folder, *bookings):
    """Write (sender, receiver, event time, amount, booking time) tuples to the inbox. Times are epoch seconds."""
    records = [
        (src, dst, to_naive_utc(event_ts), amount, to_naive_utc(booking_ts))
        for src, dst, event_ts, amount, booking_ts in bookings
    ]
    (folder / "inbox").mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(feeds.BOOKING_SCHEMA, records),
        folder / "inbox" / f"{uuid.uuid4().hex}.parquet",
    )


def process_available_bookings(spark, folder, view, grace_hours=None):
    bookings_df = feeds.stream_bookings(spark, f"{folder}/inbox")
    writer = feeds.ingest_bookings(
        bookings_df, view.ledger, [view], f"{folder}/state", grace_hours
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return rows(view.read())


def open_links_table(spark, folder):
    return StoredLinks(StoredLedger(spark, f"{folder}/ledger"), f"{folder}/links")


def test_appends_links_exactly_once_after_micro_batch_failure(
    spark, tmp_path, monkeypatch
):
    write_bookings(tmp_path, (2, 3, 50, 5000.0, 51))
    assert (
        process_available_bookings(spark, tmp_path, open_links_table(spark, tmp_path))
        == []
    )

    write_bookings(
        tmp_path,
        (1, 2, 0.5, 5000.0, 9 * DAY),
        (2, 3, 50, 5000.0, 10 * DAY),
        (1, None, 0, 5.0, 10 * DAY),
    )
    failing_view = open_links_table(spark, tmp_path)
    monkeypatch.setattr(failing_view.table, "commit", None)
    with pytest.raises(StreamingQueryException):
        process_available_bookings(spark, tmp_path, failing_view)

    assert process_available_bookings(
        spark, tmp_path, open_links_table(spark, tmp_path)
    ) == [(1, 2, 0, 5000.0, 3, 50, 5000.0, 9 * DAY)]
    assert rows(
        feeds.rejected_bookings(spark, f"{tmp_path}/state").read().select("fault")
    ) == [("dst_id",)]


def test_emits_resting_funds_after_window_and_grace_period_expire(spark, tmp_path):
    def open_monitor():
        return RestingFundsMonitor(
            open_links_table(spark, tmp_path), f"{tmp_path}/resting"
        )

    last_grace_ts = 30 * HOUR - 1
    write_bookings(
        tmp_path,
        (1, 2, 0, 5000.0, 0),
        (3, 4, 0, 5000.0, 0),
        (8, 9, last_grace_ts, 1000.0, last_grace_ts),
    )
    assert (
        process_available_bookings(spark, tmp_path, open_monitor(), grace_hours=24)
        == []
    )

    on_time_booking = (2, 5, 6 * HOUR - 1, 5000.0, last_grace_ts)
    late_booking = (4, 5, 60, 5000.0, last_grace_ts)
    write_bookings(
        tmp_path, on_time_booking, late_booking, (8, 9, 30 * HOUR, 1.0, 30 * HOUR)
    )
    first_emitted_row = (3, 4, 0, 5000.0, 6 * HOUR)
    assert process_available_bookings(
        spark, tmp_path, open_monitor(), grace_hours=24
    ) == [first_emitted_row]
    assert rows(
        feeds.rejected_bookings(spark, f"{tmp_path}/state")
        .read()
        .select("src_id", "fault")
    ) == [("4", "late")]

    for _ in range(2):
        open_monitor().close()
    assert rows(open_monitor().read()) == [
        (*on_time_booking[:4], 12 * HOUR - 1),
        first_emitted_row,
    ]
