"""Write a stream to a stored ledger or to stored freeze requests.

The sink functions return a `DataStreamWriter`, so the caller sets the trigger and starts the query. Spark
replays an interrupted micro-batch after a restart. Replays are idempotent: the ledger skips existing transfers,
rejected rows and requests are keyed by micro-batch ID, and views catch up from their last commit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgertrail.functions.clock import utc_date
from ledgertrail.functions.transfer import TRANSFER_COLUMNS, TRANSFER_SCHEMA
from ledgertrail.incremental.freezes import COMPLAINT_SCHEMA, FreezeRequests
from ledgertrail.incremental.ledger import StoredLedger
from ledgertrail.incremental.view import MaterializedView
from ledgertrail.sources import json_lines
from ledgertrail.sources.batch_table import BatchTable
from ledgertrail.sources.ledger import (
    INVALID_ROW_SCHEMA,
    select_invalid_rows,
    with_utc_times,
)

BOOKING_SCHEMA = f"{TRANSFER_SCHEMA}, booked_at TIMESTAMP"

_TODAY = utc_date("current_timestamp()")


def stream_bookings(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream bookings from Parquet files under `folder`. `options` are passed to the file source."""
    return (
        spark.readStream.schema(BOOKING_SCHEMA)
        .options(recursiveFileLookup="true", **options)
        .parquet(folder)
    )


def stream_complaints(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream disputes from Parquet files under `folder`. `options` are passed to the file source."""
    return (
        spark.readStream.schema(COMPLAINT_SCHEMA)
        .options(recursiveFileLookup="true", **options)
        .parquet(folder)
    )


def rejected_bookings(spark: SparkSession, state_folder: str) -> BatchTable:
    """Return the dead-letter table for `ingest_bookings`, partitioned by rejection date."""
    return BatchTable(
        spark,
        f"{state_folder}/rejected",
        f"{INVALID_ROW_SCHEMA}, booked_at TIMESTAMP",
        _TODAY,
    )


def rejected_lines(spark: SparkSession, state_folder: str) -> BatchTable:
    """Return the dead-letter table for `write_json_transfer_stream`, partitioned by rejection date."""
    return BatchTable(
        spark, f"{state_folder}/rejected", json_lines.FAULTY_LINE_SCHEMA, _TODAY
    )


def ingest_bookings(
    bookings_df: DataFrame,
    ledger: StoredLedger,
    views: Sequence[MaterializedView],
    state_folder: str,
    grace_hours: int | None = None,
) -> DataStreamWriter:
    """Ingest a stream of bookings from any source into the ledger and refresh `views` after each micro-batch.

    Args:
        state_folder: shared storage for the stream's checkpoint and rejected rows.
        grace_hours: also reject rows booked more than this many hours after `deal_time`, with fault 'late'.
    """
    late_condition = "false"
    if grace_hours is not None:
        late_condition = f"coalesce(unix_micros(booked_at) - unix_micros(deal_time) > {grace_hours * 3600 * 10**6}L, false)"

    def split_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        on_time_df = batch_df.where(f"NOT {late_condition}")
        string_exprs = [f"string({name}) AS {name}" for name in TRANSFER_COLUMNS]
        late_df = batch_df.where(late_condition).selectExpr(
            *string_exprs, "'late' AS fault", "booked_at"
        )
        return on_time_df, select_invalid_rows(
            on_time_df, keep=["booked_at"]
        ).unionByName(late_df)

    dead_letter_table = rejected_bookings(bookings_df.sparkSession, state_folder)
    stream_df = with_utc_times(bookings_df.select(*TRANSFER_COLUMNS, "booked_at"))
    return _build_stream_writer(
        stream_df, split_batch, ledger, dead_letter_table, views, state_folder
    )


def write_json_transfer_stream(
    parsed_df: DataFrame,
    ledger: StoredLedger,
    views: Sequence[MaterializedView],
    state_folder: str,
) -> DataStreamWriter:
    """Ingest the output of `stream_transfers_json` into the ledger and refresh `views`, like `ingest_bookings`."""

    def split_batch(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return json_lines.accepted_lines(batch_df), json_lines.faulty_lines(batch_df)

    dead_letter_table = rejected_lines(parsed_df.sparkSession, state_folder)
    return _build_stream_writer(
        json_lines.without_accepted_text(parsed_df),
        split_batch,
        ledger,
        dead_letter_table,
        views,
        state_folder,
    )


def write_dispute_stream(
    disputes_df: DataFrame, freeze_requests: FreezeRequests, state_folder: str
) -> DataStreamWriter:
    """Generate account freeze requests for a stream of disputes from any source."""
    return disputes_df.writeStream.foreachBatch(freeze_requests.add).option(
        "checkpointLocation", f"{state_folder}/offsets"
    )


def _build_stream_writer(
    stream_df: DataFrame,
    split_batch: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    ledger: StoredLedger,
    dead_letter_table: BatchTable,
    views: Sequence[MaterializedView],
    state_folder: str,
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            accepted_df, rejected_df = split_batch(batch_df.persist())
            dead_letter_table.commit(batch_id, rejected_df)
            ledger.add(accepted_df)
        finally:
            batch_df.unpersist()
        for view in views:
            view.catch_up()

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{state_folder}/offsets"
    )
