"""Persistent set of transfers, updated incrementally from new bookings and corrections."""

from __future__ import annotations

import math
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from ledgertrail.frames import aggregate, join_on_keys
from ledgertrail.functions.clock import utc_date
from ledgertrail.functions.transfer import TRANSFER_COLUMNS, TRANSFER_SCHEMA
from ledgertrail.operators.skew import prefilter_by_keys
from ledgertrail.scratch import save
from ledgertrail.sources.batch_table import BatchTable, DayRanges
from ledgertrail.sources.ledger import select_valid_rows, with_utc_times

# A voided transfer is kept as a tombstone (`present` is false), so that neither a duplicate nor an older
# correction restores it. `toggled` indicates whether the row's batch changed `present`.
_SCHEMA = (
    f"{TRANSFER_SCHEMA}, booked_at TIMESTAMP, present BOOLEAN, toggled BOOLEAN, "
    "issued_at TIMESTAMP, correction_id BIGINT"
)
# Sentinel epoch second, earlier than any representable timestamp.
_MIN_EPOCH_SECONDS = -(2**50)


class StoredLedger:
    """Deduplicated transfers, partitioned by `deal_date`. Late-arriving rows are always accepted."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(
            spark, path, _SCHEMA, utc_date("deal_time"), TRANSFER_COLUMNS
        )
        # Cached because the ledger and all its views query the same batch, and committed batches are immutable.
        self._last_second_on = lru_cache(self._read_last_second_on)

    def add(self, ledger: DataFrame) -> int:
        """Insert the new transfers from the valid rows of `ledger` and return the batch number.

        If `ledger` has a `booked_at` column, a transfer keeps the earliest value from the first batch that contains it.
        """
        if "booked_at" not in ledger.columns:
            ledger = ledger.selectExpr("*", "timestamp(NULL) AS booked_at")
        # A single shuffle both co-locates duplicates and clusters the rows by day.
        partitioned = select_valid_rows(ledger, keep=["booked_at"]).repartitionByRange(
            "deal_time", "src_id", "dst_id"
        )
        transfers = aggregate(partitioned, TRANSFER_COLUMNS, booked_at="min(booked_at)")
        if self.table.batches:
            transfers = self._unknown(transfers)
        batch_no = self.table.next_number
        null_correction_columns = (
            "timestamp(NULL) AS issued_at",
            "bigint(NULL) AS correction_id",
        )
        self.table.commit(
            batch_no,
            transfers.selectExpr(
                "*", "true AS present", "true AS toggled", *null_correction_columns
            ),
            regroup=False,
        )
        return batch_no

    def correct(self, corrections: DataFrame) -> int:
        """Upsert corrections and return the batch number.

        A `change_kind` of 'add' makes the transfer present and 'void' soft-deletes it. Other kinds
        and rows without a valid transfer are ignored. The latest `issued_at` takes precedence, with
        ties broken by the highest `correction_id`, regardless of which batch they arrive in.
        """
        changes = with_utc_times(corrections).where("change_kind IN ('add', 'void')")
        candidates = changes.selectExpr(
            *TRANSFER_COLUMNS,
            "struct(issued_at, correction_id, change_kind = 'add' AS present) AS decision",
        )
        latest_changes = aggregate(
            select_valid_rows(candidates, keep=["decision"]),
            TRANSFER_COLUMNS,
            decision="max(decision)",
        )
        latest_changes, existing = self._with_stored(latest_changes)
        is_newer = "issued_at IS NULL OR (decision.issued_at, decision.correction_id) > (issued_at, correction_id)"
        merged = save(
            join_on_keys(latest_changes, existing, *TRANSFER_COLUMNS, how="left").where(
                is_newer
            )
        ).frame
        upserts = merged.selectExpr(
            *TRANSFER_COLUMNS,
            "booked_at",
            "decision.present != coalesce(present, false) AS toggled",
            "decision.*",
        )
        batch_no = self.table.next_number
        self.table.commit(batch_no, upserts, retire=merged.where("present IS NOT NULL"))
        return batch_no

    def read(
        self, days: DayRanges | None = None, through: float = math.inf
    ) -> DataFrame:
        """Return the transfers present as of a batch, with `deal_date`, `booked_at` and the applied `correction_id`."""
        return self.table.read(days, through).where("present")

    def added_in(self, batch_no: int, days: DayRanges | None = None) -> DataFrame:
        """Return the transfers that a batch inserted or restored, optionally restricted to `days`."""
        return self.table.added_in(batch_no, days).where("toggled AND present")

    def removed_in(self, batch_no: int) -> DataFrame:
        """Return the previously present transfers that a batch voided."""
        has_retired_rows = self.table.batches[batch_no].retired > 0
        return self.table.added_in(batch_no).where(
            f"{has_retired_rows} AND toggled AND NOT present"
        )

    def kept_in(self, batch_no: int, days: DayRanges) -> DataFrame:
        """Return the transfers on `days` that were present both before and after a batch."""
        if self.table.batches[batch_no].retired == 0:
            # A batch that replaced no rows holds no pre-existing transfers, so its files can be skipped.
            return self.read(days, through=batch_no - 1)
        return self.read(days, through=batch_no).where(
            f"batch_no < {batch_no} OR NOT toggled"
        )

    def near(
        self, batch_no: int, seconds_before: int = 0, seconds_after: int = 0
    ) -> DayRanges:
        """Return the days of a batch's transfers, extended by `seconds_before` and `seconds_after`."""
        return DayRanges.around(
            self.table.batches[batch_no].days, seconds_before, seconds_after
        )

    def last_second_before(self, batch_no: int, days: DayRanges) -> int:
        """Return the high-water mark before a batch: the last epoch second on `days` with a transfer, voided or not.

        Later transfers, usually most of a batch, are known to be new and need no comparison with stored data.
        """
        day = self.table.last_day(days, through=batch_no - 1)
        return (
            _MIN_EPOCH_SECONDS
            if day is None
            else self._last_second_on(day, batch_no - 1)
        )

    def _read_last_second_on(self, day: int, through: int) -> int:
        """Return the day's latest `deal_time` in epoch seconds. Tombstones ensure a day with files is never empty."""
        return (
            self.table.read(DayRanges.around([day]), through)
            .selectExpr("unix_seconds(max(deal_time))")
            .first()[0]
        )

    def _unknown(self, transfers: DataFrame) -> DataFrame:
        """Return those of the distinct `transfers` that are not stored yet, preserving any clustering by day."""
        saved, days = _save_with_days(
            transfers.selectExpr("*", f"{utc_date('deal_time')} AS deal_date")
        )
        is_late = f"unix_seconds(deal_time) <= {self.last_second_before(self.table.next_number, days)}L"
        late_rows = save(saved.frame.where(is_late))
        existing = prefilter_by_keys(
            self.table.read(days).select(*TRANSFER_COLUMNS),
            late_rows,
            *TRANSFER_COLUMNS,
        )
        new_late_rows = join_on_keys(
            late_rows.frame, existing, *TRANSFER_COLUMNS, how="anti"
        ).hint("rebalance", "deal_date")
        return saved.frame.where(f"NOT ({is_late})").unionByName(new_late_rows)

    def _with_stored(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize `df` and return it with the stored rows prefiltered by its keys. Only its days are read."""
        saved, days = _save_with_days(df)
        return saved.frame, prefilter_by_keys(
            self.table.read(days), saved, *TRANSFER_COLUMNS
        )


def _save_with_days(df: DataFrame) -> tuple[Saved, DayRanges]:
    saved = save(df, days=f"collect_set(unix_date({utc_date('deal_time')}))")
    return saved, DayRanges.around(saved.figures["days"])
