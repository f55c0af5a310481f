"""Incrementally maintained links between the transfers of a stored ledger."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from ledgertrail.functions.clock import utc_date
from ledgertrail.functions.rules import is_above_floor, is_link
from ledgertrail.functions.transfer import (
    TRANSFER_STRUCT,
    TRANSFER_STRUCT_TYPE,
    TRANSFER_COLUMNS,
    next_transfer_columns,
    unpack_transfer,
)
from ledgertrail.incremental.ledger import StoredLedger
from ledgertrail.incremental.view import MaterializedView
from ledgertrail.limits import DEFAULT_LIMITS, Limits
from ledgertrail.operators.cells import prefilter_adjacent
from ledgertrail.operators.graph import find_near_links
from ledgertrail.operators.skew import look_up
from ledgertrail.scratch import checkpoint, save
from ledgertrail.sources.batch_table import BatchTable, DayRanges

_SCHEMA = (
    f"transfer {TRANSFER_STRUCT_TYPE}, next {TRANSFER_STRUCT_TYPE}, known_at TIMESTAMP"
)
_BOOKING_COLUMNS = [*TRANSFER_COLUMNS, "booked_at"]


class StoredLinks(MaterializedView):
    """Materialized links. A link is inserted once both its transfers have arrived, and deleted if either is voided.

    The table also holds the near links needed for tracing. The limits are stored with it and cannot be changed later.
    """

    def __init__(
        self, ledger: StoredLedger, path: str, limits: Limits = DEFAULT_LIMITS
    ):
        table = BatchTable(
            ledger.table.spark,
            path,
            _SCHEMA,
            utc_date("transfer.deal_time"),
            ["transfer", "next"],
        )
        super().__init__(ledger, table)
        self.limits = limits
        if (
            table.batches
            and (stored_limits := Limits(**table.batches[0].notes["limits"])) != limits
        ):
            raise ValueError(f"the links in {path} were made with {stored_limits}")

    def read(self) -> DataFrame:
        """Return one row per link, with `known_at` as the later of the two transfers' first booking times."""
        links = self.table.read().where(is_link(self.limits))
        return links.selectExpr(
            *unpack_transfer("transfer"), *next_transfer_columns("next"), "known_at"
        )

    def as_of(self, batch_no: int, days: DayRanges) -> DataFrame:
        """Return the links as of a batch whose `transfer` falls on `days`, as struct columns."""
        return (
            self.table.read(days, through=batch_no)
            .where(is_link(self.limits))
            .select("transfer", "next")
        )

    def added_in(self, batch_no: int, days: DayRanges | None = None) -> DataFrame:
        """Return the links a batch added as struct columns, optionally only those whose `transfer` falls on `days`."""
        return (
            self.table.added_in(batch_no, days)
            .where(is_link(self.limits))
            .select("transfer", "next")
        )

    def changed_in(self, batch_no: int, days: DayRanges | None = None) -> DataFrame:
        """Return each `transfer` struct that gained or lost a successor in a batch, optionally restricted to `days`."""
        removed_links = self.table.retired_in(batch_no, days).where(
            is_link(self.limits)
        )
        return (
            self.added_in(batch_no, days)
            .union(removed_links)
            .select("transfer")
            .distinct()
        )

    def _update(self, batch_no: int) -> None:
        window_seconds = self.limits.window_seconds
        added = self.ledger.added_in(batch_no).select(_BOOKING_COLUMNS)
        if batch_no > 0:
            days = self.ledger.near(batch_no, window_seconds, window_seconds)
            existing = self.ledger.kept_in(batch_no, days).select(_BOOKING_COLUMNS)
            overlap_end = (
                self.ledger.last_second_before(batch_no, days) + window_seconds
            )
            added_on_overlap_days = self.ledger.added_in(
                batch_no, days.until(overlap_end)
            ).select(_BOOKING_COLUMNS)
            overlapping = save(
                added_on_overlap_days.where(
                    f"unix_seconds(deal_time) <= {overlap_end}L"
                )
            )
            # The join scans each side more than once, so checkpoint the stored transfers adjacent to this batch.
            successors = checkpoint(
                prefilter_adjacent(
                    existing.where(is_above_floor("deal_money", self.limits)),
                    overlapping,
                    window_seconds,
                )
            )
            predecessors = checkpoint(
                prefilter_adjacent(
                    existing, overlapping, window_seconds, backwards=True
                )
            )
            links = self._between(added, added.unionByName(successors)).unionByName(
                self._between(predecessors, overlapping.frame)
            )
        else:
            links = self._between(added, added)
        self.table.commit(
            batch_no,
            links,
            retire=self._broken_by(batch_no),
            limits=asdict(self.limits),
        )

    def _between(self, incoming: DataFrame, outgoing: DataFrame) -> DataFrame:
        links = find_near_links(
            incoming.selectExpr(f"{TRANSFER_STRUCT} AS transfer", "booked_at"),
            outgoing.selectExpr(
                f"{TRANSFER_STRUCT} AS next", "booked_at AS next_booked_at"
            ),
            self.limits,
        )
        return links.selectExpr(
            "transfer", "next", "greatest(booked_at, next_booked_at) AS known_at"
        )

    def _broken_by(self, batch_no: int) -> DataFrame | None:
        if self.ledger.table.batches[batch_no].retired == 0:
            return None
        existing_links = self.table.read(
            self.ledger.near(batch_no, seconds_before=self.limits.window_seconds)
        )
        endpoints = existing_links.selectExpr(
            "transfer", "next", "explode(array(transfer, next)) AS voided"
        )
        voided = self.ledger.removed_in(batch_no).selectExpr(
            f"{TRANSFER_STRUCT} AS voided"
        )
        return look_up(endpoints, save(voided), "voided", how="semi")
