"""Monitoring views for investigators, updated incrementally as transfers are booked."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, join_on_keys
from ledgertrail.functions.clock import period_index, add_seconds, utc_date
from ledgertrail.functions.rules import is_above_floor
from ledgertrail.functions.transfer import (
    TRANSFER_STRUCT,
    TRANSFER_COLUMNS,
    TRANSFER_SCHEMA,
    unpack_transfer,
)
from ledgertrail.incremental.ledger import StoredLedger
from ledgertrail.incremental.links import StoredLinks
from ledgertrail.incremental.view import MaterializedView
from ledgertrail.operators.graph import explode_account_sides
from ledgertrail.operators.matching import earliest_matches
from ledgertrail.operators.skew import join_evenly, look_up, prefilter_by_keys
from ledgertrail.operators.walk import walk
from ledgertrail.scratch import SavedResult, checkpoint, save
from ledgertrail.sources.batch_table import BatchTable, DayRanges
from ledgertrail.sources.ledger import with_utc_times

# Sentinel epoch seconds, earlier and later than any representable timestamp.
_BEGINNING, _END = -(2**50), 2**50


class AccountWindows(MaterializedView):
    """Each account's positive inflows and outflows per tumbling window of `deal_time`."""

    _SCHEMA = (
        "account_id BIGINT, window_start TIMESTAMP, "
        "received_count BIGINT, received_money DOUBLE, sent_count BIGINT, sent_money DOUBLE"
    )
    _KEY = ("account_id", "window_start")
    _TOTALS = {
        "received_count": "sum(if(sent, 0, sign))",
        "received_money": "sum(if(sent, 0D, sign * deal_money))",
        "sent_count": "sum(if(sent, sign, 0))",
        "sent_money": "sum(if(sent, sign * deal_money, 0D))",
    }

    def __init__(self, ledger: StoredLedger, path: str, hours: int = 6):
        table = BatchTable(
            ledger.table.spark, path, self._SCHEMA, utc_date("window_start"), self._KEY
        )
        super().__init__(ledger, table)
        self._seconds = hours * 3600

    def _update(self, batch_no: int) -> None:
        window_start = f"timestamp_seconds({period_index('deal_time', self._seconds)} * {self._seconds})"
        added = self.ledger.added_in(batch_no).selectExpr(
            *TRANSFER_COLUMNS, "1 AS sign"
        )
        removed = self.ledger.removed_in(batch_no).selectExpr(
            *TRANSFER_COLUMNS, "-1 AS sign"
        )
        account_sides = explode_account_sides(
            added.union(removed).where("deal_money > 0")
        )
        deltas = save(
            aggregate(
                account_sides,
                ["account_id", f"{window_start} AS window_start"],
                **self._TOTALS,
            )
        )
        existing = self.table.read(
            self.ledger.near(batch_no, seconds_before=self._seconds)
        )
        affected = join_evenly(
            existing.select(*deltas.frame.columns), deltas, *self._KEY, how="semi"
        )
        sum_exprs = {name: f"sum({name})" for name in self._TOTALS}
        windows = aggregate(deltas.frame.union(affected), self._KEY, **sum_exprs)
        self.table.commit(
            batch_no, windows.where("received_count + sent_count > 0"), retire=affected
        )


class _TransferMonitor(MaterializedView):
    """Base class for views over the links with at most one row per transfer."""

    def __init__(self, links: StoredLinks, path: str, columns: str):
        schema = f"{TRANSFER_SCHEMA}, {columns}"
        table = BatchTable(
            links.table.spark, path, schema, utc_date("deal_time"), TRANSFER_COLUMNS
        )
        super().__init__(links.ledger, table, upstream=links)
        self._links, self._limits = links, links.limits

    def _may_be_stored(self, batch_no: int, days: DayRanges) -> str:
        """Return a SQL predicate that is false for a `transfer` struct past the pre-batch high-water mark on `days`."""
        return f"(unix_seconds(transfer.deal_time) <= {self.ledger.last_second_before(batch_no, days)}L)"


class PassThroughAlerts(_TransferMonitor):
    """One alert per transfer that was forwarded, whole or split. Alerts are updated when its successors change."""

    def __init__(self, links: StoredLinks, path: str):
        super().__init__(links, path, "completed_at TIMESTAMP, fewest_members INT")

    def _update(self, batch_no: int) -> None:
        days = self.ledger.near(batch_no, seconds_before=self._limits.window_seconds)
        links = self._links.as_of(batch_no, days)
        may_be_stored = self._may_be_stored(batch_no, days)
        affected = save(self._links.changed_in(batch_no).where(may_be_stored))
        affected_links = look_up(
            links.where(may_be_stored), affected, "transfer", how="semi"
        )
        alerts = earliest_matches(
            checkpoint(affected_links.union(links.where(f"NOT {may_be_stored}"))),
            self._limits,
        )
        affected_keys = SavedResult(
            affected.frame.select("transfer.*"), affected.figures
        )
        stale_alerts = look_up(
            self.table.read(days), affected_keys, *TRANSFER_COLUMNS, how="semi"
        )
        self.table.commit(batch_no, alerts, retire=stale_alerts)


class WatchlistFlags(_TransferMonitor):
    """Transfers within `max_depth` of one sent from a watchlisted account, with the shortest distance in `hops`.

    An account is watchlisted from its earliest `listed_at`. A flag records a warning that was already issued:
    it is updated when a shorter path is found, but not retracted by a later void.
    """

    def __init__(self, links: StoredLinks, path: str, watchlist: DataFrame):
        super().__init__(links, path, "hops INT")
        self._watched = save(
            aggregate(
                with_utc_times(watchlist),
                ["account_id AS src_id"],
                since="min(listed_at)",
            )
        )

    def _update(self, batch_no: int) -> None:
        max_hops = self._limits.reach_hops
        window_seconds = self._limits.window_seconds
        days = self.ledger.near(batch_no, window_seconds, max_hops * window_seconds)
        flagged = self.table.read(days).selectExpr(
            f"{TRANSFER_STRUCT} AS leg", "hops AS known_distance"
        )
        watchlist_hits = join_evenly(
            self.ledger.added_in(batch_no), self._watched, "src_id"
        ).where("deal_time >= since")
        links_from_stored = self._links.added_in(batch_no).where(
            self._may_be_stored(batch_no, days)
        )
        new_links = links_from_stored.selectExpr("transfer AS leg", "next")
        links_from_flagged = join_evenly(
            flagged.where(f"known_distance < {max_hops}"), save(new_links), "leg"
        )
        seeds = watchlist_hits.selectExpr(
            f"{TRANSFER_STRUCT} AS leg", "0 AS distance"
        ).union(links_from_flagged.selectExpr("next", "known_distance + 1"))
        reachable = walk(
            aggregate(seeds, ["leg"], distance="min(distance)"),
            self._links.as_of(batch_no, days),
            max_hops,
            carry={"distance": "min(distance) + 1"},
            goes_on=f"distance < {max_hops}",
        )
        min_distances = save(aggregate(reachable, ["leg"], hops="min(distance)"))
        joined = join_on_keys(
            min_distances.frame,
            prefilter_by_keys(flagged, min_distances, "leg"),
            "leg",
            how="left",
        )
        upserts = joined.where(
            "known_distance IS NULL OR hops < known_distance"
        ).selectExpr("leg.*", "*")
        self.table.commit(
            batch_no, upserts, retire=upserts.where("known_distance IS NOT NULL")
        )


class RestingFundsMonitor(_TransferMonitor):
    """Transfers above the minimum amount whose window closed with no successor, so the funds may not have moved.

    The view is append-only and emits a row only once it is final. This requires the ledger to be ingested
    in `booked_at` order, with no row booked more than `grace_hours` after its `deal_time`.
    """

    def __init__(self, links: StoredLinks, path: str, grace_hours: int = 24):
        super().__init__(links, path, "window_end TIMESTAMP")
        self.grace_hours = grace_hours

    def catch_up(self) -> None:
        """Emit the transfers whose window and grace period have expired without a successor."""
        if (
            self._settled_until == _END
            and self.ledger.table.next_number >= self.table.next_number
        ):
            raise RuntimeError("the ledger has grown since this view was closed")
        super().catch_up()

    def close(self) -> None:
        """Signal the end of input and close all open windows."""
        self.catch_up()
        if self._settled_until != _END:
            self._settle(self.table.next_number, _END)

    @property
    def _settled_until(self) -> int:
        """The watermark: the epoch second up to which all transfers have been evaluated."""
        last_batch = self.table.batches.get(self.table.next_number - 1)
        return _BEGINNING if last_batch is None else last_batch.notes["settled_until"]

    def _update(self, batch_no: int) -> None:
        added = self.ledger.added_in(batch_no)
        min_deal_time, max_booked_at = added.selectExpr(
            "unix_seconds(min(deal_time))", "unix_seconds(max(booked_at))"
        ).first()
        watermark = self._settled_until
        if max_booked_at is not None:
            watermark = max(
                watermark,
                max_booked_at - self._limits.window_seconds - self.grace_hours * 3600,
            )
        self._settle(batch_no, watermark, min_deal_time)

    def _settle(
        self, batch_no: int, watermark: int, min_deal_time: int | None = None
    ) -> None:
        """Evaluate the transfers that the watermark has just passed, and any late arrivals in this batch."""
        previous_watermark = self._settled_until
        days = DayRanges.between(
            (
                previous_watermark
                if min_deal_time is None
                else min(previous_watermark, min_deal_time)
            ),
            watermark,
        )
        is_pending = f"(unix_seconds(deal_time) > {previous_watermark}L OR batch_no = {batch_no} AND toggled)"
        expired = self.ledger.read(days, through=batch_no).where(
            f"{is_pending} AND unix_seconds(deal_time) <= {watermark}L AND {is_above_floor('deal_money', self._limits)}"
        )
        with_successor = (
            self._links.as_of(batch_no, days)
            .selectExpr(*unpack_transfer("transfer"))
            .distinct()
        )
        without_successor = join_on_keys(
            expired, with_successor, *TRANSFER_COLUMNS, how="anti"
        )
        window_end = add_seconds("deal_time", self._limits.window_seconds)
        self.table.commit(
            batch_no,
            without_successor.selectExpr("*", f"{window_end} AS window_end"),
            settled_until=watermark,
        )
