"""Per-complaint account freeze requests, based on the transfers booked when the complaint was reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrail.frames import aggregate
from ledgertrail.functions.clock import utc_date
from ledgertrail.functions.transfer import (
    TRANSFER_STRUCT,
    TRANSFER_COLUMNS,
    TRANSFER_SCHEMA,
    unpack_transfer,
)
from ledgertrail.limits import DEFAULT_LIMITS, Limits
from ledgertrail.operators.arrivals import final_arrivals
from ledgertrail.operators.graph import TransferGraph, find_near_links
from ledgertrail.operators.skew import join_evenly, look_up, prefilter_by_keys
from ledgertrail.operators.tracing import TraceSettings, trace_scenarios
from ledgertrail.operators.walk import reverse_links, walk
from ledgertrail.scratch import SavedResult, checkpoint, save, save_table
from ledgertrail.sources.batch_table import BatchTable, DayRanges
from ledgertrail.sources.ledger import (
    distinct_transfers,
    select_valid_rows,
    with_utc_times,
)

COMPLAINT_SCHEMA = f"dispute_id BIGINT, {TRANSFER_SCHEMA}, reported_at TIMESTAMP"

_REQUEST_SCHEMA = (
    "dispute_id BIGINT, account_id BIGINT, supporting_scenarios INT, scenario_count INT, freeze_money DOUBLE, "
    "reported_at TIMESTAMP"
)
_REPORT_DATE_EXPR = utc_date("coalesce(reported_at, timestamp_seconds(0))")
_MAX_TIMESTAMP = "TIMESTAMP '9999-01-01 00:00:00Z'"


class FreezeRequests:
    """Two append-only tables under `path`: freeze `requests` and `unanswered` complaints.

    Each complaint's payment is traced point-in-time, over the `ledger` rows with `booked_at` up to its
    `reported_at`. Its result is therefore independent of later bookings, other complaints and batch boundaries.
    The `reason` of an unanswered complaint is 'incomplete' if required values are null, 'unknown' if the payment
    was not in the ledger at that time, or 'circular' if every branch of its trace hits already used transfers.
    """

    def __init__(
        self,
        ledger: DataFrame,
        path: str,
        limits: Limits = DEFAULT_LIMITS,
        settings: TraceSettings = TraceSettings(),
    ):
        spark = ledger.sparkSession
        self.requests = BatchTable(
            spark, f"{path}/requests", _REQUEST_SCHEMA, _REPORT_DATE_EXPR
        )
        self.unanswered = BatchTable(
            spark,
            f"{path}/unanswered",
            f"{COMPLAINT_SCHEMA}, reason STRING",
            _REPORT_DATE_EXPR,
        )
        self._limits, self._settings = limits, settings
        booked = distinct_transfers(with_utc_times(ledger)).select(
            *TRANSFER_COLUMNS, "first_booked"
        )
        # Partition by day so a batch can skip files outside its time range, and by hash to avoid skew from hub accounts.
        partitioned = booked.repartitionByRange(
            F.expr(utc_date("deal_time")), F.xxhash64(*TRANSFER_COLUMNS)
        )
        self._booked = save_table(partitioned).frame

    def add(self, disputes: DataFrame, batch_no: int) -> None:
        """Process a batch of complaints. Idempotent: replayed batches and duplicate complaints are ignored."""
        if batch_no in self.unanswered.batches:
            return
        complaints = self._unseen(disputes, batch_no)
        valid_complaints = select_valid_rows(
            complaints.frame, keep=["dispute_id", "reported_at"]
        )
        with_bookings = look_up(
            self._booked,
            SavedResult(valid_complaints, complaints.figures),
            *TRANSFER_COLUMNS,
        )
        matched = save(
            with_bookings.where("first_booked <= reported_at").selectExpr(
                "dispute_id", "reported_at", f"{TRANSFER_STRUCT} AS root"
            ),
            first_second="unix_seconds(min(root.deal_time))",
            last_second="unix_seconds(max(root.deal_time))",
            last_report="unix_micros(max(reported_at))",
        )
        if batch_no not in self.requests.batches:
            self.requests.commit(
                batch_no,
                (
                    self._trace(matched)
                    if matched.rows
                    else self.requests.read(DayRanges(()))
                ),
            )
        answered_ids = self.requests.added_in(batch_no).select("dispute_id").distinct()
        unanswered = complaints.frame.join(answered_ids, "dispute_id", "anti")
        is_incomplete = " OR ".join(
            f"{name} IS NULL" for name in (*TRANSFER_COLUMNS, "reported_at")
        )
        reason_expr = f"CASE WHEN {is_incomplete} THEN 'incomplete' WHEN root IS NULL THEN 'unknown' ELSE 'circular' END"
        with_roots = unanswered.join(
            matched.frame.select("dispute_id", "root"), "dispute_id", "left"
        )
        self.unanswered.commit(
            batch_no, with_roots.selectExpr("*", f"{reason_expr} AS reason")
        )

    def read(self) -> DataFrame:
        """Return one row per `dispute_id` and `account_id` at which a branch of the trace ends.

        `supporting_scenarios` counts the scenarios, out of `scenario_count`, that end at the account.
        `freeze_money` is the maximum amount that ends there in any of them.
        """
        return self.requests.read().drop("reported_at", "deal_date", "batch_no")

    def _unseen(self, disputes: DataFrame, batch_no: int) -> SavedResult:
        deduplicated = with_utc_times(
            disputes.select(*TRANSFER_COLUMNS, "dispute_id", "reported_at")
        ).distinct()
        complaints = save(
            deduplicated, days=f"collect_set(unix_date({_REPORT_DATE_EXPR}))"
        )
        if not self.unanswered.batches:
            return complaints
        days = DayRanges.around(complaints.figures["days"])
        answered, unanswered = (
            table.read(days, batch_no - 1) for table in (self.requests, self.unanswered)
        )
        processed_ids = (
            answered.select("dispute_id")
            .union(unanswered.select("dispute_id"))
            .distinct()
        )
        return save(
            complaints.frame.join(processed_ids, "dispute_id", "anti").select(
                deduplicated.columns
            )
        )

    def _trace(self, matched: SavedResult) -> DataFrame:
        """Trace all ledger snapshots in one pass by scoping each account ID to its snapshot."""
        links = self._links_ahead(matched)
        complaints = checkpoint(self._with_state(matched, links))
        seeds = complaints.selectExpr(
            "as_of", "root AS leg", "as_of AS booked"
        ).distinct()
        in_snapshot = "booked <= as_of"
        reachable = walk(
            seeds,
            links,
            self._limits.reach_hops,
            carry={"booked": "max(first_booked)"},
            goes_on=in_snapshot,
        )
        snapshot_graph = TransferGraph(
            checkpoint(
                reachable.where(in_snapshot)
                .selectExpr(*_snapshot_scoped_columns("leg"))
                .distinct()
            )
        )
        near_links = save(
            find_near_links(
                snapshot_graph.packed("transfer"),
                snapshot_graph.packed("next"),
                self._limits,
            )
        )
        roots = complaints.selectExpr(
            *_snapshot_scoped_columns("root"), "dispute_id", "reported_at"
        )
        scenarios = trace_scenarios(
            TransferGraph(snapshot_graph.transfers, self._limits, near_links),
            roots.select(*TRANSFER_COLUMNS).distinct(),
            audit=True,
            settings=self._settings,
        )
        terminal_accounts = aggregate(
            final_arrivals(scenarios, "scenario_count"),
            [*TRANSFER_COLUMNS, "scenario_count", "account_id.id AS account_id"],
            supporting_scenarios="int(count(DISTINCT scenario_no))",
            freeze_money="max(total)",
        )
        return join_evenly(roots, save(terminal_accounts), *TRANSFER_COLUMNS)

    def _links_ahead(self, matched: SavedResult) -> DataFrame:
        """Return links reachable from the payments as of the latest complaint, with `first_booked` for each `next`."""
        bounds = matched.figures
        max_flow_seconds = self._limits.reach_hops * self._limits.window_seconds
        candidates = self._booked.where(f"""
            deal_time >= timestamp_seconds({bounds["first_second"]}L)
            AND deal_time <= timestamp_seconds({bounds["last_second"] + max_flow_seconds}L)
            AND first_booked <= timestamp_micros({bounds["last_report"]}L)
        """)
        graph = TransferGraph(candidates, self._limits).around(
            matched.frame.selectExpr(*unpack_transfer("root")).distinct()
        )
        bookings = prefilter_by_keys(
            candidates.selectExpr(f"{TRANSFER_STRUCT} AS next", "first_booked"),
            graph.near_links,
            "next",
        )
        return checkpoint(join_evenly(graph.links, save(bookings), "next"))

    def _with_state(self, matched: SavedResult, links: DataFrame) -> DataFrame:
        """Add the snapshot time `as_of`. Payments whose reachable transfers were all booked share one snapshot."""
        seeds = aggregate(links, ["transfer AS leg"], latest="max(first_booked)")
        upstream = walk(
            seeds,
            reverse_links(links),
            self._limits.reach_hops - 1,
            carry={"latest": "max(latest)"},
        )
        latest_bookings = save(
            aggregate(upstream, ["leg AS root"], latest="max(latest)")
        )
        return join_evenly(
            matched.frame, latest_bookings, "root", how="left"
        ).selectExpr(
            *matched.frame.columns,
            f"if(latest > reported_at, reported_at, {_MAX_TIMESTAMP}) AS as_of",
        )


def _snapshot_scoped_columns(struct_column: str) -> list[str]:
    """Return the four columns of a transfer struct, with `as_of` included in both account IDs."""
    account_columns = [
        f"struct({struct_column}.{field} AS id, as_of) AS {field}"
        for field in ("src_id", "dst_id")
    ]
    return [*account_columns, *unpack_transfer(struct_column)[2:]]
