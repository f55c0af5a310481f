"""Incrementally maintained trace report, equivalent to a full recompute over the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, join_on_keys
from ledgertrail.functions.clock import format_utc_timestamp
from ledgertrail.functions.transfer import (
    TRANSFER_STRUCT,
    TRANSFER_COLUMNS,
    unpack_transfer,
)
from ledgertrail.incremental.links import StoredLinks
from ledgertrail.incremental.view import MaterializedView
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.report import REPORT_COLUMNS, REPORT_SCHEMA, trace_report
from ledgertrail.operators.skew import look_up
from ledgertrail.operators.tracing import TraceSettings
from ledgertrail.operators.walk import reverse_links, walk
from ledgertrail.scratch import checkpoint, save
from ledgertrail.sources.batch_table import BatchTable

# Above this many roots per day, a batch writes large enough files without shuffling the report text.
_BULK_ROOTS_PER_DAY = 50_000


class StoredReport(MaterializedView):
    """Materialized view of the seven-column report.

    A root's rows depend only on the transfers reachable from it. A batch therefore retraces only the transfers it
    adds and the roots that reach an added or removed link within `max_depth`, and replaces only their rows.
    """

    def __init__(
        self, links: StoredLinks, path: str, settings: TraceSettings = TraceSettings()
    ):
        table = BatchTable(
            links.table.spark, path, REPORT_SCHEMA, "date(deal_time)", TRANSFER_COLUMNS
        )
        super().__init__(links.ledger, table, upstream=links)
        self._links, self._settings = links, settings

    def changes_in(self, batch_no: int) -> DataFrame:
        """Return the roots that are 'new', 'changed' or 'removed' in a batch, with their row counts and depths."""
        retired_keys = save(self.table.retired_in(batch_no))
        previous_report = self.table.read(
            self.ledger.near(batch_no, self._horizon), through=batch_no - 1
        )
        old_rows = look_up(
            previous_report, retired_keys, *TRANSFER_COLUMNS, how="semi"
        ).selectExpr(*REPORT_COLUMNS, "false AS is_new")
        new_rows = self.table.added_in(batch_no).selectExpr(
            *REPORT_COLUMNS, "true AS is_new"
        )
        row_counts = aggregate(
            old_rows.union(new_rows),
            REPORT_COLUMNS,
            old="count_if(NOT is_new)",
            new="count_if(is_new)",
        )
        root_diffs = aggregate(
            row_counts,
            TRANSFER_COLUMNS,
            differs="bool_or(old != new)",
            change="CASE WHEN sum(old) = 0 THEN 'new' WHEN sum(new) = 0 THEN 'removed' ELSE 'changed' END",
            old_scenarios="int(sum(nullif(old, 0)))",
            new_scenarios="int(sum(nullif(new, 0)))",
            old_depth="max(depth_num) FILTER (WHERE old > 0)",
            new_depth="max(depth_num) FILTER (WHERE new > 0)",
        )
        return root_diffs.where("differs").selectExpr(
            "src_id",
            "dst_id",
            "timestamp(deal_time || 'Z') AS deal_time",
            "* EXCEPT (src_id, dst_id, deal_time, differs)",
        )

    @property
    def _horizon(self) -> int:
        """The maximum number of seconds between a root and a transfer reachable from it."""
        return self._links.limits.reach_hops * self._links.limits.window_seconds

    def _update(self, batch_no: int) -> None:
        days = self.ledger.near(batch_no, self._horizon, self._horizon)
        transfers = self.ledger.read(days, through=batch_no)
        limits = self._links.limits
        batch = self.ledger.table.batches[batch_no]
        should_repartition = batch.added <= _BULK_ROOTS_PER_DAY * len(batch.days)
        if batch_no == 0:
            graph = TransferGraph(
                transfers, limits, save(self._near_links(batch_no, days))
            )
            self.table.commit(
                batch_no,
                trace_report(graph, settings=self._settings),
                regroup=should_repartition,
            )
            return
        # Transfers past the high-water mark are always traced, with all their links. Only earlier ones are searched.
        high_water_mark = self.ledger.last_second_before(batch_no, days)
        is_early = f"(unix_seconds(deal_time) <= {high_water_mark}L)"
        is_early_link = f"(unix_seconds(transfer.deal_time) <= {high_water_mark}L)"
        # Spark can't prune files with these predicates, so each side reads only its own day partitions.
        early_days = days.until(high_water_mark)
        later_days = days.since(high_water_mark + 1)
        early_added = (
            self.ledger.added_in(batch_no, early_days)
            .where(is_early)
            .select(*TRANSFER_COLUMNS)
        )
        later_added = (
            self.ledger.added_in(batch_no, later_days)
            .where(f"NOT {is_early}")
            .select(*TRANSFER_COLUMNS)
        )
        # Every hop of both traversals reads these links, so checkpoint them to filter and drop retired links only once.
        early_links = checkpoint(
            self._links.as_of(batch_no, early_days).where(is_early_link)
        )
        changed = self._links.changed_in(batch_no, early_days).where(is_early_link)
        affected = checkpoint(
            self._affected_roots(batch_no, early_added, changed, early_links)
        )
        early_roots = affected.where("NOT removed").select(*TRANSFER_COLUMNS)
        # Of the stored links, materialize only those reachable from these roots.
        reachable = walk(
            early_roots.selectExpr(f"{TRANSFER_STRUCT} AS leg"),
            early_links,
            limits.reach_hops - 1,
        )
        reachable_keys = save(reachable.selectExpr("leg AS transfer").distinct())
        required_links = look_up(
            self._near_links(batch_no, early_days).where(is_early_link),
            reachable_keys,
            "transfer",
            how="semi",
        )
        required_links = required_links.unionByName(
            self._near_links(batch_no, later_days).where(f"NOT {is_early_link}")
        )
        graph = TransferGraph(transfers, limits, save(required_links))
        report = trace_report(
            graph, early_roots.union(later_added), settings=self._settings
        )
        stale_keys = affected.where("NOT added").selectExpr(
            "src_id",
            "dst_id",
            f"{format_utc_timestamp('deal_time')} AS deal_time",
            "deal_money",
        )
        self.table.commit(
            batch_no, report, retire=stale_keys, regroup=should_repartition
        )

    def _near_links(self, batch_no: int, days: Days) -> DataFrame:
        return self._links.table.read(days, through=batch_no).select("transfer", "next")

    def _affected_roots(
        self, batch_no: int, added: DataFrame, changed: DataFrame, links: DataFrame
    ) -> DataFrame:
        added = added.selectExpr(f"{TRANSFER_STRUCT} AS leg", "'added' AS cause")
        causes = added.unionByName(
            self.ledger.removed_in(batch_no).selectExpr(
                f"{TRANSFER_STRUCT} AS leg", "'removed' AS cause"
            )
        )
        if (max_hops := self._links.limits.reach_hops) > 0:
            # Links into an added transfer are also new, so the traversal does not need to start from it.
            seeds = join_on_keys(
                changed.toDF("leg"), added.select("leg"), "leg", how="anti"
            )
            upstream = walk(seeds, reverse_links(links), max_hops - 1)
            causes = causes.unionByName(upstream.selectExpr("leg", "'reach' AS cause"))
        return aggregate(
            causes,
            unpack_transfer("leg"),
            added="bool_or(cause = 'added')",
            removed="bool_or(cause = 'removed')",
        )
