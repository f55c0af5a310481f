"""Decide which links of a graph to materialize, using counts taken before any pairs are generated.

At a typical account a transfer has few successors, and materialized links are the cheapest way to
trace it. At a *hub*, many inflows share a window with many outflows. Its links would be their
Cartesian product, so they are skipped, and `operators.onward` looks up what a trace needs on demand.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, union_all
from ledgertrail.functions.clock import seconds_between
from ledgertrail.functions.rules import (
    is_link,
    exceeds_floor_and_share,
    is_below_upper_bound,
)
from ledgertrail.functions.subset_sum import max_in_row_candidates
from ledgertrail.operators.cells import (
    CELL_KEY,
    LinkLoad,
    with_inflow_cell,
    with_outflow_cells,
    count_link_load,
)
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.skew import join_evenly
from ledgertrail.scratch import SavedResult, checkpoint, save, save_table


@dataclass(frozen=True)
class Budget:
    """Thresholds at which a trace switches from materializing rows to lookups. They never affect results.

    Attributes:
        block_size: the maximum number of an account's outflows searched within one row.
        rows_per_transfer, spare_rows: set the maximum number of rows to materialize for the links
            at hubs, or for one hop of all reaches.
        transfers_per_root: a ledger with more transfers than this per selected root, and more than
            `link_at_once` in total, is first pruned to the neighbourhood of those roots.
    """

    block_size: int = 64
    rows_per_transfer: int = 16
    spare_rows: int = 20_000
    transfers_per_root: int = 100
    link_at_once: int = 2_000_000

    def __post_init__(self) -> None:
        if self.block_size < 1:
            raise ValueError("a block holds at least one outflow")

    @property
    def page_size(self) -> int:
        """The number of outflows per page of a high-volume account. A page holds `block_size` blocks."""
        return self.block_size**2

    def rows_for(self, num_transfers: int) -> int:
        """Return the maximum number of rows to materialize for `num_transfers` transfers."""
        return self.rows_per_transfer * num_transfers + self.spare_rows


class LinkPlan:
    """A graph split into hubs and materialized links. A graph whose links are all materialized has no hubs."""

    def __init__(self, graph: TransferGraph, budget: Budget = Budget()):
        self.graph = graph
        self.limits = graph.limits
        self.budget = budget
        self.block_size = max_in_row_candidates(budget.block_size, graph.limits)

    @classmethod
    def for_roots(
        cls, graph: TransferGraph, roots: DataFrame, budget: Budget = Budget()
    ) -> LinkPlan:
        """Build a plan that covers at least the reach of each distinct `root` struct.

        Linking the whole ledger takes one full shuffle. Extracting the roots' neighbourhood first
        takes one scan per hop and avoids that shuffle, which is cheaper for few roots in a large ledger.
        """
        if not graph.has_links and graph.size > budget.link_at_once:
            seeds = save(roots.selectExpr("root AS transfer"))
            if graph.size > budget.transfers_per_root * seeds.rows:
                return cls(extract_reach_subgraph(graph, seeds), budget)
        return cls(graph, budget)

    @cached_property
    def load(self) -> LinkLoad:
        """The count statistics that the plan is based on."""
        transfers = self.graph.packed("transfer")
        return count_link_load(
            transfers, self.limits, self.block_size, self.budget.rows_per_transfer
        )

    @cached_property
    def hubs(self) -> SavedResult | None:
        """The cells whose links are not materialized, or None if there are none."""
        if self.graph.has_links or self.load.mixing.rows == 0:
            return None
        return (
            self.load.mixing
            if self.load.mixed_pairs > self.budget.rows_for(self.graph.size)
            else None
        )

    @cached_property
    def near_links(self) -> SavedResult:
        """The near links of all transfers except inflows to a hub."""
        if self.hubs is not None:
            return self.graph.store_near_links(
                self.load.crowded_elsewhere, skipped=self.hubs
            )
        return (
            self.graph.near_links
            if self.graph.has_links
            else self.graph.store_near_links(self.load.crowded)
        )

    @property
    def links(self) -> DataFrame:
        """The links among `near_links` that a trace can use."""
        return self.near_links.frame.where(
            f"{self.limits.reach_hops} > 0 AND {is_link(self.limits)}"
        )

    @cached_property
    def offers(self) -> SavedResult:
        """Near-link aggregates per `transfer`.

        `followers` is the number of near links, and `offered` sums their amounts below the band's upper bound.
        """
        below_upper_bound = is_below_upper_bound(
            "next.deal_money", "transfer.deal_money", self.limits
        )
        agg_exprs = {
            "followers": "count(*)",
            "offered": f"sum(next.deal_money) FILTER (WHERE {below_upper_bound})",
        }
        return save(aggregate(self.near_links.frame, ["transfer"], **agg_exprs))

    def marking_hubs(self, df: DataFrame, transfer_col: str) -> DataFrame:
        """Add an `into_hub` flag that is true where the struct in `transfer_col` is an inflow to a hub."""
        if self.hubs is None:
            return df.selectExpr("*", "false AS into_hub")
        hub_flags = SavedResult(
            self.hubs.frame.selectExpr("*", "true AS into_hub"), self.hubs.figures
        )
        flagged = join_evenly(
            with_inflow_cell(df, transfer_col, self.limits.window_seconds),
            hub_flags,
            *CELL_KEY,
            how="left",
        )
        return flagged.selectExpr(*df.columns, "into_hub IS NOT NULL AS into_hub")


def extract_reach_subgraph(graph: TransferGraph, seeds: SavedResult) -> TransferGraph:
    """Return a subgraph that contains the full reach of each `transfer` struct in `seeds`."""
    limits = graph.limits
    outflows = with_outflow_cells(
        graph.packed("transfer"), "transfer", limits.window_seconds
    )
    hops = [seeds]
    while hops[-1].rows and len(hops) <= limits.reach_hops:
        hops.append(save_table(prefilter_followers(hops[-1].frame, outflows, limits)))
    return TransferGraph(
        checkpoint(
            union_all(hop.frame for hop in hops).select("transfer.*").distinct()
        ),
        limits,
    )


def prefilter_followers(
    inflows: DataFrame, outflows: DataFrame, limits: Limits
) -> DataFrame:
    """Filter `outflows` to a superset of the `transfer` structs that are successors of `inflows`.

    `outflows` must already have its cell columns. Inflows are aggregated to one row per cell, with
    their time range and minimum amount, so no pairs are generated, even at a hub.
    """
    window_seconds = limits.window_seconds
    may_be_successor = f"""
        transfer.deal_time > first AND {seconds_between("last", "transfer.deal_time")} < {window_seconds}L
        AND {exceeds_floor_and_share("transfer.deal_money", "smallest", limits)}
    """
    cell_bounds = aggregate(
        with_inflow_cell(inflows, "transfer", window_seconds),
        CELL_KEY,
        first="min(transfer.deal_time)",
        last="max(transfer.deal_time)",
        smallest="min(transfer.deal_money)",
    )
    return (
        join_evenly(outflows, save(cell_bounds), *CELL_KEY)
        .where(may_be_successor)
        .select("transfer")
    )
