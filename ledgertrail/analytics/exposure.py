"""Dispute exposure: the maximum amount of a disputed payment that could have reached an account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.analytics.cases import get_disputed_transfers, get_disputed_roots
from ledgertrail.frames import aggregate
from ledgertrail.functions.transfer import TRANSFER_STRUCT
from ledgertrail.operators.cuts import LINKS_PER_TASK, NETWORK_KEY, find_min_cuts
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.skew import join_evenly
from ledgertrail.operators.walk import reverse_links, walk
from ledgertrail.scratch import SavedResult, checkpoint, save

# Bounds on the flow into a transfer: the best single chain (lower), and all chains ignoring shared capacity (upper).
_BOUND_AGGREGATES = {
    "at_least": "least(max(at_least), max(next.deal_money))",
    "at_most": "least(sum(at_most), max(next.deal_money))",
}


def compute_dispute_exposure(
    graph: TransferGraph, disputes: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Compute the maximum flow, `max_money`, for each `dispute_id` and each `account_id` reachable at any depth.

    Flow is summed over all chains to the account, with each transfer's amount as its capacity.
    Rows are computed independently, so disputes and accounts don't compete for capacity. A
    dispute that matches no positive transfer in the ledger produces no rows.
    """
    roots = get_disputed_roots(graph, disputes).where("deal_money > 0")
    links = graph.around(roots, any_depth=True).links
    start_legs = roots.selectExpr(
        f"{TRANSFER_STRUCT} AS root",
        f"{TRANSFER_STRUCT} AS leg",
        *(f"deal_money AS {name}" for name in _BOUND_AGGREGATES),
    )
    reachable = save(
        _merge_bounds(
            walk(start_legs, links, carry=_BOUND_AGGREGATES), ["root", "leg"], "leg"
        )
    )
    bounds = save(
        _merge_bounds(reachable.frame, ["root", "leg.dst_id AS account_id"], "root"),
        open="count_if(at_least < at_most)",
    )
    # A single chain usually reaches the upper bound, in which case no flow network is needed.
    max_flows = bounds.frame.where("at_least >= at_most").selectExpr(
        *NETWORK_KEY, "at_least AS max_money"
    )
    if bounds.figures["open"]:
        min_cuts = find_min_cuts(
            _build_flow_networks(bounds.where("at_least < at_most"), reachable, links),
            links_per_task,
        )
        cut_capacities = aggregate(
            min_cuts,
            NETWORK_KEY,
            max_money="least(sum(next.deal_money), max(root.deal_money))",
        )
        max_flows = max_flows.union(cut_capacities)
    dispute_roots = get_disputed_transfers(disputes).selectExpr(
        "dispute_id", f"{TRANSFER_STRUCT} AS root"
    )
    return join_evenly(dispute_roots, save(max_flows), "root").drop("root")


def _merge_bounds(
    bounds: DataFrame, group_keys: list[str], bottleneck_col: str
) -> DataFrame:
    """Aggregate flow bounds for groups whose chains all pass through the transfer in `bottleneck_col`."""
    return aggregate(
        bounds,
        group_keys,
        at_least="max(at_least)",
        at_most=f"least(sum(at_most), max({bottleneck_col}.deal_money))",
    )


def _build_flow_networks(
    pairs: SavedResult, reachable: SavedResult, links: DataFrame
) -> DataFrame:
    """Return the links on all chains from `root` to `account_id` for each row of `pairs`."""
    root_links = checkpoint(
        join_evenly(links, reachable.renamed(leg="transfer"), "transfer").select(
            "root", "transfer", "next"
        )
    )
    inflows = reachable.frame.selectExpr("root", "leg.dst_id AS account_id", "leg")
    upstream = walk(
        join_evenly(inflows, pairs, *NETWORK_KEY, how="semi"),
        reverse_links(root_links),
        skip_revisits=True,
    )
    return join_evenly(
        root_links,
        save(upstream.selectExpr(*NETWORK_KEY, "leg AS next").distinct()),
        "root",
        "next",
    )
