"""Fund tracing for watchlisted accounts and disputed payments.

A watchlist has `case_id` and `account_id` columns. Null and duplicate entries are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, join_on_keys
from ledgertrail.functions.transfer import (
    TRANSFER_STRUCT,
    TRANSFER_COLUMNS,
    unpack_transfer,
)
from ledgertrail.operators.chains import root_subgraphs
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.scenarios import scenario_legs
from ledgertrail.operators.skew import join_evenly, look_up
from ledgertrail.operators.tracing import TraceSettings, trace_scenarios
from ledgertrail.operators.walk import accumulate, reverse_links, walk
from ledgertrail.scratch import SavedResult, checkpoint, save
from ledgertrail.sources.ledger import select_valid_rows


def get_disputed_transfers(disputes: DataFrame) -> DataFrame:
    """Return the transfer referenced by each `dispute_id`, if its four fields are valid. It may not be in the ledger."""
    return select_valid_rows(
        disputes.select(*TRANSFER_COLUMNS, "dispute_id"), keep=["dispute_id"]
    )


def get_disputed_roots(graph: TransferGraph, disputes: DataFrame) -> DataFrame:
    """Return the transfers in the graph that are referenced by at least one dispute."""
    disputed_transfers = save(
        get_disputed_transfers(disputes).drop("dispute_id").distinct()
    )
    return checkpoint(
        look_up(graph.transfers, disputed_transfers, *TRANSFER_COLUMNS, how="semi")
    )


def find_unmatched_disputes(transfers: DataFrame, disputes: DataFrame) -> DataFrame:
    """Return untraceable disputes with a `reason`: 'incomplete' (null fields) or 'unknown' (not in the ledger)."""
    matched_ids = join_on_keys(
        get_disputed_transfers(disputes), transfers, *TRANSFER_COLUMNS, how="semi"
    ).select("dispute_id")
    has_null = " OR ".join(f"{name} IS NULL" for name in TRANSFER_COLUMNS)
    return disputes.join(matched_ids, "dispute_id", "anti").selectExpr(
        "dispute_id",
        *TRANSFER_COLUMNS,
        f"if({has_null}, 'incomplete', 'unknown') AS reason",
    )


def trace_disputes(
    graph: TransferGraph,
    disputes: DataFrame,
    *,
    settings: TraceSettings = TraceSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Return the legs of all scenarios for each disputed transfer, and the unmatched disputes."""
    roots = get_disputed_roots(graph, disputes)
    traced_legs = save(scenario_legs(trace_scenarios(graph, roots, settings=settings)))
    dispute_legs = join_evenly(
        get_disputed_transfers(disputes), traced_legs, *TRANSFER_COLUMNS
    )
    return dispute_legs.drop(*TRANSFER_COLUMNS), find_unmatched_disputes(
        roots, disputes
    )


def find_converging_disputes(graph: TransferGraph, disputes: DataFrame) -> DataFrame:
    """Find accounts reachable from the disputed transfers of at least two distinct senders."""
    roots = get_disputed_roots(graph, disputes)
    reachable = root_subgraphs(graph.around(roots), roots)
    return aggregate(
        aggregate(reachable, ["leg.dst_id AS account_id", "root"], hops="min(hops)"),
        ["account_id"],
        sender_count="count(DISTINCT root.src_id)",
        disputed_count="count(*)",
        disputed_money="sum(root.deal_money)",
        shortest_chain="min(hops) + 1",
    ).where("sender_count >= 2")


def find_upstream_sources(graph: TransferGraph, watchlist: DataFrame) -> DataFrame:
    """Find the senders with a chain to each watchlisted account, and aggregate those chains' root transfers."""
    inflows = graph.received_by(watchlist)
    start_legs = inflows.selectExpr("dst_id AS account_id", f"{TRANSFER_STRUCT} AS leg")
    upstream = walk(
        start_legs,
        reverse_links(graph.around(inflows, backwards=True).links),
        graph.limits.reach_hops,
    )
    return aggregate(
        aggregate(upstream, ["account_id", "leg"], hops="min(hops)"),
        ["account_id", "leg.src_id AS source_id"],
        shortest_chain="min(hops) + 1",
        root_count="count(*)",
        root_money="sum(leg.deal_money)",
    )


def find_watchlist_connections(graph: TransferGraph, watchlist: DataFrame) -> DataFrame:
    """Find ordered pairs of distinct cases with a chain from an account in the first to an account in the second."""
    case_accounts = _listings(watchlist)
    roots = graph.sent_by(case_accounts.frame)
    reachable = checkpoint(root_subgraphs(graph.around(roots), roots))
    arrivals = reachable.selectExpr(
        "root", "hops", "leg.dst_id AS account_id", "leg.deal_time AS first_arrival"
    )
    min_aggs = {"hops": "min(hops)", "first_arrival": "min(first_arrival)"}
    per_root = aggregate(
        join_evenly(arrivals, case_accounts, "account_id"),
        ["root", "case_id AS to_case"],
        **min_aggs,
    )
    per_sender = aggregate(
        per_root, ["root.src_id AS account_id", "to_case"], roots="count(*)", **min_aggs
    )
    return aggregate(
        join_evenly(checkpoint(per_sender), case_accounts, "account_id").where(
            "case_id != to_case"
        ),
        ["case_id AS from_case", "to_case"],
        shortest_chain="min(hops) + 1",
        root_count="sum(roots)",
        first_arrival="min(first_arrival)",
    )


def compute_case_reach(graph: TransferGraph, watchlist: DataFrame) -> DataFrame:
    """Return the accounts reachable from each case at any depth, with the shortest chain length and first arrival."""
    outflows = graph.transfers.selectExpr(
        "src_id AS account_id", f"{TRANSFER_STRUCT} AS leg"
    )
    start_legs = join_evenly(outflows, _listings(watchlist), "account_id").select(
        "case_id", "leg"
    )
    links = graph.around(start_legs.select("leg.*").distinct(), any_depth=True).links
    return aggregate(
        walk(start_legs, links, skip_revisits=True),
        ["case_id", "leg.dst_id AS account_id"],
        shortest_chain="min(hops) + 1",
        first_arrival="min(leg.deal_time)",
    )


def compute_tainted_shares(graph: TransferGraph, watchlist: DataFrame) -> DataFrame:
    """Return tainted positive transfers with the pro rata `share` that originates from watchlisted accounts.

    Transfers sent by a watchlisted account are fully tainted. Any other transfer gets the
    amount-weighted mean share of its predecessors. Propagation is linear, so a path is equivalent
    to a single link weighted by the product of the path's weights.
    """
    watched_senders = save(watchlist.selectExpr("account_id AS src_id").distinct())
    positive_links = graph.links.where("transfer.deal_money > 0").selectExpr(
        "*", "next.src_id"
    )
    unwatched_links = checkpoint(
        join_evenly(positive_links, watched_senders, "src_id", how="anti")
    )
    inflow_totals = save(
        aggregate(unwatched_links, ["next"], pool="sum(transfer.deal_money)")
    )
    weighted_links = checkpoint(
        join_evenly(unwatched_links, inflow_totals, "next").selectExpr(
            "transfer", "next", "transfer.deal_money / pool AS weight"
        )
    )
    source_transfers = join_evenly(
        graph.transfers.where("deal_money > 0"), watched_senders, "src_id", how="semi"
    )
    start_legs = source_transfers.selectExpr(f"{TRANSFER_STRUCT} AS leg", "1D AS value")
    tainted = accumulate(start_legs, weighted_links, "sum(value)", "value * weight")
    return tainted.selectExpr(
        *unpack_transfer("leg"), "least(value, 1D) AS share"
    ).selectExpr("*", "share * deal_money AS tainted_money")


def _listings(watchlist: DataFrame) -> SavedResult:
    return save(watchlist.select("case_id", "account_id").dropna().distinct())
