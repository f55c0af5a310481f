"""The reachability phase: chains of linked transfers, and the transfers reachable from each root."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, union_all
from ledgertrail.functions.transfer import (
    TRANSFER_STRUCT,
    TRANSFER_COLUMNS,
    packed,
    unpack_transfer,
)
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.skew import join_evenly
from ledgertrail.operators.walk import ROUTE_COUNT_AGG, inner_links, walk
from ledgertrail.scratch import save

_CHAIN_OUTPUT_EXPR = (
    f"transform(chain, step -> struct({', '.join(unpack_transfer('step'))}))"
)


def onward_reach(graph: TransferGraph, roots: DataFrame | None = None) -> DataFrame:
    """Return `root` and `leg` structs with one row per path length `hops` (1 or more) from the root to the leg.

    `roots` optionally restricts the roots to a subset of the graph's transfers.
    """
    if graph.limits.reach_hops == 0:
        return (
            graph.packed("root")
            .selectExpr("root", "root AS leg", "1 AS hops")
            .where("false")
        )
    first_hops = graph.links.selectExpr("transfer AS root", "next AS leg")
    if roots is not None:
        first_hops = join_evenly(
            first_hops,
            save(roots.selectExpr(f"{TRANSFER_STRUCT} AS root").distinct()),
            "root",
            how="semi",
        )
    return walk(first_hops, graph.links, graph.limits.reach_hops - 1).selectExpr(
        "root", "leg", "hops + 1 AS hops"
    )


def root_subgraphs(graph: TransferGraph, roots: DataFrame | None = None) -> DataFrame:
    """Return each `root` and reachable `leg` as structs, with the minimum `hops` between them (0 for the root itself).

    The result equals the union of the root's chains, but is computed without enumerating them.
    """
    root_transfers = graph.transfers if roots is None else roots
    zero_hop_rows = root_transfers.selectExpr(
        f"{TRANSFER_STRUCT} AS root", f"{TRANSFER_STRUCT} AS leg", "0 AS hops"
    )
    return zero_hop_rows.unionByName(
        aggregate(onward_reach(graph, roots), ["root", "leg"], hops="min(hops)")
    )


def root_adjacency(subgraphs: DataFrame) -> DataFrame:
    """Return the reachable outgoing transfers per root and sending account, in tracing order.

    Each adjacency list must fit in a single row. `root_subgraphs` returns the same data in flat form.
    """
    group_keys = [*unpack_transfer("root"), "leg.src_id AS account_id"]
    outgoing_expr = (
        f"transform(legs, leg -> struct({', '.join(unpack_transfer('leg')[1:])}))"
    )
    return aggregate(
        subgraphs, group_keys, legs="sort_array(collect_list(leg))"
    ).selectExpr(
        *TRANSFER_COLUMNS,
        "account_id",
        f"{outgoing_expr} AS outgoing",
        "size(legs) AS out_count",
    )


def transfer_chains(graph: TransferGraph) -> DataFrame:
    """Return every chain of 1 to `max_depth` transfers as its first transfer's columns, `chain_length` and `chain`."""
    chains_by_length = [
        graph.transfers.selectExpr(f"array({TRANSFER_STRUCT}) AS chain")
    ]
    if graph.limits.max_depth > 1:
        frontier = graph.links.selectExpr("array(transfer, next) AS chain")
        chains_by_length.append(frontier)
        extension_links = inner_links(graph.links)
        for _ in range(2, graph.limits.max_depth):
            chain_ends = frontier.selectExpr(
                "chain", "element_at(chain, -1) AS transfer"
            )
            extended = save(
                join_evenly(chain_ends, extension_links, "transfer").selectExpr(
                    "concat(chain, array(next)) AS chain"
                )
            )
            if extended.rows == 0:
                break
            frontier = extended.frame
            chains_by_length.append(frontier)
    return union_all(chains_by_length).selectExpr(
        *unpack_transfer("chain[0]"),
        "size(chain) AS chain_length",
        f"{_CHAIN_OUTPUT_EXPR} AS chain",
    )


def chains_by_root(chains: DataFrame) -> DataFrame:
    """Group chains by their first transfer, returning `chain_count` and the `chains` sorted in tracing order.

    Each array of chains must fit in a single row. `transfer_chains` returns the same data in flat form.
    """
    sortable_chains = chains.selectExpr(
        f"transform(chain, step -> {packed('step')}) AS chain"
    )
    return aggregate(
        sortable_chains,
        unpack_transfer("chain[0]"),
        chains="sort_array(collect_list(chain))",
    ).selectExpr(
        *TRANSFER_COLUMNS,
        "bigint(size(chains)) AS chain_count",
        f"transform(chains, chain -> {_CHAIN_OUTPUT_EXPR}) AS chains",
    )


def chains_by_account(graph: TransferGraph) -> DataFrame:
    """Return each sender's root count, chain count, maximum chain length and number of distinct end accounts.

    Path counts are summed where paths converge, so counting can cost far less than enumerating the chains.
    """
    chains = graph.transfers.selectExpr(
        "src_id AS account_id", "dst_id", "1L AS routes", "1 AS length"
    )
    if graph.limits.reach_hops > 0:
        first_hops = aggregate(
            graph.links,
            ["transfer.src_id AS account_id", "next AS leg"],
            routes="count(*)",
        )
        longer_chains = walk(
            first_hops, graph.links, graph.limits.reach_hops - 1, carry=ROUTE_COUNT_AGG
        )
        chains = chains.union(
            longer_chains.selectExpr("account_id", "leg.dst_id", "routes", "hops + 2")
        )
    return aggregate(
        chains,
        ["account_id"],
        root_count="count_if(length = 1)",
        chain_count="sum(routes)",
        longest_chain="max(length)",
        end_accounts="count(DISTINCT dst_id)",
    )
