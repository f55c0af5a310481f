"""Whole-graph analytics that are not bounded by the trace's depth limit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.functions.rules import number
from ledgertrail.functions.transfer import (
    TRANSFER_COLUMNS,
    prefixed_transfer_columns,
    unpack_transfer,
)
from ledgertrail.operators.components import (
    detect_communities,
    connected_components,
    strongly_connected_components,
)
from ledgertrail.operators.graph import TransferGraph, explode_account_sides
from ledgertrail.operators.skew import join_evenly, reusable_join
from ledgertrail.operators.walk import longest_routes
from ledgertrail.scratch import checkpoint, save


def find_longest_chains(graph: TransferGraph) -> DataFrame:
    """Return each transfer's longest downstream and upstream chain lengths and its latest downstream timestamp."""
    directions_expr = "stack(2, transfer, next, true, next, transfer, false) AS (transfer, next, ahead)"
    routes = longest_routes(graph.links.selectExpr(directions_expr), "ahead")
    chains = graph.transfers.selectExpr(
        "*", "true AS ahead", "1 AS length", "deal_time AS last_time"
    ).unionByName(
        routes.selectExpr("leg.*", "ahead", "hops + 1 AS length", "last_time")
    )
    return aggregate(
        chains,
        TRANSFER_COLUMNS,
        length_ahead="max(if(ahead, length, 1))",
        length_behind="max(if(ahead, 1, length))",
        last_time="max(last_time)",
    )


def find_flow_networks(graph: TransferGraph) -> DataFrame:
    """Return each linked transfer with the first transfer and the size of its connected component."""
    linked_transfers = graph.links.selectExpr(
        "explode(array(transfer, next)) AS leg"
    ).distinct()
    vertices = save(
        linked_transfers.selectExpr("leg", "monotonically_increasing_id() AS vertex")
    )
    edges = join_evenly(
        graph.links, vertices.renamed(leg="transfer", vertex="source"), "transfer"
    )
    edges = join_evenly(
        edges,
        vertices.renamed(leg="next", vertex="target"),
        "next",
        keys_like=graph.links,
    )
    components = connected_components(checkpoint(edges.select("source", "target")))
    members = checkpoint(vertices.frame.join(components, "vertex"))
    networks = save(
        aggregate(members, ["component"], head="min(leg)", network_size="count(*)")
    )
    return join_evenly(members, networks, "component").selectExpr(
        *unpack_transfer("leg"),
        *prefixed_transfer_columns("head", "head"),
        "network_size",
    )


def find_circular_account_groups(graph: TransferGraph) -> DataFrame:
    """Find strongly connected components of two or more accounts, using relay transfers as edges."""
    components = strongly_connected_components(_build_relay_edges(graph))
    return components.selectExpr(
        "vertex AS account_id", "component AS group_id", "size AS group_size"
    )


def detect_account_communities(graph: TransferGraph) -> DataFrame:
    """Cluster the accounts involved in relays into densely connected communities (candidate fraud rings)."""
    members = detect_communities(_build_relay_edges(graph))
    community_ids = save(aggregate(members, ["component"], community_id="min(vertex)"))
    return join_evenly(members, community_ids, "component").selectExpr(
        "vertex AS account_id", "community_id"
    )


def compute_account_risk_rank(
    transfers: DataFrame, watchlist: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's personalised PageRank `score`, seeded from the watchlisted accounts.

    In each iteration, an account distributes the `damping` fraction of its score to its receivers,
    weighted by amount sent. The remainder is split evenly among the watchlisted accounts. Scores sum
    to 1, or are all 0 if no watchlisted account has a positive transfer with another account.
    """
    payments = transfers.where("deal_money > 0 AND src_id != dst_id")
    flows = checkpoint(
        aggregate(payments, ["src_id", "dst_id"], money="sum(deal_money)")
    )
    accounts = save(
        aggregate(
            explode_account_sides(flows),
            ["account_id"],
            outflow="sum(if(sent, money, 0D))",
        )
    )
    edge_weights = join_evenly(
        flows.withColumnRenamed("src_id", "account_id"), accounts, "account_id"
    )
    edge_weights = save(
        edge_weights.selectExpr(
            "account_id", "dst_id", f"{number(damping)} * money / outflow AS share"
        )
    )
    seeds = save(
        accounts.frame.join(
            watchlist.select("account_id").distinct(), "account_id", "semi"
        )
    )
    restarts = seeds.frame.selectExpr(
        "account_id", "0D AS inflow", f"1D / {max(seeds.rows, 1)} AS restart"
    )
    scores = restarts.selectExpr("account_id", "restart AS score")
    with reusable_join(
        edge_weights, "account_id", others_like=accounts
    ) as join_weights:
        for _ in range(steps if seeds.rows else 0):
            contributions = join_weights(scores).selectExpr(
                "dst_id", "score * share", "0D"
            )
            totals = aggregate(
                restarts.union(contributions),
                ["account_id"],
                inflow="sum(inflow)",
                restart="sum(restart)",
            )
            inflows = save(totals, passed="sum(inflow)")
            restart_mass = number(1 - inflows.figures["passed"])
            scores = inflows.frame.selectExpr(
                "account_id", f"inflow + restart * {restart_mass} AS score"
            )
    return aggregate(
        scores.union(accounts.frame.selectExpr("account_id", "0D")),
        ["account_id"],
        score="sum(score)",
    )


def _build_relay_edges(graph: TransferGraph) -> DataFrame:
    """Return one edge per transfer on either side of a relay, excluding self-transfers."""
    legs = (
        graph.find_relays()
        .selectExpr("explode(array(transfer, next)) AS leg")
        .distinct()
    )
    return legs.selectExpr("leg.src_id AS source", "leg.dst_id AS target").where(
        "source != target"
    )
