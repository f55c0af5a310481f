"""Queries for links, chains, reachability and first-hop combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertrail.functions.clock import seconds_between
from ledgertrail.functions.transfer import (
    next_transfer_columns,
    prefixed_transfer_columns,
    unpack_transfer,
)
from ledgertrail.operators import chains, matching
from ledgertrail.plans.inputs import NO_FLOOR_THRESHOLDS, load_graph


def transfer_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each transfer with every onward transfer that it could have funded."""
    wait_expr = seconds_between("transfer.deal_time", "next.deal_time")
    links = load_graph(spark, folder).find_links()
    return links.selectExpr(
        *unpack_transfer("transfer"),
        *next_transfer_columns("next"),
        f"{wait_expr} AS wait_seconds",
    )


def transfer_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Enumerate every chain of linked transfers up to the depth limit."""
    return chains.transfer_chains(load_graph(spark, folder))


def chains_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the number and reach of the chains that start at each account."""
    return chains.chains_by_account(load_graph(spark, folder))


def chains_by_root(spark: SparkSession, folder: str) -> DataFrame:
    """Group all chains by their root transfer."""
    return chains.chains_by_root(transfer_chains(spark, folder))


def root_subgraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each root transfer with every transfer that its funds could have reached."""
    subgraphs = chains.root_subgraphs(load_graph(spark, folder))
    return subgraphs.selectExpr(
        *unpack_transfer("root"), *prefixed_transfer_columns("leg", "leg"), "hops"
    )


def root_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each root transfer's reachable subgraph as an adjacency list keyed by sending account."""
    return chains.root_adjacency(chains.root_subgraphs(load_graph(spark, folder)))


def onward_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidate transfers that the trace considers at each transfer's receiver."""
    return matching.first_hop_candidates(load_graph(spark, folder))


def amount_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Enumerate every combination of candidates that accounts for a transfer's amount."""
    return matching.amount_combinations(load_graph(spark, folder))


def first_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the combinations that the trace follows at each transfer's receiver."""
    return matching.first_hop_combinations(load_graph(spark, folder))


def first_combinations_without_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first-hop combinations with no minimum amount, which turns high-volume accounts into hubs."""
    return matching.first_hop_combinations(
        load_graph(spark, folder, NO_FLOOR_THRESHOLDS)
    )


def closest_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the combination that best matches each transfer's amount."""
    return matching.closest_combinations(load_graph(spark, folder))


def funding_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the combinations of inflows that could have funded each large payment."""
    return matching.funding_combinations(load_graph(spark, folder))
