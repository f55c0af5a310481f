"""Queries for the structure of the full transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertrail.analytics import networks, sketches, trails
from ledgertrail.plans.inputs import load_graph, load_transfers
from ledgertrail.sources.tables import read_table


def longest_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the length of the longest chain upstream and downstream of each transfer."""
    return networks.find_longest_chains(load_graph(spark, folder))


def flow_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group linked transfers into connected components."""
    return networks.find_flow_networks(load_graph(spark, folder))


def disjoint_trails(spark: SparkSession, folder: str) -> DataFrame:
    """Cover all relays with the minimum number of trails, with no transfer in more than one trail."""
    return trails.find_disjoint_trails(load_graph(spark, folder))


def circular_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of accounts among which relayed funds circulate."""
    return networks.find_circular_account_groups(load_graph(spark, folder))


def account_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect densely connected communities among the accounts that relay funds."""
    return networks.detect_account_communities(load_graph(spark, folder))


def account_risk_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all accounts by their exposure to funds from watchlisted accounts."""
    return networks.compute_account_risk_rank(
        load_transfers(spark, folder), read_table(spark, folder, "watchlist")
    )


def approx_account_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many accounts each sender's funds could have reached, at any depth."""
    return sketches.approx_account_reach(load_graph(spark, folder))
