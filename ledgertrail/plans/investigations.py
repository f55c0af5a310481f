"""Queries for watchlisted accounts, disputes and layering patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertrail.analytics import cases, exposure, fifo, patterns, recovery
from ledgertrail.plans.inputs import load_graph, load_transfers, quarantine_rows
from ledgertrail.sources.tables import read_table


def trace_disputed_transfers(
    spark: SparkSession, folder: str, unmatched_folder: str | None = None
) -> DataFrame:
    """Return the legs along which each disputed payment may have moved, and quarantine unmatched disputes."""
    legs, unmatched = cases.trace_disputes(
        load_graph(spark, folder), read_table(spark, folder, "disputes")
    )
    quarantine_rows(unmatched, "unmatched-disputes", unmatched_folder)
    return legs


def unmatched_disputes(spark: SparkSession, folder: str) -> DataFrame:
    """Find disputes that match no transfer in the ledger."""
    return cases.find_unmatched_disputes(
        load_transfers(spark, folder), read_table(spark, folder, "disputes")
    )


def converging_disputes(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts where disputed payments from different senders could have converged."""
    return cases.find_converging_disputes(
        load_graph(spark, folder), read_table(spark, folder, "disputes")
    )


def upstream_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find the upstream senders whose funds could have reached each watchlisted account."""
    return cases.find_upstream_sources(
        load_graph(spark, folder), read_table(spark, folder, "watchlist")
    )


def watchlist_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Find separate cases that are connected by a possible flow of funds."""
    return cases.find_watchlist_connections(
        load_graph(spark, folder), read_table(spark, folder, "watchlist")
    )


def case_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return every account that each case's funds could have reached, at any depth."""
    return cases.compute_case_reach(
        load_graph(spark, folder), read_table(spark, folder, "watchlist")
    )


def tainted_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each transfer that originates from watchlisted accounts."""
    return cases.compute_tainted_shares(
        load_graph(spark, folder), read_table(spark, folder, "watchlist")
    )


def pass_through_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much of each account's inflow is forwarded within hours."""
    return patterns.find_pass_through_accounts(load_graph(spark, folder))


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Find transfers whose funds could have returned to the sender."""
    return patterns.find_round_trips(load_graph(spark, folder))


def scatter_gather(spark: SparkSession, folder: str) -> DataFrame:
    """Find transfers that were split across intermediaries and then recombined."""
    return patterns.find_scatter_gather(load_graph(spark, folder))


def splits_below_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Find funds forwarded in amounts below the minimum tracing threshold."""
    return patterns.find_splits_below_floor(load_graph(spark, folder))


def recurring_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find routes along which funds are relayed on multiple days."""
    return patterns.find_recurring_routes(load_graph(spark, folder))


def bank_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate funds relayed in full by source, intermediary and destination bank."""
    return patterns.aggregate_bank_corridors(
        load_graph(spark, folder), read_table(spark, folder, "account_registry")
    )


def chokepoint_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the accounts that would block the most routes if frozen."""
    return patterns.find_chokepoint_accounts(load_graph(spark, folder))


def fifo_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute every payment to earlier inflows in FIFO order."""
    return fifo.compute_fifo_attribution(load_graph(spark, folder).transfers)


def recoverable_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much of each disputed payment its receiver still holds."""
    return recovery.compute_recoverable_funds(
        load_graph(spark, folder).transfers, read_table(spark, folder, "disputes")
    )


def dispute_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum amount of each disputed payment that could have reached each account, across all routes."""
    return exposure.compute_dispute_exposure(
        load_graph(spark, folder), read_table(spark, folder, "disputes")
    )
