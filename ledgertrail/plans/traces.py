"""Queries for the traced scenarios of every transfer and the views derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertrail.analytics import funding, health, monitoring, typologies
from ledgertrail.functions.transfer import TRANSFER_COLUMNS
from ledgertrail.jobs import sweep
from ledgertrail.operators import arrivals, scenarios
from ledgertrail.plans.inputs import load_graph, load_scenarios
from ledgertrail.sources.tables import read_table


def trace_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plausible scenarios for how each transfer's funds were forwarded."""
    return load_scenarios(spark, folder).select(
        *TRANSFER_COLUMNS, "scenario_no", "legs"
    )


def scenario_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Explode all scenarios into one row per leg."""
    return scenarios.scenario_legs(load_scenarios(spark, folder))


def scenario_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the scenarios of each transfer."""
    return scenarios.scenario_counts(load_scenarios(spark, folder))


def scenario_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize trace depth by day."""
    return scenarios.scenario_depths(load_scenarios(spark, folder))


def terminal_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the arrivals at which traced funds stop."""
    return arrivals.terminal_arrivals(load_scenarios(spark, folder, audit=True))


def unexplained_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the arrivals at which the trace ends although the funds may have been forwarded."""
    return arrivals.unexplained_arrivals(load_scenarios(spark, folder, audit=True))


def carry_terminal_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Report where funds from a terminal arrival were carried forward to a later arrival."""
    return arrivals.carry_terminal_funds(load_scenarios(spark, folder, audit=True))


def drop_replayed_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Report where a scenario dropped a transfer that it had already used."""
    return arrivals.drop_replayed_legs(load_scenarios(spark, folder, audit=True))


def merge_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Report where branches of a flow reconverge."""
    return arrivals.merge_arrivals(load_scenarios(spark, folder, audit=True))


def fund_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final destinations of each transfer's funds."""
    return scenarios.fund_destinations(load_scenarios(spark, folder))


def leg_support(spark: SparkSession, folder: str) -> DataFrame:
    """Return each root's legs, weighted by the share of its scenarios that use them."""
    return scenarios.leg_support(load_scenarios(spark, folder))


def origin_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the transfers that start a flow rather than continue one."""
    return scenarios.origin_transfers(load_scenarios(spark, folder))


def flow_typologies(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each flow typology with its frequency, its amount and an example."""
    return typologies.summarize_flow_typologies(load_scenarios(spark, folder))


def monitoring_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Select accounts to monitor in greedy order, each adding the most flows not yet covered."""
    return monitoring.build_monitoring_plan(load_scenarios(spark, folder))


def trace_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each payment backwards, hop by hop, and return the legs that could have funded it."""
    funding_scenarios = funding.trace_funding(load_graph(spark, folder)).where(
        "depth > 0"
    )
    return scenarios.scenario_legs(funding_scenarios).where("level > 0")


def sampled_depth_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the depth distribution of a full run from a 10% random sample of the roots."""
    return health.estimate_depth_distribution(load_graph(spark, folder))


def limit_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the size and yield of the report under each stored threshold profile."""
    return sweep.run_limit_sweep(
        load_graph(spark, folder).transfers, read_table(spark, folder, "limit_profiles")
    )
