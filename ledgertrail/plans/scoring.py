"""Queries that apply models to accounts, disputes and traced flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertrail.models import flows, segments, supervised
from ledgertrail.models.features import flow_features
from ledgertrail.plans.inputs import load_graph, load_scenarios
from ledgertrail.sources.tables import read_table


def mule_account_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each account is to be a money mule."""
    registry = read_table(spark, folder, "account_registry")
    reviews = read_table(spark, folder, "account_reviews")
    return supervised.mule_account_scores(load_graph(spark, folder), registry, reviews)


def dispute_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each dispute is to be upheld."""
    return supervised.dispute_scores(
        load_graph(spark, folder), read_table(spark, folder, "disputes")
    )


def account_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts by how funds flow through them."""
    return segments.account_behaviour_clusters(load_graph(spark, folder))


def unusual_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for every traced flow from its shape, speed and amounts."""
    return flows.unusual_flows(flow_features(load_scenarios(spark, folder)))


def similar_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five traced flows most similar to each confirmed fraud."""
    return flows.similar_flows(
        flow_features(load_scenarios(spark, folder)),
        read_table(spark, folder, "disputes"),
    )
