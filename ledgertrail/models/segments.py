"""Segment accounts by transfer behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrail.frames import aggregate
from ledgertrail.models.preparation import order_for_training, standardize_features
from ledgertrail.operators.graph import TransferGraph, explode_account_sides
from ledgertrail.scratch import checkpoint, save

_FEATURE_COLUMNS = (
    "received_count",
    "received_money",
    "sent_count",
    "sent_money",
    "relayed_count",
)


def account_behaviour_clusters(
    graph: TransferGraph, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster accounts with k-means and return each account's `cluster_no` and `distance` to its centroid.

    The features are the count and sum of positive transfers received and sent, and the number of
    received transfers that were relayed, all log-transformed and standardized. These separate
    pass-through accounts from collection accounts and ordinary users.
    """
    log_exprs = {name: f"log1p(coalesce({name}, 0))" for name in _FEATURE_COLUMNS}
    standardized = standardize_features(
        _build_features(graph), ["account_id"], log_exprs
    )
    if standardized.rows == 0:
        return standardized.frame.selectExpr(
            "account_id", "0 AS cluster_no", "0D AS distance"
        )
    points = standardized.frame.withColumn(
        "features", array_to_vector(F.array(*_FEATURE_COLUMNS))
    )
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=40, tol=0.005, predictionCol="cluster_no"
    )
    model = kmeans.fit(order_for_training(points, "account_id", standardized.rows))
    assignments = checkpoint(model.transform(points).drop("features"))
    centroids = save(
        aggregate(
            assignments,
            ["cluster_no"],
            **{f"mean_{name}": f"avg({name})" for name in _FEATURE_COLUMNS},
        )
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in _FEATURE_COLUMNS
    )
    with_centroids = assignments.join(centroids.for_join(), "cluster_no")
    return with_centroids.selectExpr(
        "account_id", "cluster_no", f"sqrt({squared_distance}) AS distance"
    )


def _build_features(graph: TransferGraph) -> DataFrame:
    volumes = aggregate(
        explode_account_sides(graph.transfers.where("deal_money > 0")),
        ["account_id"],
        received_count="count_if(NOT sent)",
        received_money="sum(if(sent, 0D, deal_money))",
        sent_count="count_if(sent)",
        sent_money="sum(if(sent, deal_money, 0D))",
    )
    relayed = graph.find_relays().select("transfer.*").distinct()
    return volumes.join(
        aggregate(relayed, ["dst_id AS account_id"], relayed_count="count(*)"),
        "account_id",
        "left",
    )
