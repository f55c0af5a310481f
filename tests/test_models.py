"""Tests for model accuracy on holdout data, with brute-force checks of clustering and similarity search."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from ledgertrail import trace_scenarios
from ledgertrail.models import flows, segments, supervised
from ledgertrail.models.features import flow_features
from ledgertrail.operators.neighbours import nearest_neighbours
from ledgertrail.plans.inputs import load_graph
from ledgertrail.sources.tables import SCHEMAS, read_table
from tests.support.brute_force import roc_auc
from tests.support.ledgers import to_naive_utc, frame, build_transfer_graph
from tests.support.results import assert_same_rows, run_reference_query, rows


@pytest.fixture(scope="module")
def sample_graph(spark, sample_folder):
    return load_graph(spark, sample_folder)


def holdout_auc(predictions):
    return roc_auc(
        [
            (label, score)
            for _, label, is_holdout, score in predictions
            if is_holdout and label is not None
        ]
    )


def extract_scores(predictions):
    return [(key, score) for key, _, _, score in predictions]


def test_detects_mule_accounts_without_holdout_label_leakage(
    spark, sample_folder, sample_graph
):
    registry, reviews = (
        read_table(spark, sample_folder, name)
        for name in ("account_registry", "account_reviews")
    )
    predictions = rows(supervised.mule_account_scores(sample_graph, registry, reviews))
    assert [row[0] for row in predictions] == [
        row[0] for row in run_reference_query(sample_folder, "accounts")
    ]
    assert holdout_auc(predictions) >= 0.85
    flipped_labels_df = reviews.selectExpr(
        "account_id", "is_mule != (account_id % 5 = 0) AS is_mule"
    )
    assert extract_scores(
        rows(supervised.mule_account_scores(sample_graph, registry, flipped_labels_df))
    ) == extract_scores(predictions)


def test_detects_fraud_without_holdout_label_leakage(
    spark, sample_folder, sample_graph
):
    disputes = read_table(spark, sample_folder, "disputes")
    predictions = rows(supervised.dispute_scores(sample_graph, disputes))
    assert len(predictions) == disputes.count() and all(
        0 <= score <= 1 for _, score in extract_scores(predictions)
    )
    assert holdout_auc(predictions) >= 0.8
    flipped_labels_df = disputes.selectExpr(
        "* EXCEPT (upheld)", "upheld != (src_id % 5 <=> 0) AS upheld"
    )
    assert extract_scores(
        rows(supervised.dispute_scores(sample_graph, flipped_labels_df))
    ) == extract_scores(predictions)


def test_clusters_are_compact_and_report_distance_to_centroid(
    sample_folder, sample_graph
):
    features = defaultdict(lambda: np.zeros(5))
    for src, dst, _, amount in run_reference_query(sample_folder, "read_transfers_sql"):
        if amount > 0:
            features[dst] += (1, amount, 0, 0, 0)
            features[src] += (0, 0, 1, amount, 0)
    for _, _, _, dst, _, _ in {
        inflow for inflow, _ in run_reference_query(sample_folder, "relay")
    }:
        features[dst][4] += 1
    accounts, clusters, distances = map(
        np.array, zip(*rows(segments.account_behaviour_clusters(sample_graph)))
    )
    log_features = np.log1p([features[account] for account in sorted(features)])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(accounts) == sorted(features)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters], abs=1e-7
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.97
    assert (distances**2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("count", [2, 600])
def test_nearest_neighbours_are_exact(spark, count):
    rng = random.Random(10)
    outlier = (9.0, -9.0, 0.0)
    duplicates = [(0.5, 0.5, 0.5)] * 200
    vectors = [
        outlier,
        *duplicates,
        *(tuple(rng.gauss() for _ in range(3)) for _ in range(399)),
    ][:count]
    point_rows = [(item, *vector) for item, vector in enumerate(vectors)]
    points = frame(spark, "item INT, x DOUBLE, y DOUBLE, z DOUBLE", point_rows)
    expected = []
    for query_id in range(0, count, 7):
        neighbours = sorted(
            (math.dist(vectors[query_id], vector), item)
            for item, vector in enumerate(vectors)
            if item != query_id
        )
        expected += [
            (query_id, item, distance, rank)
            for rank, (distance, item) in enumerate(neighbours[:3], start=1)
        ]
    assert_same_rows(
        rows(nearest_neighbours(points, points.where("item % 7 = 0"), "xyz", 3)),
        expected,
    )


@pytest.fixture(scope="module")
def two_odd_flows(spark):
    """Return flow features for 60 slow two-hop chains and two large, deep, fast outliers from accounts 1000 and 2000."""
    delays = {origin: 7000 + 5 * (origin * 7 % 600) for origin in range(0, 600, 10)}
    normal_transfers = [
        (origin + hop, origin + hop + 1, hop * delays[origin], 2000 + 2 * origin)
        for origin in delays
        for hop in (0, 1)
    ]
    outlier_transfers = [
        (origin + hop, origin + hop + 1, 20 * hop, 900.0 * origin)
        for origin in (1000, 2000)
        for hop in range(5)
    ]
    return flow_features(
        trace_scenarios(
            build_transfer_graph(spark, normal_transfers + outlier_transfers)
        )
    )


def test_outlier_flows_have_highest_anomaly_scores(two_odd_flows):
    ranked = rows(flows.unusual_flows(two_odd_flows).select("score", "src_id"))
    assert len(ranked) == 68
    assert {src for _, src in ranked[-8:]} == {
        origin + hop for origin in (1000, 2000) for hop in range(4)
    }


def test_finds_flows_most_similar_to_confirmed_fraud(spark, two_odd_flows):
    disputes = [
        (1, 1000, 1001, to_naive_utc(0), 9e5, to_naive_utc(9), True),
        (2, 0, 1, to_naive_utc(0), 2e3, to_naive_utc(9), False),
        (3, 7, 7, to_naive_utc(0), 1.0, to_naive_utc(9), True),
    ]
    matches = rows(
        flows.similar_flows(
            two_odd_flows, frame(spark, SCHEMAS["disputes"], disputes), wanted=2
        )
    )
    assert [row[:3] for row in matches] == [(1, 1, 2000), (1, 2, 1001), (3, None, None)]
    assert [row[-1] for row in matches] == [None, None, "no flow"]
