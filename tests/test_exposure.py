"""Tests comparing the upper bound on dispute exposure against a brute-force minimum cut."""

from __future__ import annotations

import math

import pytest

from ledgertrail.analytics.exposure import compute_dispute_exposure
from ledgertrail.limits import DEFAULT_LIMITS
from ledgertrail.operators.cuts import LINKS_PER_TASK
from ledgertrail.sources.tables import SCHEMAS
from tests.support import brute_force
from tests.support.ledgers import (
    to_naive_utc,
    frame,
    build_transfer_graph,
    generate_dense_transfers,
)
from tests.support.results import assert_same_rows, rows


def collect_dispute_exposure(spark, transfers, disputed, links_per_task=LINKS_PER_TASK):
    dispute_rows = [
        (i, src, dst, to_naive_utc(ts + 0.25), amount)
        for i, (src, dst, ts, amount) in enumerate(disputed)
    ]
    return rows(
        compute_dispute_exposure(
            build_transfer_graph(spark, transfers),
            frame(spark, SCHEMAS["disputes"], dispute_rows),
            links_per_task,
        )
    )


def brute_force_min_cut(
    root, account, successors, removed=frozenset(), best_cost=math.inf
):
    """Return the minimum cut cost. A cut must break every remaining chain, so find one and try removing each leg."""
    queue, visited = [[root]], set(removed)
    for chain in queue:
        if (last_leg := chain[-1]) in visited:
            continue
        if last_leg.dst == account:
            for leg in chain:
                if leg.money < best_cost:
                    remaining_cost = brute_force_min_cut(
                        root,
                        account,
                        successors,
                        removed | {leg},
                        best_cost - leg.money,
                    )
                    best_cost = min(best_cost, leg.money + remaining_cost)
            return best_cost
        visited.add(last_leg)
        queue += [[*chain, successor] for successor in successors[last_leg]]
    return 0.0


def test_exposure_matches_brute_force_min_cut(spark):
    transfers = generate_dense_transfers(7)
    successors = brute_force.find_successors(transfers, DEFAULT_LIMITS)
    disputed = [*successors, *list(successors)[:40]]
    expected = [
        (dispute_id, account, brute_force_min_cut(root, account, successors))
        for dispute_id, root in enumerate(disputed)
        if root.money > 0
        for account in {
            leg.dst for leg in brute_force.compute_hop_distances(root, successors)
        }
    ]
    assert_same_rows(
        collect_dispute_exposure(
            spark, transfers, [*disputed, (7, 8, 0, 5.0), (7, None, 0, 5.0)]
        ),
        expected,
    )


@pytest.mark.parametrize(
    "links_per_task", [LINKS_PER_TASK, 0], ids=["whole", "by passes"]
)
def test_exposure_does_not_double_count_shared_transfers(spark, links_per_task):
    """Two chains to account 6 share a bottleneck of 4000; a third adds 1500 through the same final transfer."""
    root = (1, 2, 0, 10000.0)
    shared_branch = [(2, 3, 1, 4000.0), (3, 5, 2, 3000.0), (3, 5, 3, 3500.0)]
    low_capacity_branch = [(2, 4, 1, 1500.0), (4, 5, 2, 9000.0)]
    actual = collect_dispute_exposure(
        spark,
        [root, *shared_branch, *low_capacity_branch, (5, 6, 4, 20000.0)],
        [root],
        links_per_task,
    )
    assert actual == [
        (0, 2, 10000.0),
        (0, 3, 4000.0),
        (0, 4, 1500.0),
        (0, 5, 5500.0),
        (0, 6, 5500.0),
    ]
