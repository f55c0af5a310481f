"""Tests comparing trails, flow shapes and the monitoring plan against pure-Python reference implementations."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from itertools import pairwise, permutations

import pytest

from ledgertrail import trace_scenarios
from ledgertrail.analytics.monitoring import greedy_set_cover, build_monitoring_plan
from ledgertrail.analytics.trails import find_disjoint_trails
from ledgertrail.analytics.typologies import (
    canonicalize_shape,
    summarize_flow_typologies,
)
from ledgertrail.limits import DEFAULT_LIMITS as LIMITS
from tests.support import brute_force
from tests.support.ledgers import build_transfer_graph, generate_dense_transfers
from tests.support.results import assert_same_rows, rows

DENSE_TRANSFERS = generate_dense_transfers(6, per_group=55)


@pytest.fixture(scope="module")
def scenarios(spark):
    return trace_scenarios(build_transfer_graph(spark, DENSE_TRANSFERS)).checkpoint()


def max_bipartite_matching_size(adjacency):
    matching = {}

    def try_augment(left, visited):
        for right in adjacency[left]:
            if right not in visited:
                visited.add(right)
                if right not in matching or try_augment(matching[right], visited):
                    matching[right] = left
                    return True
        return False

    return sum(try_augment(left, set()) for left in adjacency)


@pytest.mark.parametrize("pairs_per_task", [10_000, 8], ids=["in tasks", "by joins"])
def test_disjoint_trails_form_minimum_path_cover(spark, pairs_per_task):
    rng = random.Random(1)
    geometric_transfers = [
        leg
        for step in range(4)
        for leg in ((-1, 500, 0, 2000 * 1.3**step), (500, -2, 9, 1700 * 1.3**step))
    ]
    random_transfers = [
        (*edge, rng.randrange(40_000), rng.uniform(2000, 4000))
        for edge in [(-3, 600), (600, -4)] * 25
    ]
    transfers = [
        *DENSE_TRANSFERS,
        *geometric_transfers,
        *random_transfers,
        *((700 + i, 701 + i, i, 5000) for i in range(40)),
    ]
    relays = {
        a: [
            b
            for b in successors
            if a.money * LIMITS.min_scale < b.money < a.money * LIMITS.max_scale
        ]
        for a, successors in brute_force.find_successors(transfers, LIMITS).items()
    }
    actual = rows(
        find_disjoint_trails(build_transfer_graph(spark, transfers), pairs_per_task)
    )
    trails = defaultdict(list)
    assert [row[:4] for row in actual] == sorted(
        {leg for a in relays for b in relays[a] for leg in (a, b)}
    )
    for *leg, step_no in sorted(actual, key=lambda row: row[-1]):
        trail = trails[tuple(leg[4:])]
        assert step_no == len(trail)
        trail.append(tuple(leg[:4]))
    assert all(
        trail[0] == head and all(b in relays[a] for a, b in pairwise(trail))
        for head, trail in trails.items()
    )
    assert len(actual) - len(trails) == max_bipartite_matching_size(relays)


def canonicalize_legs(legs):
    accounts = list({account for leg in legs for account in leg[1:3]})
    relabelings = (
        dict(zip(accounts, permutation))
        for permutation in permutations(range(len(accounts)))
    )
    return min(
        tuple(sorted((leg[0], labels[leg[1]], labels[leg[2]]) for leg in legs))
        for labels in relabelings
    )


def test_flow_typologies_match_brute_force_canonicalization(scenarios):
    by_shape = defaultdict(list)
    for src, dst, ts, amount, scenario_no, legs in brute_force.scenario_rows(
        DENSE_TRANSFERS, LIMITS
    ):
        if len(legs) > 1:
            by_shape[canonicalize_legs(legs)].append(
                (ts, src, dst, amount, scenario_no)
            )
    expected = []
    for shape, members in by_shape.items():
        (ts, src, dst, amount, scenario_no), roots = min(members), {
            member[:4] for member in members
        }
        shape_stats = (
            len(shape),
            len({account for leg in shape for account in leg[1:]}),
            shape[-1][0],
        )
        expected.append(
            (
                src,
                dst,
                ts,
                amount,
                scenario_no,
                *shape_stats,
                len(members),
                len(roots),
                sum(root[3] for root in roots),
            )
        )
    assert len(expected) > 30
    assert_same_rows(rows(summarize_flow_typologies(scenarios)), expected)


def test_canonical_shapes_match_brute_force_on_regular_graphs():
    """All accounts have the same in-degree and out-degree, so color refinement cannot initially distinguish them."""
    rng = random.Random(0)
    graphs = [
        [
            (1, *edge)
            for _ in range(rng.randint(1, 2))
            for edge in enumerate(rng.sample(range(5), 5))
        ]
        for _ in range(300)
    ]
    forms = {
        (canonicalize_shape(json.dumps(legs)), canonicalize_legs(legs))
        for legs in graphs
    }
    assert (
        len(forms)
        == len({actual for actual, _ in forms})
        == len({reference for _, reference in forms})
    )


def test_canonical_shape_of_large_symmetric_tree_is_invariant_to_relabeling():
    tree = [(1, (account - 1) // 3, account) for account in range(1, 364)]
    labels = random.Random(0).sample(range(364), 364)
    relabeled_tree = [
        (level, labels[sender], labels[receiver])
        for level, sender, receiver in reversed(tree)
    ]
    assert canonicalize_shape(json.dumps(tree)) == canonicalize_shape(
        json.dumps(relabeled_tree)
    )


def compute_expected_selection(coverage):
    uncovered, selected = set().union(*coverage.values()), []
    while uncovered:
        account = min(
            coverage, key=lambda account: (-len(coverage[account] & uncovered), account)
        )
        new_roots = coverage[account] & uncovered
        selected.append(
            (
                account,
                len(selected),
                len(coverage[account]),
                len(new_roots),
                sum(root[-1] for root in new_roots),
            )
        )
        uncovered -= new_roots
    return selected


def test_monitoring_plan_matches_sequential_greedy_selection(scenarios):
    scenario_rows = brute_force.scenario_rows(DENSE_TRANSFERS, LIMITS)
    root_leg_pairs = {
        (row[:4], leg[1:]) for row in scenario_rows for leg in row[-1] if leg[0] > 0
    }
    coverage = defaultdict(set)
    downstream_legs = {leg for _, leg in root_leg_pairs}
    for root, leg in root_leg_pairs:
        if root not in downstream_legs:
            coverage[leg[0]].add(root)
    assert_same_rows(
        rows(build_monitoring_plan(scenarios)), compute_expected_selection(coverage)
    )


def test_greedy_set_cover_selects_overlapping_accounts_in_few_iterations(
    spark, stored_sizes
):
    rng, coverage = random.Random(3), defaultdict(set)
    for root_id in range(900):
        for account in rng.sample(range(-200, 200), rng.randint(1, 3)):
            coverage[account].add((root_id, root_id + 0.5))
    coverage_rows = [
        (account, root) for account in coverage for root in coverage[account]
    ]
    plan_df = greedy_set_cover(
        spark.createDataFrame(
            coverage_rows, "account_id BIGINT, root STRUCT<no INT, deal_money DOUBLE>"
        )
    )
    assert_same_rows(rows(plan_df), expected := compute_expected_selection(coverage))
    assert len(stored_sizes()) < 70 < 250 < len(expected)
