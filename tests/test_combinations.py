"""Tests comparing the in-row and join-based searches for split transfers against brute force."""

from __future__ import annotations

import random

import pytest

from ledgertrail import Limits
from ledgertrail.operators.combinations import MAX_SHORT_LIST_SIZE, CombinationSearch
from ledgertrail.operators.matching import find_forwarded_transfers
from tests.support import brute_force
from tests.support.ledgers import build_transfer_graph
from tests.support.results import sort_nulls_first, rows

LIMITS = Limits(min_scale=0.95, max_scale=1.05)


def generate_fan_out_transfers():
    """Generate inflows with up to 14 successors that share timestamps and amounts. The last three match exactly."""
    rng = random.Random(4)
    transfers = []
    for hub in range(100, 140):
        transfers.append((1, hub, 0, 10000.0))
        amounts = [
            rng.randrange(1050, rng.choice((4000, 7000, 14000))) + 0.25
            for _ in range(8)
        ]
        for _ in range(hub % 15):
            transfers.append(
                (hub, rng.randrange(9), rng.randrange(1, 6), rng.choice(amounts))
            )
    exact_match_amounts = [
        (2000, 3000, 3000, 4000, 5000),
        (2500, 2500, 5000, 4000, 6000),
        (5000, 5000, 2000, 10000),
    ]
    for hub, amounts in enumerate(exact_match_amounts, start=200):
        transfers.append((1, hub, 0, 10000.0))
        transfers += [
            (hub, 9, ts, float(amount)) for ts, amount in enumerate(amounts, start=1)
        ]
    return transfers


FAN_OUT_TRANSFERS = generate_fan_out_transfers()
SUCCESSORS = {
    root: successors
    for root, successors in brute_force.find_successors(
        FAN_OUT_TRANSFERS, LIMITS
    ).items()
    if successors
}


def packed(transfer):
    return transfer.time, transfer.src, transfer.dst, transfer.money


@pytest.fixture(scope="module")
def links(spark):
    return build_transfer_graph(spark, FAN_OUT_TRANSFERS, LIMITS).links


@pytest.fixture(scope="module")
def candidates(links):
    return links.selectExpr(
        "transfer AS arrival", "transfer.deal_money AS target", "next AS candidate"
    )


@pytest.fixture(params=[MAX_SHORT_LIST_SIZE, 3], ids=["in rows", "by joins"])
def search(request):
    return CombinationSearch(LIMITS, short_list=request.param)


def compute_expected_combinations(root, extend_matches=False):
    matching_sets = brute_force.find_matching_sets(
        SUCCESSORS[root], root.money, LIMITS, extend_matches
    )
    return tuple(tuple(map(packed, members)) for members in matching_sets)


def test_first_combinations(search, candidates):
    assert rows(search.first(candidates)) == sort_nulls_first(
        (packed(root), compute_expected_combinations(root)[:3]) for root in SUCCESSORS
    )


def test_all_combinations(search, candidates):
    expected = [
        (
            packed(root),
            combination_no,
            tuple(map(successors.index, members)),
            sum(member.money for member in members),
        )
        for root, successors in SUCCESSORS.items()
        for combination_no, members in enumerate(
            brute_force.find_matching_sets(successors, root.money, LIMITS)
        )
    ]
    assert rows(search.every(candidates)) == sort_nulls_first(expected)


def test_earliest_matches(search, candidates):
    matches = brute_force.find_earliest_matches(FAN_OUT_TRANSFERS, LIMITS)
    expected = [(packed(brute_force.Transfer(*row[:4])), *row[4:]) for row in matches]
    assert rows(search.earliest(candidates)) == sort_nulls_first(expected)


def test_closest_matches(search, candidates):
    def gap_cents(members):
        return abs(sum(round(member[-1] * 100) for member in members) - 1_000_000)

    matches = {
        root: compute_expected_combinations(root, extend_matches=True)
        for root in SUCCESSORS
    }
    best = {
        root: min(sets, key=lambda members: (gap_cents(members), len(members)))
        for root, sets in matches.items()
        if sets
    }
    assert rows(search.closest(candidates)) == sort_nulls_first(
        (packed(root), best[root], gap_cents(best[root])) for root in best
    )


def test_forwarded_transfers(links):
    assert rows(find_forwarded_transfers(links, LIMITS)) == sort_nulls_first(
        row[:4] for row in brute_force.find_earliest_matches(FAN_OUT_TRANSFERS, LIMITS)
    )


def test_infeasible_candidate_list_is_pruned(spark):
    """Six of the largest amount would reach the target range, but it occurs once. Exhaustive search is intractable."""
    limits = Limits(single_scale=0.01, combine_num=6)
    transfers = [
        (1, 2, 0, 100_000),
        (2, 3, 900, 60_000),
        *((2, 3, ts, 2000) for ts in range(1, 490)),
    ]
    assert (
        rows(
            find_forwarded_transfers(
                build_transfer_graph(spark, transfers, limits).links, limits
            )
        )
        == []
    )
