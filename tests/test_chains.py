"""Tests for chains and the analytics that count them without enumeration, at non-default depths."""

from __future__ import annotations

import pytest

from ledgertrail import Limits
from ledgertrail.analytics.patterns import find_chokepoint_accounts, find_round_trips
from ledgertrail.operators import chains
from tests.support import brute_force
from tests.support.answers import group_by_key
from tests.support.ledgers import build_transfer_graph, generate_dense_transfers
from tests.support.results import sort_nulls_first, rows

CYCLIC_TRANSFERS = [
    (2, 3, 1, 100),
    (3, 5, 2, 200),
    (5, 7, 3, 130),
    (2, 8, 4, 100),
    (7, 2, 5, 200),
    (8, 9, 5, 200),
]


def brute_force_chains(transfers, limits):
    successors = brute_force.find_successors(transfers, limits)
    all_chains = frontier = [(transfer,) for transfer in successors]
    for _ in range(limits.reach_hops):
        frontier = [
            (*chain, successor)
            for chain in frontier
            for successor in successors[chain[-1]]
        ]
        all_chains = all_chains + frontier
    return all_chains


def test_chains_are_grouped_by_root_transfer(spark):
    chains_df = chains.transfer_chains(
        build_transfer_graph(spark, CYCLIC_TRANSFERS, Limits(min_money=0))
    )
    paths_df = (
        chains.chains_by_root(chains_df)
        .where("src_id = 2")
        .selectExpr("transform(chains, chain -> chain.dst_id)")
    )
    assert rows(paths_df) == [
        (((3,), (3, 5), (3, 5, 7), (3, 5, 7, 2)),),
        (((8,), (8, 9)),),
    ]


def test_high_fan_out_root_is_not_truncated(spark, nothing_is_small):
    salaries = [(3, -employee, 20, 5000) for employee in range(20_000)]
    graph = build_transfer_graph(spark, [(1, 2, 0, 5000), (2, 3, 10, 5000), *salaries])
    assert rows(
        chains.chains_by_root(chains.transfer_chains(graph)).selectExpr(
            "max(size(chains))"
        )
    ) == [(20_002,)]
    assert rows(
        chains.root_adjacency(chains.root_subgraphs(graph)).selectExpr(
            "max(size(outgoing))"
        )
    ) == [(20_000,)]


@pytest.mark.parametrize("max_depth", [1, 2, 7])
def test_chain_counts_match_brute_force(spark, max_depth):
    transfers = generate_dense_transfers(13, groups=4)
    limits = Limits(max_depth=max_depth, hours=9)
    graph = build_transfer_graph(spark, transfers, limits)
    expected = brute_force_chains(transfers, limits)
    assert rows(chains.transfer_chains(graph).select("chain")) == sort_nulls_first(
        zip(expected)
    )

    by_source = group_by_key((chain[0].src, chain) for chain in expected)
    assert rows(
        chains.chains_by_account(graph).select(
            "account_id", "chain_count", "longest_chain"
        )
    ) == sort_nulls_first(
        (account, len(group), max(map(len, group))) for account, group in by_source
    )

    by_intermediary = group_by_key(
        (account, chain)
        for chain in expected
        for account in {leg.dst for leg in chain[:-1]}
    )
    assert rows(find_chokepoint_accounts(graph)) == sort_nulls_first(
        (
            account,
            len(group),
            len({chain[0].src for chain in group}),
            len({chain[-1].dst for chain in group}),
        )
        for account, group in by_intermediary
    )

    round_trips = group_by_key(
        (chain[0], chain)
        for chain in expected
        if len(chain) > 1
        and chain[-1].dst == chain[0].src
        and all(leg.dst != chain[0].src for leg in chain[:-1])
    )
    assert [row[:5] for row in rows(find_round_trips(graph))] == sort_nulls_first(
        (*root, len(group)) for root, group in round_trips
    )
    assert rows(find_round_trips(graph, fan_size=1)) == rows(find_round_trips(graph))
