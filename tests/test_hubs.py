"""Tests for tracing without materialized links or reachability lists.

Small ledgers are compared with brute force; large ledgers are checked by materialized row count.
"""

from __future__ import annotations

import random

import pytest

from ledgertrail import Limits, TraceSettings, trace_scenarios
from ledgertrail.operators.link_plan import Budget, LinkPlan
from ledgertrail.operators.matching import first_hop_combinations
from ledgertrail.operators.outflow_index import OutflowIndex
from ledgertrail.operators.reach import EntrySearch
from ledgertrail.plans.inputs import NO_FLOOR_THRESHOLDS
from tests.support import brute_force
from tests.support.ledgers import (
    HOUR,
    to_naive_utc,
    frame,
    build_transfer_graph,
    ledger,
    generate_dense_transfers,
)
from tests.support.results import sort_nulls_first, rows
from tests.test_extremes import TWO_HOP_TRANSFERS, generate_hub_transfers
from tests.test_tracing import collect_scenario_legs

# Three inflows and three outflows make a hub, and reachability is not materialized if it branches after the first hop.
MINIMAL_BUDGET = Budget(block_size=2, rows_per_transfer=1, spare_rows=-(10**6))


def generate_small_hubs(size=36):
    """Generate one hub per amount distribution. Timestamps are whole hours, so many delays fall exactly on a boundary."""
    rng = random.Random(7)
    amount_samplers = [
        lambda: round(rng.lognormvariate(8.5, 1), 2),
        lambda: rng.uniform(1900, 2100),
        lambda: rng.choice([1100] * 12 + [3500, 9000, 50_000]),
        lambda: rng.choice([1000, 1300, 2000, 4000, 8000, 12_000]),
    ]
    transfers = {(3, 3, HOUR, 1000.0), (3, 3, HOUR, 4000.0)}
    for account, sample_amount in enumerate(amount_samplers):
        for i in range(size):
            inflow_amount = rng.choice(
                [900, 2000, 5000, 7600, 10_000, 3 * sample_amount()]
            )
            transfers.add(
                (100 + i, account, HOUR * rng.randrange(9), float(inflow_amount))
            )
            receiver = rng.choice([200 + i] * 8 + [account, (account + 1) % 4])
            transfers.add(
                (account, receiver, HOUR * rng.randrange(12), float(sample_amount()))
            )
    return sorted(transfers)


def compute_expected_first_members(transfers, limits):
    successors = brute_force.find_successors(transfers, limits)
    for root in successors:
        reachable = brute_force.compute_hop_distances(
            root, successors, limits.reach_hops
        )
        candidates = brute_force.find_candidates(
            root.dst, root.time, root.money, reachable, limits
        )
        for combination_no, members in enumerate(
            brute_force.find_matching_sets(candidates, root.money, limits)[
                : limits.combine_count
            ]
        ):
            yield from (
                (*root, combination_no, member_no, *member[1:])
                for member_no, member in enumerate(members)
            )


def test_aborted_searches_fall_back_to_exhaustive_search(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr("ledgertrail.operators.outflow_index._SPARE_PASSES", -1)
    transfers = generate_small_hubs()
    limits = Limits(max_depth=2)
    combinations_df = first_hop_combinations(
        build_transfer_graph(spark, transfers, limits), MINIMAL_BUDGET
    )
    assert rows(combinations_df) == sort_nulls_first(
        compute_expected_first_members(transfers, limits)
    )


@pytest.mark.parametrize("depth", [2, 5, 1000])
def test_entry_search_identifies_reachable_outflows(spark, depth):
    transfers = generate_dense_transfers(5, groups=4, per_group=70)
    limits = Limits(max_depth=depth)
    successors = brute_force.find_successors(transfers, limits)
    same_group_pairs = [
        (root, leg)
        for root in successors
        for leg in successors
        if leg.dst // 10 == root.dst // 10
    ]
    sampled_pairs = random.Random(0).sample(
        [(root, leg) for root, leg in same_group_pairs if leg.time >= root.time], 1500
    )
    schema = "question BIGINT, deal_time TIMESTAMP, src_id BIGINT, dst_id BIGINT, deal_money DOUBLE, account_id BIGINT"
    values = [
        (
            i,
            to_naive_utc(root.time),
            root.src,
            root.dst,
            root.money,
            leg.dst,
            to_naive_utc(leg.time),
            to_naive_utc(leg.time + 6 * HOUR),
        )
        for i, (root, leg) in enumerate(sampled_pairs)
    ]
    queries_df = frame(
        spark, f"{schema}, anchor_time TIMESTAMP, before TIMESTAMP", values
    ).selectExpr("*", "struct(deal_time, src_id, dst_id, deal_money) AS root")
    entries = dict(
        rows(
            EntrySearch(build_transfer_graph(spark, transfers, limits)).entries(
                queries_df
            )
        )
    )
    assert len(entries) > 100
    for i, (root, leg) in enumerate(sampled_pairs):
        entry_successors = {
            successor
            for time, src, dst, amount in entries.get(i, ())
            for successor in successors[src, dst, time, amount]
        }
        reachable = brute_force.compute_hop_distances(
            root, successors, limits.reach_hops
        ).keys() - {root}
        candidates = [
            brute_force.find_candidates(leg.dst, leg.time, 0, subset, limits)
            for subset in (entry_successors, reachable)
        ]
        assert candidates[0] == candidates[1]


def test_hub_links_are_skipped_only_when_pair_count_is_large(spark):
    small_plan, large_plan = (
        LinkPlan(
            build_transfer_graph(
                spark, TWO_HOP_TRANSFERS + generate_hub_transfers(size, 2000, 2000)
            )
        )
        for size in (100, 1000)
    )
    assert (small_plan.hubs, small_plan.near_links.rows) == (None, 10_001)
    assert (rows(large_plan.hubs.frame), large_plan.near_links.rows) == ([(1, 0)], 1)
    assert small_plan.graph.has_links and not large_plan.graph.has_links


def test_matching_last_hub_outflows_does_not_materialize_pairs(spark, stored_sizes):
    """Of 20,003 outflows only the last three can complete a combination."""
    last_outflows = [(1, -i, 8000 + i, 9000) for i in (1, 2, 3)]
    combinations_df = first_hop_combinations(
        build_transfer_graph(
            spark, generate_hub_transfers(20_000, 10_000, 2000) + last_outflows
        )
    )
    member_counts = rows(
        combinations_df.groupBy("combination_no", "member_no", "next_dst_id").count()
    )
    assert member_counts == [
        row for i in range(3) for row in ((i, 0, 10**6, 20_000), (i, 1, -i - 1, 20_000))
    ]
    assert max(stored_sizes()) < 200_000


def test_unmatched_hub_inflows_skip_trace_iterations(spark, stored_sizes):
    scenarios = trace_scenarios(
        build_transfer_graph(spark, generate_hub_transfers(20_000, 10_000, 2000))
    )
    assert rows(scenarios.groupBy("depth").count()) == [(0, 40_000)]
    assert sum(size > 10_000 for size in stored_sizes()) == 1


def test_reachability_through_small_fan_outs_is_not_materialized(spark, stored_sizes):
    """Each inflow matches the refund and reaches the 1,640 transfers that fan out from the sweep transfer."""
    inflows = [(10 + payer, 1, payer % 3600, 2000) for payer in range(30_000)]
    branches = [(2, -i, 7200, 600_000) for i in range(1, 41)]
    leaves = [
        (-i, -100 * i - leaf, 9000, 70_000) for i in range(1, 41) for leaf in range(40)
    ]
    graph = build_transfer_graph(
        spark,
        [*inflows, (1, 2, 3600, 5_000_000), (1, 5, 3700, 2000), *branches, *leaves],
    )
    assert rows(trace_scenarios(graph).groupBy("depth").count()) == [
        (0, 1642),
        (1, 30_000),
    ]
    assert max(stored_sizes()) < 70_000


def test_chains_into_hub_do_not_traverse_all_its_outflows(spark, stored_sizes):
    """There is one payout per second. It is unreachable from an inflow in the same second, so it is not a candidate."""
    two_hop_chains = [
        leg
        for i in range(3000)
        for leg in ((-i - 1, 10 + i, i, 2000), (10 + i, 1, i + 60, 2000))
    ]
    payouts = [(1, 10**6 + second, second, 2000) for second in range(3100)]
    scenarios = trace_scenarios(
        build_transfer_graph(spark, two_hop_chains + payouts)
    ).where("src_id < 0")
    delays_df = scenarios.selectExpr(
        "scenario_no", "bigint(get(legs, 2).deal_time - get(legs, 1).deal_time) AS wait"
    )
    assert rows(delays_df.groupBy("scenario_no", "wait").count()) == [
        (0, 1, 3000),
        (1, 2, 3000),
        (2, 3, 3000),
    ]
    assert max(stored_sizes()) < 30_000


def test_tracing_across_two_hubs_does_not_materialize_pairs(spark, stored_sizes):
    """A payout in the same second as an inflow is a candidate only if reachable via an earlier hub-to-hub transfer."""
    hub_inflows = [(10 + i, 1, i, 2000) for i in range(3000)] + [
        (1, 2, i, 2000) for i in range(3010)
    ]
    graph = build_transfer_graph(
        spark, hub_inflows + [(2, -i, i, 2000) for i in range(1, 3020)]
    )
    scenarios = trace_scenarios(graph, graph.transfers.where("dst_id = 1"))
    delays_df = scenarios.selectExpr(
        "scenario_no", "bigint(get(legs, 2).deal_time - deal_time) AS wait"
    )
    expected = [(i, delay, 3000) for i, delay in enumerate([2, 3, 4, 2, 3, 4, 3, 4, 5])]
    assert rows(delays_df.groupBy("scenario_no", "wait").count()) == expected
    assert max(stored_sizes()) < 50_000


def test_hub_with_early_matches_is_traced_using_only_outflow_pages(spark, monkeypatch):
    monkeypatch.delattr(OutflowIndex, "supplies")
    rng = random.Random(3)
    limits = Limits.from_arguments(NO_FLOOR_THRESHOLDS)
    inflows = [
        (10 + i, 1, rng.randrange(9 * HOUR), round(rng.lognormvariate(5, 1), 2))
        for i in range(60)
    ]
    refunds = [
        (1, 100 + i, rng.randrange(12 * HOUR), round(rng.lognormvariate(4, 1), 2))
        for i in range(40)
    ]
    graph = build_transfer_graph(spark, inflows + refunds, limits)
    settings = TraceSettings(budget=Budget(8, 1, -(10**6)))
    expected = brute_force.scenario_rows(inflows + refunds, limits)
    assert collect_scenario_legs(
        trace_scenarios(graph, settings=settings)
    ) == sort_nulls_first(expected)


@pytest.mark.parametrize(
    ("block_size", "steps"), [(64, 10_000), (3, 7)], ids=["pages alone", "handed over"]
)
def test_first_hop_combinations_from_shared_pages_match_brute_force(
    spark, monkeypatch, block_size, steps
):
    monkeypatch.setattr("ledgertrail.operators.outflow_pages._WINDOWS_PER_TASK", 10)
    monkeypatch.setattr("ledgertrail.operators.outflow_pages._MOST_STEPS", steps)
    if block_size == 64:
        monkeypatch.delattr(OutflowIndex, "supplies")
    # Offset the timestamps: whole-hour delays would fall on the window's upper bound and require an entry search.
    transfers = [
        (src, dst, time + i, amount)
        for i, (src, dst, time, amount) in enumerate(generate_small_hubs())
        if src != dst
    ]
    limits = Limits.from_arguments(NO_FLOOR_THRESHOLDS)
    combinations_df = first_hop_combinations(
        build_transfer_graph(spark, transfers, limits), Budget(block_size, 0, 0)
    )
    assert rows(combinations_df) == sort_nulls_first(
        compute_expected_first_members(transfers, limits)
    )


def test_trace_iterations_skip_transfers_unreachable_from_any_root(spark, monkeypatch):
    monkeypatch.delattr(EntrySearch, "entries")
    chain = [(i, i + 1, i, 50) for i in range(5)]
    limits = Limits.from_arguments(NO_FLOOR_THRESHOLDS)
    graph = build_transfer_graph(spark, chain, limits)
    scenarios = trace_scenarios(
        graph, graph.transfers.where("src_id = 0"), settings=TraceSettings(short_list=1)
    )
    assert (
        collect_scenario_legs(scenarios) == brute_force.scenario_rows(chain, limits)[:1]
    )
