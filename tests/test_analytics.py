"""Tests for analytics that have no reference SQL definition."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from ledgertrail.analytics import fifo, funding, health, networks, sketches
from ledgertrail.plans.definitions import build_definition
from ledgertrail.plans.inputs import load_graph
from ledgertrail.sources.tables import read_table
from tests.support import brute_force
from tests.support.ledgers import (
    frame,
    build_transfer_graph,
    ledger,
    generate_dense_transfers,
)
from tests.support.results import (
    assert_same_rows,
    run_reference_query,
    sort_nulls_first,
    rows,
    run_sql,
)


@pytest.fixture(scope="module")
def sample_graph(spark, sample_folder):
    return load_graph(spark, sample_folder)


def select(folder, columns, definition_name, clauses=""):
    return run_sql(
        folder, f"SELECT {columns} FROM ({build_definition(definition_name)}) {clauses}"
    )[1]


@pytest.mark.usefixtures("many_partitions")
def test_fifo_attribution_matches_per_account_queue(spark):
    hub_transfers = [
        (*((n, 999) if n % 3 else (999, n)), n // 4, 1 + n * 37 % 101 / 4)
        for n in range(1000, 1600)
    ]
    transfers = [
        *generate_dense_transfers(8),
        *hub_transfers,
        (1, 999, 0, 0.004),
        (1, 999, 0, 0.006),
        (999, 2, 9999, 1e9),
    ]
    attribution_df = fifo.compute_fifo_attribution(
        build_transfer_graph(spark, transfers).transfers
    )
    assert rows(attribution_df) == sort_nulls_first(brute_force.fifo_rows(transfers))


@pytest.mark.parametrize(
    "listed", [(0, 0, 13, 501, 777, None), (777,)], ids=["seeds", "no seeds"]
)
def test_risk_rank_matches_power_iteration(spark, listed):
    transfers = [
        *generate_dense_transfers(9),
        (0, 500, 0, 7000.0),
        (14, 501, 0, 7000.0),
        (777, 777, 0, 5.0),
    ]
    flows = [
        (src, dst, amount)
        for src, dst, _, amount in transfers
        if amount > 0 and src != dst
    ]
    accounts = {account for flow in flows for account in flow[:2]}
    total_sent = {
        account: sum(amount for src, _, amount in flows if src == account)
        for account in accounts
    }
    seeds = accounts & set(listed)
    restart_probs = {
        account: 1 / len(seeds) if account in seeds else 0.0 for account in accounts
    }
    scores = restart_probs
    for _ in range(20):
        contributions = Counter()
        for src, dst, amount in flows:
            contributions[dst] += 0.85 * scores[src] * amount / total_sent[src]
        restart_mass = sum(
            score * (0.15 if total_sent[account] else 1)
            for account, score in scores.items()
        )
        scores = {
            account: contributions[account] + restart_mass * restart_probs[account]
            for account in accounts
        }
    watchlist_df = frame(spark, "account_id BIGINT", [(account,) for account in listed])
    assert_same_rows(
        rows(
            networks.compute_account_risk_rank(ledger(spark, transfers), watchlist_df)
        ),
        scores.items(),
    )


def test_trace_funding_finds_inflows_that_sum_to_payment(spark):
    out_of_window = (9, 3, -30_000, 4000)
    payment = (3, 4, 100, 10_000)
    transfers = [
        (0, 1, 10, 6100),
        (1, 3, 20, 6000),
        (2, 3, 30, 4000),
        out_of_window,
        payment,
    ]
    funding_df = funding.trace_funding(build_transfer_graph(spark, transfers)).where(
        "src_id = 3"
    )
    expected_legs = (
        (0, *payment),
        (1, 2, 3, 30, 4000),
        (1, 1, 3, 20, 6000),
        (2, 0, 1, 10, 6100),
    )
    assert rows(funding_df) == [(*payment, 0, 1, 2, expected_legs)]


def test_communities_are_connected_modular_and_deterministic(
    sample_graph, sample_folder
):
    edges = select(sample_folder, "src_id, dst_id", "relay_edge")
    labels = dict(rows(networks.detect_account_communities(sample_graph)))
    internal_edges = [
        edge for a, b in edges if labels[a] == labels[b] for edge in ((a, b), (b, a))
    ]
    reachable = brute_force.compute_reachability(
        internal_edges + [(account, account) for edge in edges for account in edge]
    )
    assert labels == {account: min(members) for account, members in reachable.items()}
    assert brute_force.modularity(edges, labels) > 0.75
    assert dict(rows(networks.detect_account_communities(sample_graph))) == labels


def test_reach_estimates_are_exact_for_small_sets(sample_graph, sample_folder):
    columns = "root.src_id, count(DISTINCT root.id), count(DISTINCT tip.dst_id)"
    exact_counts = select(sample_folder, columns, "span", "GROUP BY ALL")
    assert rows(sketches.approx_account_reach(sample_graph)) == exact_counts


def test_reach_estimates_are_within_tolerance_for_large_sets(spark):
    transfers = [
        (1, 2, 0, 5000),
        (2, 3, 1, 5000),
        *((3, payee, 2, 2000) for payee in range(10, 50_010)),
    ]
    estimates = rows(
        sketches.approx_account_reach(build_transfer_graph(spark, transfers))
    )
    assert [row[:2] for row in estimates] == [(1, 1), (2, 1), (3, 50_000)]
    assert [row[2] for row in estimates] == pytest.approx([50_000] * 3, rel=0.04)


def test_counterparty_summaries_merge_across_date_partitions(
    spark, tangled_folder, tmp_path
):
    for _ in range(2):
        sketches.write_counterparty_summaries(
            read_table(spark, tangled_folder, "transfers"), str(tmp_path)
        )
    for date_filter in ("true", "partition_dt IN (20240310, 20240312)"):
        pairs = set(
            select(tangled_folder, "src_id, dst_id", "usable", f"WHERE {date_filter}")
        )
        payee_counts, payer_counts = Counter(src for src, _ in pairs), Counter(
            dst for _, dst in pairs
        )
        summaries_df = sketches.read_counterparty_summaries(spark, str(tmp_path)).where(
            date_filter
        )
        expected = [
            (account, payer_counts[account], payee_counts[account])
            for account in sorted(payer_counts | payee_counts)
        ]
        assert rows(sketches.approx_count_counterparties(summaries_df)) == expected


def test_hop_quantiles_are_within_rank_error_bound(sample_graph, sample_folder):
    columns = "a.deal_time::DATE, date_diff('second', a.deal_time, b.deal_time), b.deal_money / a.deal_money"
    hops = select(sample_folder, columns, "link", "WHERE a.deal_money > 1000")
    quantiles = rows(health.compute_hop_quantiles(sample_graph))
    assert len(quantiles) == 4 * len({hop[0] for hop in hops})
    for day, percentile, link_count, *values in quantiles:
        for column_index, value in enumerate(values, start=1):
            observed = sorted(hop[column_index] for hop in hops if hop[0] == day)
            rank = percentile / 100 * link_count
            tolerance = 1 + link_count / 1000
            assert link_count == len(observed) and value in observed
            assert (
                bisect_left(observed, value) + 1 - tolerance
                <= rank
                <= bisect_right(observed, value) + tolerance
            )


def test_sampled_depth_distribution_is_accurate_and_deterministic(
    sample_graph, sample_folder
):
    depths = [row[-1] for row in run_reference_query(sample_folder, "scenario_counts")]
    estimates = rows(health.estimate_depth_distribution(sample_graph))
    assert [row[0] for row in estimates] == [1, 2, 3, 4]
    for min_depth, sample_size, estimated_share in estimates:
        exact_share = sum(depth >= min_depth for depth in depths) / len(depths)
        assert abs(sample_size - len(depths) / 10) <= 1.5 * math.sqrt(len(depths))
        assert abs(estimated_share - exact_share) <= 4 * math.sqrt(
            exact_share * (1 - exact_share) / sample_size
        )
    assert rows(health.estimate_depth_distribution(sample_graph)) == estimates
