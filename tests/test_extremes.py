"""Stress tests for ledgers on which a naive plan would overflow or scale quadratically or worse."""

from __future__ import annotations

import pytest

from ledgertrail import (
    Limits,
    TooManyScenarios,
    TraceSettings,
    trace_account,
    trace_scenarios,
)
from ledgertrail.analytics.cases import compute_tainted_shares, trace_disputes
from ledgertrail.analytics.fifo import compute_fifo_attribution
from ledgertrail.analytics.networks import find_longest_chains
from ledgertrail.analytics.patterns import find_round_trips
from ledgertrail.analytics.recovery import compute_recoverable_funds
from ledgertrail.analytics.sketches import approx_account_reach
from ledgertrail.incremental.ledger import StoredLedger
from ledgertrail.incremental.links import StoredLinks
from ledgertrail.incremental.report import StoredReport
from ledgertrail.operators.amounts import select_invalid_amounts
from ledgertrail.operators.combinations import CombinationSearch
from ledgertrail.operators.matching import closest_combinations
from ledgertrail.operators.window_join import join_within_window
from ledgertrail.sources.tables import SCHEMAS
from tests.support.ledgers import to_naive_utc, frame, build_transfer_graph, ledger
from tests.support.results import rows

TWO_HOP_TRANSFERS = [(-1, -2, 0, 5000), (-2, -3, 5, 5000)]


def generate_hub_transfers(count, amount_in, amount_out):
    """Generate `count` transfers into account 1 and `count` transfers out of it within the time window."""
    inflows = [(10 + i, 1, i % 3600, amount_in) for i in range(count)]
    return inflows + [(1, 10**6 + i, 3600 + i % 3600, amount_out) for i in range(count)]


@pytest.fixture(scope="module")
def relays_among_small_payments(spark):
    """Return candidates for four inflows whose only match is one relay, first or last in a short or long list."""
    transfers = []
    for account, (payment_count, relay_ts) in enumerate(
        [(490, 1), (490, 99), (20_000, 1), (20_000, 99)]
    ):
        transfers += [(9, account, 0, 10_000), (account, 8, relay_ts, 11_500)]
        transfers += [
            (account, 10 + i, 50, 2000 + i % 500) for i in range(payment_count)
        ]
    links_df = build_transfer_graph(spark, transfers).links
    return links_df.selectExpr(
        "transfer AS arrival", "transfer.deal_money AS target", "next AS candidate"
    )


@pytest.mark.parametrize(
    ("search", "value", "expected"),
    [
        ("first", "flatten(combinations).deal_money", (11_500,)),
        ("every", "total", 11_500),
        ("earliest", "fewest_members", 1),
        ("closest", "gap_cents", 150_000),
    ],
)
def test_large_payment_does_not_prevent_pruning(
    relays_among_small_payments, stored_sizes, search, value, expected
):
    matches_df = getattr(CombinationSearch(Limits()), search)(
        relays_among_small_payments
    )
    assert rows(matches_df.selectExpr(value)) == [(expected,)] * 4
    assert max(stored_sizes()) < 50_000


def test_sweep_fan_out_is_not_materialized_per_inflow(spark, stored_sizes):
    """Every inflow must be traced because it matches the refund, and each reaches all 30,000 salary payments."""
    inflows = [(10 + payer, 1, payer % 3600, 2000) for payer in range(30_000)]
    salaries = [(2, -employee, 7200, 600_000) for employee in range(30_000)]
    other_transfers = [
        (1, 2, 3600, 5_000_000),
        (1, 5, 3700, 2000),
        (2, 77, 7300, 600_000),
    ]
    graph = build_transfer_graph(spark, inflows + salaries + other_transfers)
    assert rows(trace_scenarios(graph).groupBy("depth").count()) == [
        (0, 30_003),
        (1, 30_000),
    ]
    assert rows(find_round_trips(graph)) == [(77, 1, 67, 2000, 1, 3, 7300, 600_000)]
    assert max(stored_sizes()) < 100_000


def test_tracing_selected_roots_does_not_materialize_unrelated_hub_links(
    spark, stored_sizes
):
    graph = build_transfer_graph(
        spark, TWO_HOP_TRANSFERS + generate_hub_transfers(3000, 2000, 2000)
    )
    assert rows(
        trace_account(graph, frame(spark, "account_id BIGINT", [(-1,)])).select(
            "depth_num"
        )
    ) == [(1,)]
    legs_df, _ = trace_disputes(
        graph, frame(spark, SCHEMAS["disputes"], [(7, -1, -2, to_naive_utc(0), 5000.0)])
    )
    assert len(rows(legs_df)) == 2
    assert max(stored_sizes()) <= 2


def test_window_join_at_hub_only_pairs_amounts_in_relay_range(spark):
    graph = build_transfer_graph(
        spark, [*generate_hub_transfers(40_000, 2000, 2500), (2, 1, 0, 2400)]
    )
    pairs_df = join_within_window(
        graph.packed("transfer"), graph.packed("next"), 6 * 3600, shares=(0.8, 1.2)
    )
    assert pairs_df.count() == graph.find_relays().count() == 40_000


def test_longest_chain_search_converges_in_few_iterations(spark, stored_sizes):
    chain = [(i, i + 1, i, 5000) for i in range(1000)]
    expected = [(*leg, 1000 - i, i + 1, 999) for i, leg in enumerate(chain)]
    assert rows(find_longest_chains(build_transfer_graph(spark, chain))) == expected
    assert len(stored_sizes()) < 30


def test_taint_propagates_along_long_chain_in_few_iterations(spark, stored_sizes):
    """A clean inflow of three times the amount dilutes the tainted share halfway along the chain."""
    chain = [(i, i + 1, i, 5000) for i in range(1000)]
    shares_df = compute_tainted_shares(
        build_transfer_graph(spark, [*chain, (-1, 500, 0, 15_000)]),
        frame(spark, "account_id BIGINT", [(0,)]),
    )
    assert rows(shares_df) == [(*leg, 1, 5000) for leg in chain[:500]] + [
        (*leg, 0.25, 1250) for leg in chain[500:]
    ]
    sizes = stored_sizes()
    assert len(sizes) < 40 and max(sizes) <= 2000


def test_reach_propagates_along_long_chain_in_few_iterations(spark, stored_sizes):
    chain = [(i, i + 1, i, 5000) for i in range(1000)]
    assert rows(approx_account_reach(build_transfer_graph(spark, chain))) == [
        (i, 1, 1000 - i) for i in range(1000)
    ]
    sizes = stored_sizes()
    assert len(sizes) < 40 and max(sizes) <= 2000


def test_adding_unrelated_transfer_does_not_copy_stored_links(
    spark, tmp_path, stored_sizes
):
    stored_ledger = StoredLedger(spark, f"{tmp_path}/ledger")
    report = StoredReport(
        StoredLinks(stored_ledger, f"{tmp_path}/links"), f"{tmp_path}/report"
    )
    for transfers in (generate_hub_transfers(20, 2000, 9000), [(2, 3, 100, 5.0)]):
        stored_sizes()
        stored_ledger.add(ledger(spark, transfers))
        report.catch_up()
    assert max(stored_sizes()) == 1


def test_extreme_amounts_do_not_fail_job(spark):
    graph = build_transfer_graph(
        spark,
        [
            (1, 2, 0, 50),
            (2, 3, 5, 20),
            (7, 8, 0, 1e17),
            (8, 9, 5, 1e17),
            (4, 5, 0, 1e300),
        ],
    )
    assert rows(compute_fifo_attribution(graph.transfers)) == [
        (1, 2, 0, 50, 3, 5, 20, 2000),
        (7, 8, 0, 1e17, 9, 5, 1e17, None),
    ]
    assert rows(closest_combinations(graph)) == [(7, 8, 0, 1e17, 0, 9, 5, 1e17, 0)]


def test_extreme_amounts_are_exact_or_reported_as_invalid(spark, caplog):
    graph = build_transfer_graph(
        spark, [(1, 2, 0, 3e24), (2, 3, 5, 2e24), (4, 5, 0, 1e300)]
    )
    disputes_df = frame(
        spark,
        SCHEMAS["disputes"],
        [
            (7, 1, 2, to_naive_utc(0), 3e24, to_naive_utc(9)),
            (8, 4, 5, to_naive_utc(0), 1e300, to_naive_utc(9)),
        ],
    )
    remaining = pytest.approx(1e24)
    assert rows(compute_recoverable_funds(graph.transfers, disputes_df)) == [
        (7, 2, remaining, remaining, None)
    ]
    assert "1 transfers are too large" in caplog.text
    assert rows(select_invalid_amounts(graph.transfers)) == [(4, 5, 0, 1e300)]


def test_trace_disputes_enforces_custom_scenario_limit(spark):
    graph = build_transfer_graph(spark, [*TWO_HOP_TRANSFERS, (-2, -4, 6, 5000)])
    disputes_df = frame(
        spark, SCHEMAS["disputes"], [(7, -1, -2, to_naive_utc(0), 5000.0)]
    )
    with pytest.raises(TooManyScenarios):
        trace_disputes(graph, disputes_df, settings=TraceSettings(most_scenarios=1))
