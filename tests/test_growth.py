"""Tests that work scales with new or pending records rather than with total ledger size."""

from __future__ import annotations

import pytest

from ledgertrail import Limits, trace_report
from ledgertrail.analytics.exposure import compute_dispute_exposure
from ledgertrail.analytics.networks import find_longest_chains
from ledgertrail.analytics.sketches import approx_account_reach
from ledgertrail.incremental.freezes import FreezeRequests
from ledgertrail.incremental.monitors import PassThroughAlerts, WatchlistFlags
from ledgertrail.incremental.report import StoredReport
from ledgertrail.jobs.sweep import run_limit_sweep
from ledgertrail.operators.skew import look_up, prefilter_by_keys
from ledgertrail.operators.tracing import TraceSettings, store_reach, trace_scenarios
from ledgertrail.scratch import save
from ledgertrail.sources.batch_table import BatchTable, DayRanges
from ledgertrail.sources.tables import SCHEMAS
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
from tests.test_incremental import create_corrections_df, open_links_table

# The second batch has a late-arriving row, a duplicate, a successor of a stored row, and 200 new two-hop chains.
BATCHES = [
    [(-1, -2, 0, 5000), (-3, -4, 20, 5000)],
    [(-2, -3, 10, 5000), (-3, -4, 20, 5000), (-4, -5, 6 * HOUR + 19, 5000)]
    + [
        (3 * i + hop, 3 * i + hop + 1, 12 * HOUR + hop, 5000)
        for i in range(200)
        for hop in (0, 1)
    ],
]
DAY = 24 * HOUR
CHAIN_TRANSFERS = [(i, i + 1, i, 5000) for i in range(21)]
TWO_HOP_CHAINS = [
    (3 * i + hop, 3 * i + hop + 1, hop, 5000) for i in range(100, 600) for hop in (0, 1)
]


@pytest.fixture
def little_is_small(monkeypatch):
    """Lower the broadcast threshold so that a few dozen rows exceed it but still fit in a key prefilter."""
    monkeypatch.setattr("ledgertrail.scratch.BROADCAST_BYTES", 1024)


def measure_last_batch_sizes(spark, view, stored_sizes):
    for batch in BATCHES:
        view.ledger.add(ledger(spark, batch))
        stored_sizes()
        view.catch_up()
    return stored_sizes()


def test_keys_above_broadcast_threshold_still_prefilter_table(spark, little_is_small):
    df = spark.range(5000).selectExpr("struct(id AS no, -0D AS amount) AS key")
    lookup_keys = save(
        spark.range(0, 5000, 50).selectExpr("struct(id AS no, 0D AS amount) AS key")
    )
    assert (
        not lookup_keys.is_small
        and prefilter_by_keys(df, lookup_keys, "key").count() < 200
    )
    assert rows(look_up(df, lookup_keys, "key").select("key.no")) == [
        (i,) for i in range(0, 5000, 50)
    ]
    int_keys = save(frame(spark, "id INT", zip(range(100))))
    assert look_up(spark.range(5000), int_keys, "id").count() == 100


def test_transfers_newer_than_stored_data_skip_affected_root_search(
    spark, tmp_path, stored_sizes
):
    report = StoredReport(open_links_table(spark, tmp_path), f"{tmp_path}/report")
    assert max(measure_last_batch_sizes(spark, report, stored_sizes)) < 210
    assert rows(report.read()) == rows(
        trace_report(build_transfer_graph(spark, sum(BATCHES, [])))
    )


def test_sweep_does_not_link_payments_too_small_for_every_profile(spark, stored_sizes):
    transfers = [(10 + i, 1, i, 20) for i in range(300)] + [
        (2, 1, 0, 5000),
        (3, 1, 0, 600),
        (1, 4, 400, 5000),
    ]
    profiles = [
        ("usual", 0.8, 1.2, 1000, 0.1, 3, 3, 2, 6),
        ("topped up", 0.8, 10, 2000, 0.1, 3, 3, 2, 6),
    ]
    sweep_df = run_limit_sweep(
        build_transfer_graph(spark, transfers).transfers,
        frame(spark, SCHEMAS["limit_profiles"], profiles),
    )
    assert rows(sweep_df) == [
        ("topped up", True, 303, 2, 0, 1, 1),
        ("usual", True, 303, 1, 0, 1, 1),
    ]
    assert max(stored_sizes()) <= 2


def test_small_delete_does_not_shuffle_stored_table(
    spark, tmp_path, little_is_small, shuffled_rows
):
    table = BatchTable(
        spark, str(tmp_path), "id BIGINT", "date_from_unix_date(int(id % 2))", ["id"]
    )
    table.commit(0, spark.range(5000))
    table.commit(1, spark.range(10), retire=spark.range(100))
    shuffled_rows()
    expected = [(i, 1) for i in range(10)] + [(i, 0) for i in range(100, 5000)]
    assert rows(table.read().select("id", "batch_no")) == expected
    assert 0 < shuffled_rows() < 500


def test_listing_changes_does_not_shuffle_stored_report(spark, tmp_path, shuffled_rows):
    report = StoredReport(open_links_table(spark, tmp_path), f"{tmp_path}/report")
    report.ledger.add(ledger(spark, [(-i, i, i, 5000) for i in range(1, 2000)]))
    late_batch_no = report.ledger.add(ledger(spark, [(7, 0, 9, 5000)]))
    report.catch_up()
    shuffled_rows()
    expected = [
        (-7, 7, 7, 5000, "changed", 1, 1, 0, 1),
        (7, 0, 9, 5000, "new", None, 1, None, 0),
    ]
    assert rows(report.changes_in(late_batch_no)) == expected
    assert 0 < shuffled_rows() < 100


def test_links_among_new_transfers_are_not_compared_with_stored_flags(
    spark, tmp_path, stored_sizes
):
    watchlist = spark.sql("SELECT -1L AS account_id, timestamp_seconds(0) AS listed_at")
    flags = WatchlistFlags(
        open_links_table(spark, tmp_path), f"{tmp_path}/flags", watchlist
    )
    assert max(measure_last_batch_sizes(spark, flags, stored_sizes)) < 10
    assert rows(flags.read().select("src_id", "hops")) == [
        (-4, 3),
        (-3, 2),
        (-2, 1),
        (-1, 0),
    ]


def test_short_chains_are_not_rewritten_on_each_iteration_over_long_chain(
    spark, stored_sizes
):
    expected = [
        (*transfer, 21 - i, i + 1, 20) for i, transfer in enumerate(CHAIN_TRANSFERS)
    ]
    expected += [
        (*transfer, 2 - transfer[2], 1 + transfer[2], 1) for transfer in TWO_HOP_CHAINS
    ]
    assert (
        rows(
            find_longest_chains(
                build_transfer_graph(spark, CHAIN_TRANSFERS + TWO_HOP_CHAINS)
            )
        )
        == expected
    )
    assert sum(size >= 500 for size in stored_sizes()) <= 5


def create_disputes_df(spark, transfers):
    disputes = [
        (i, src, dst, to_naive_utc(time), amount, to_naive_utc(HOUR))
        for i, (src, dst, time, amount) in enumerate(transfers)
    ]
    return frame(spark, SCHEMAS["disputes"], disputes)


def test_many_disputes_do_not_shuffle_ledger_per_hop(
    spark, little_is_small, shuffled_rows
):
    graph = build_transfer_graph(
        spark, TWO_HOP_CHAINS[:80] + [(-i, -i - 1, 0, 5000) for i in range(1, 20_000)]
    )
    shuffled_rows()
    exposure = compute_dispute_exposure(
        graph, create_disputes_df(spark, TWO_HOP_CHAINS[:80:2])
    )
    assert rows(exposure) == [
        (i, 3 * (100 + i) + hop, 5000) for i in range(40) for hop in (1, 2)
    ]
    assert shuffled_rows() < 10_000


def test_converged_sketches_are_not_remerged_on_each_iteration_over_long_chain(
    spark, stored_sizes
):
    expected = [(i, 1, 21 - i) for i in range(21)] + [
        (src, 1, 2 - time) for src, _, time, _ in TWO_HOP_CHAINS
    ]
    assert (
        rows(
            approx_account_reach(
                build_transfer_graph(spark, CHAIN_TRANSFERS + TWO_HOP_CHAINS)
            )
        )
        == expected
    )
    assert sum(size >= 500 for size in stored_sizes()) <= 4


def test_new_transfers_are_not_looked_up_in_stored_alerts(
    spark, tmp_path, stored_sizes
):
    alerts = PassThroughAlerts(open_links_table(spark, tmp_path), f"{tmp_path}/alerts")
    assert (
        sum(size > 10 for size in measure_last_batch_sizes(spark, alerts, stored_sizes))
        == 1
    )
    assert rows(alerts.read()) == sort_nulls_first(
        brute_force.find_earliest_matches(sum(BATCHES, []), Limits())
    )


def test_dispute_batch_does_not_shuffle_ledger(
    spark, tmp_path, little_is_small, shuffled_rows
):
    ledger_df = ledger(spark, [(-i, i, 0, 5000) for i in range(5000)]).selectExpr(
        "*", "deal_time AS booked_at"
    )
    requests = FreezeRequests(ledger_df, str(tmp_path))
    shuffled_rows()
    requests.add(create_disputes_df(spark, TWO_HOP_CHAINS[:40]), 0)
    assert 0 < shuffled_rows() < 1000
    assert rows(requests.unanswered.read().select("dispute_id", "reason")) == [
        (i, "unknown") for i in range(40)
    ]


def test_voiding_latest_stored_transfer_updates_its_roots(spark, tmp_path, monkeypatch):
    """Force the read and write code paths used for large tables."""
    monkeypatch.setattr("ledgertrail.sources.batch_table.sieve_words", lambda: 0)
    monkeypatch.setattr(
        "ledgertrail.sources.batch_table.row_bytes", lambda keys: "1e9D"
    )
    monkeypatch.setattr("ledgertrail.incremental.report._BULK_ROOTS_PER_DAY", 0)
    report = StoredReport(open_links_table(spark, tmp_path), f"{tmp_path}/report")
    report.ledger.add(ledger(spark, CHAIN_TRANSFERS[:3]))
    report.ledger.correct(
        create_corrections_df(
            spark, (1, 0, "void", CHAIN_TRANSFERS[2]), (2, 0, "add", (1, 9, 5, 5000))
        )
    )
    report.catch_up()
    expected = [(0, 1, 2, 1), (0, 1, 2, 1), (1, 2, 1, 0), (1, 9, 1, 0)]
    assert (
        rows(report.read().select("src_id", "dst_id", "combine_num", "depth_num"))
        == expected
    )


@pytest.mark.parametrize(("broadcast_bytes", "scans"), [(1024, 1), (64, 2)])
def test_deleted_keys_require_second_scan_only_above_broadcast_threshold(
    spark, tmp_path, monkeypatch, scanned_rows, broadcast_bytes, scans
):
    """In both cases, a null key deletes nothing and a duplicate key deletes all matching rows."""
    monkeypatch.setattr("ledgertrail.scratch.BROADCAST_BYTES", broadcast_bytes)
    table = BatchTable(
        spark, str(tmp_path), "id BIGINT", "date_from_unix_date(0)", ["id"]
    )
    edge_case_keys = frame(spark, "id BIGINT", [(None,), (0,), (0,), (1,)])
    table.commit(0, spark.range(1000).union(edge_case_keys))
    table.commit(1, spark.range(1), retire=edge_case_keys)
    scanned_rows()
    assert rows(table.read().select("id", "batch_no")) == [(None, 0), (0, 1)] + [
        (i, 0) for i in range(2, 1000)
    ]
    assert scanned_rows() // 1000 == scans


def test_corrections_do_not_rescan_stored_tables_per_join_and_hop(
    spark, tmp_path, scanned_rows
):
    report = StoredReport(open_links_table(spark, tmp_path), f"{tmp_path}/report")
    report.ledger.add(
        ledger(spark, CHAIN_TRANSFERS[:5] + CHAIN_TRANSFERS[6:] + TWO_HOP_CHAINS)
    )
    report.catch_up()
    corrections = [
        (1, 0, "add", CHAIN_TRANSFERS[5]),
        (2, 0, "void", CHAIN_TRANSFERS[15]),
        (3, 0, "void", (None, 1, 0, 5000)),
    ]
    report.ledger.correct(create_corrections_df(spark, *corrections, *corrections))
    scanned_rows()
    report.catch_up()
    assert scanned_rows() < 8 * len(TWO_HOP_CHAINS)
    assert rows(report.read()) == rows(
        trace_report(
            build_transfer_graph(
                spark, CHAIN_TRANSFERS[:15] + CHAIN_TRANSFERS[16:] + TWO_HOP_CHAINS
            )
        )
    )


def test_latest_stored_timestamp_is_read_once_from_one_partition(
    spark, tmp_path, monkeypatch, scanned_rows
):
    monkeypatch.setattr("ledgertrail.sources.batch_table.BATCHES_PER_FOLD", 1)
    stored_ledger = open_links_table(spark, tmp_path).ledger
    voided = (1, 2, DAY + 5, 5000)
    stored_ledger.add(
        ledger(spark, [*TWO_HOP_CHAINS, (1, 2, -1, 5000), (1, 2, 900 * DAY, 5000)])
    )
    stored_ledger.correct(create_corrections_df(spark, (1, 0, "void", voided)))
    scanned_rows()
    assert [
        stored_ledger.last_second_before(2, DayRanges.between(start, 3 * DAY))
        for start in (0, -DAY)
    ] == [DAY + 5] * 2
    assert scanned_rows() == 1
    assert stored_ledger.last_second_before(1, DayRanges.between(0, 3 * DAY)) == 1
    assert stored_ledger.last_second_before(2, DayRanges.around([-1, 5])) == -1
    assert stored_ledger.last_second_before(2, DayRanges.around([5])) < -(10**12)


def test_lookups_of_existing_data_skip_new_partitions(spark, tmp_path, scanned_rows):
    """The stored rows end just before midnight. The batch has a late-arriving row, duplicates and invalid rows."""
    stored_transfers = [(-1, -2, -DAY - 30, 5000), (-3, -4, -DAY - 1, 5000)]
    new_transfers = [(-2, -3, -DAY - 20, 5000), (-4, -5, -DAY, 5000), *TWO_HOP_CHAINS]
    report = StoredReport(open_links_table(spark, tmp_path), f"{tmp_path}/report")
    report.ledger.add(ledger(spark, stored_transfers))
    report.catch_up()
    report.ledger.add(
        ledger(
            spark,
            [
                *new_transfers,
                *new_transfers[:2],
                stored_transfers[1],
                (None, -1, 0, 5000),
                (-5, -6, 0, None),
            ],
        )
    )
    scanned_rows()
    report.catch_up()
    assert scanned_rows() < 9 * len(new_transfers)
    assert rows(report.read()) == rows(
        trace_report(build_transfer_graph(spark, stored_transfers + new_transfers))
    )


def test_stricter_profiles_do_not_reshuffle_links(spark, shuffled_rows):
    """The ledger contains duplicate and invalid rows."""
    chains = [
        (10 * i + hop, 10 * i + hop + 1, hop, 5000)
        for i in range(100)
        for hop in range(5)
    ]
    transfers = build_transfer_graph(
        spark, [*chains, *chains[:7], (None, 1, 0, 5000), (1, 2, None, 5000)]
    ).transfers
    base_profile = ("usual", 0.8, 1.2, 1000, 0.1, 3, 3, 4, 6)
    strict_profile = ("tight", 0.9, 1.1, 1000, 0.1, 3, 3, 3, 6)
    shuffled_rows()
    run_limit_sweep(transfers, frame(spark, SCHEMAS["limit_profiles"], [base_profile]))
    baseline_shuffled_rows = shuffled_rows()
    sweep_df = run_limit_sweep(
        transfers,
        frame(spark, SCHEMAS["limit_profiles"], [strict_profile, base_profile]),
    )
    assert shuffled_rows() - baseline_shuffled_rows < len(chains)
    assert rows(sweep_df) == [
        ("tight", True, 500, 400, 0, 1, 2),
        ("usual", True, 500, 400, 0, 1, 3),
    ]


@pytest.mark.parametrize(
    ("short_list", "limits"),
    [
        (500, Limits(0.9, 1.1, 2000, 0.25, 2, 5, 3, 4)),
        (500, Limits(max_depth=1)),
        (6, Limits(max_depth=3, hours=5)),
    ],
)
def test_reusing_reachability_from_looser_limits_gives_same_scenarios(
    spark, short_list, limits
):
    """With `short_list=6`, some roots have no materialized reachability list."""
    base_graph = build_transfer_graph(spark, generate_dense_transfers(11))
    graph = base_graph.narrowed(limits)
    stored_reach = store_reach(base_graph, TraceSettings(short_list=short_list))
    assert (stored_reach.lists.figures["unlisted"] > 0) == (short_list == 6)
    assert rows(trace_scenarios(graph, within=stored_reach)) == rows(
        trace_scenarios(graph)
    )
    with pytest.raises(ValueError, match="stored reach"):
        trace_scenarios(base_graph.narrowed(Limits(max_depth=6)), within=stored_reach)
