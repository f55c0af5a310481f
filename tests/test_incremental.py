"""Tests for incremental tables and views with late-arriving rows, corrections and interrupted runs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ledgertrail import Limits, trace_report
from ledgertrail.functions.transfer import TRANSFER_COLUMNS
from ledgertrail.incremental.ledger import StoredLedger
from ledgertrail.incremental.links import StoredLinks
from ledgertrail.incremental.monitors import (
    AccountWindows,
    PassThroughAlerts,
    WatchlistFlags,
)
from ledgertrail.incremental.report import StoredReport
from ledgertrail.sources.batch_table import BatchTable, DayRanges
from ledgertrail.sources.files import SharedFolder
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
from tests.support.results import assert_same_rows, sort_nulls_first, rows


def create_corrections_df(spark, *corrections):
    """Create a corrections DataFrame from `(correction_id, issued_at_seconds, kind, transfer)` tuples."""
    records = [
        (
            correction_id,
            to_naive_utc(issued_at),
            kind,
            src,
            dst,
            to_naive_utc(time),
            amount,
        )
        for correction_id, issued_at, kind, (src, dst, time, amount) in corrections
    ]
    return frame(spark, SCHEMAS["transfer_corrections"], records)


def open_links_table(spark, folder):
    return StoredLinks(StoredLedger(spark, f"{folder}/ledger"), f"{folder}/links")


def open_notes_table(spark, folder):
    return BatchTable(
        spark, str(folder), "day INT, note STRING", "date_from_unix_date(day)", ["day"]
    )


def notes(spark, *records):
    return frame(spark, "day INT, note STRING", records)


def raise_interrupted(*args, **options):
    raise InterruptedError


def test_day_ranges_around_batch_merge_overlaps():
    assert DayRanges.around(
        [20, 0, 3], seconds_before=1, seconds_after=86400
    ).ranges == ((-1, 4), (19, 21))


def test_day_ranges_are_clipped_to_day_of_timestamp():
    days = DayRanges(((-3, 1), (5, 6)))
    assert (days.until(-1).ranges, days.since(-1).ranges) == (
        ((-3, -1),),
        ((-1, 1), (5, 6)),
    )
    assert (days.until(3 * 86400).ranges, days.since(7 * 86400).ranges) == (
        ((-3, 1),),
        (),
    )


def test_batch_upsert_is_idempotent_and_preserves_history(spark, tmp_path):
    table = open_notes_table(spark, tmp_path)
    table.commit(0, notes(spark, (1, "a"), (1, "b"), (2, "c"), (9, "d")))
    table.commit(1, notes(spark, (1, "e")), retire=notes(spark, (1,), (2,)))
    reopened = open_notes_table(spark, tmp_path)
    reopened.commit(1, notes(spark, (1, "repeated batch")))
    assert rows(reopened.read().select("note")) == [("d",), ("e",)]
    assert rows(reopened.read(DayRanges.around([1]), through=0).select("note")) == [
        ("a",),
        ("b",),
    ]
    assert all(
        "batch_no=0" in path
        for path in reopened.read(DayRanges.around([9])).inputFiles()
    )


def test_interrupted_commit_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedFolder, "publish", raise_interrupted)
        open_notes_table(spark, tmp_path).commit(0, notes(spark, (1, "first try")))
    table = open_notes_table(spark, tmp_path)
    assert rows(table.read()) == []
    table.commit(0, notes(spark, (1, "second try")))
    assert rows(table.read().select("note")) == [("second try",)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = open_notes_table(spark, tmp_path)
    second_writer = open_notes_table(spark, tmp_path)
    first_writer.commit(0, notes(spark, (1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.commit(0, notes(spark, (1, "b")))


def test_latest_correction_applies_regardless_of_batch_order(spark, tmp_path):
    unchanged = (1, 2, 0, 5.0)
    voided = (1, 3, 0, 5.0)
    added = (1, 4, 0, 5.0)
    stored_ledger = StoredLedger(spark, str(tmp_path))
    stored_ledger.add(ledger(spark, [unchanged, voided]))
    latest_corrections = create_corrections_df(
        spark,
        (1, 20, "void", voided),
        (2, 20, "void", added),
        (3, 20, "add", added),
        (4, 30, "note", unchanged),
    )
    stored_ledger.correct(latest_corrections)
    stale_corrections = create_corrections_df(
        spark, (8, 10, "add", voided), (9, 10, "void", added)
    )
    issued_at_ntz_expr = "TIMESTAMP_NTZ '1970-01-01 00:00:10' AS issued_at"
    stale_batch = stored_ledger.correct(
        stale_corrections.selectExpr("* EXCEPT (issued_at)", issued_at_ntz_expr)
    )
    replayed_batch = stored_ledger.correct(latest_corrections)
    reingested_batch = stored_ledger.add(ledger(spark, [voided, unchanged]))
    assert rows(stored_ledger.read().select(*TRANSFER_COLUMNS, "correction_id")) == [
        (*unchanged, None),
        (*added, 3),
    ]
    assert [
        stored_ledger.table.batches[batch_no].added
        for batch_no in (stale_batch, replayed_batch, reingested_batch)
    ] == [0, 0, 0]


def test_views_match_full_recompute_after_late_rows_voids_and_restores(spark, tmp_path):
    rng = random.Random(12)
    transfers = generate_dense_transfers(12)
    late = rng.sample(transfers, 80)
    voided = rng.sample(transfers, 60)
    links = open_links_table(spark, tmp_path)
    links.ledger.add(ledger(spark, set(transfers) - set(late)))
    links.ledger.correct(
        create_corrections_df(spark, *((0, 0, "void", transfer) for transfer in voided))
    )
    links.ledger.add(ledger(spark, late))
    links.ledger.correct(
        create_corrections_df(
            spark,
            *((1, 0, "add", transfer) for transfer in voided[:30] + transfers[:9]),
        )
    )
    active_transfers = set(transfers) - set(voided[30:]) | set(transfers[:9])

    report = StoredReport(links, f"{tmp_path}/report")
    alerts = PassThroughAlerts(links, f"{tmp_path}/alerts")
    windows = AccountWindows(links.ledger, f"{tmp_path}/windows")
    for view in (report, alerts, windows):
        view.catch_up()
    successors = brute_force.find_successors(active_transfers, Limits())
    assert rows(links.read().drop("known_at")) == sort_nulls_first(
        (*a, *b[1:]) for a in successors for b in successors[a]
    )
    assert rows(report.read()) == rows(
        trace_report(build_transfer_graph(spark, active_transfers))
    )
    assert rows(alerts.read()) == sort_nulls_first(
        brute_force.find_earliest_matches(active_transfers, Limits())
    )
    amounts = defaultdict(lambda: ([], []))
    for src, dst, time, amount in (
        transfer for transfer in active_transfers if transfer[3] > 0
    ):
        for direction, account in enumerate((dst, src)):
            amounts[account, time - time % (6 * HOUR)][direction].append(amount)
    totals = [
        (*key, len(inflows), sum(inflows, 0.0), len(outflows), sum(outflows, 0.0))
        for key, (inflows, outflows) in amounts.items()
    ]
    assert_same_rows(rows(windows.read()), totals)


def test_late_row_retraces_only_affected_roots_even_after_interruption(
    spark, tmp_path, monkeypatch
):
    chain = [(hop, hop + 1, 5 * HOUR * hop, 5000.0) for hop in range(8)]
    report = StoredReport(open_links_table(spark, tmp_path), f"{tmp_path}/report")
    report.ledger.add(ledger(spark, chain[:6] + chain[7:]))
    report.catch_up()
    batch_no = report.ledger.add(ledger(spark, chain[6:]))
    monkeypatch.setattr(report.table, "commit", raise_interrupted)
    with pytest.raises(InterruptedError):
        report.catch_up()

    report = StoredReport(open_links_table(spark, tmp_path), f"{tmp_path}/report")
    report.catch_up()
    assert rows(report.table.added_in(batch_no).select("src_id")) == [
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    changes = rows(report.changes_in(batch_no))
    assert (changes[0], changes[-1]) == (
        (*chain[2], "changed", 1, 1, 3, 4),
        (*chain[6], "new", None, 1, None, 1),
    )
    assert rows(report.read()) == rows(trace_report(build_transfer_graph(spark, chain)))
    with pytest.raises(ValueError, match="were made with"):
        StoredLinks(report.ledger, f"{tmp_path}/links", Limits(hours=7))


def test_late_arriving_shorter_path_updates_downstream_flags(spark, tmp_path):
    chain = [(hop, hop + 1, 100 + 10 * hop, 5000.0) for hop in range(7)]
    before_listing = (0, 9, 99, 5000.0)
    shortcut = (1, 4, 135, 5000.0)
    watchlist = frame(
        spark,
        SCHEMAS["watchlist"],
        [
            (1, 0, to_naive_utc(100)),
            (2, 0, to_naive_utc(500)),
            (3, None, to_naive_utc(0)),
        ],
    )
    flags = WatchlistFlags(
        open_links_table(spark, tmp_path), f"{tmp_path}/flags", watchlist
    )
    flags.ledger.add(ledger(spark, [before_listing, *chain]))
    flags.catch_up()
    assert rows(flags.read()) == [(*chain[hops], hops) for hops in range(5)]
    flags.ledger.add(ledger(spark, [shortcut]))
    flags.catch_up()
    expected = zip([*chain, shortcut], [0, 1, 2, 3, 2, 3, 4, 1])
    assert rows(flags.read()) == sort_nulls_first(
        (*transfer, hops) for transfer, hops in expected
    )
