"""Compute how much of a disputed payment its receiver still holds, using the lowest intermediate balance rule."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.functions.transfer import TRANSFER_COLUMNS, to_cents
from ledgertrail.operators.amounts import drop_invalid_amounts
from ledgertrail.operators.graph import explode_account_sides
from ledgertrail.operators.running import OrderedGroups
from ledgertrail.operators.skew import join_evenly, look_up
from ledgertrail.scratch import SavedResult, checkpoint, save
from ledgertrail.sources.ledger import select_valid_rows, with_utc_times

# Sentinel epoch second, later than any representable timestamp.
_MAX_EPOCH_SECONDS = 2**50


def compute_recoverable_funds(transfers: DataFrame, disputes: DataFrame) -> DataFrame:
    """Return the funds remaining at report time and at the end of the ledger for each dispute that matches a transfer.

    `transfers` must be deduplicated. As in `compute_fifo_attribution`, balances are in whole cents,
    exclude self-transfers, and never go below zero. Later inflows don't replenish spent funds.
    `emptied_at` is when the balance first reached zero. A null `reported_at` is treated as later
    than the last transfer.

    Each account's history is split into intervals (`stretch`) at its disputed payments and report
    times. As in a segment tree, any range of intervals is covered by at most two aligned blocks per
    power of two. A dispute therefore looks up a few minima, or a few dozen for a heavily disputed account.
    """
    valid_transfers = drop_invalid_amounts(transfers).where("src_id != dst_id")
    with_cents = valid_transfers.selectExpr(
        *TRANSFER_COLUMNS, f"{to_cents('deal_money')} AS cents"
    )
    payments = with_cents.where("cents > 0")
    dispute_cols = ["dispute_id", "reported_at"]
    valid_disputes = save(
        select_valid_rows(
            with_utc_times(disputes).select(*TRANSFER_COLUMNS, *dispute_cols),
            keep=dispute_cols,
        )
    )
    stop_times_expr = f"stack(2, true, coalesce(unix_seconds(reported_at) + 1, {_MAX_EPOCH_SECONDS}L), false, {_MAX_EPOCH_SECONDS}L) AS (by_report, stop)"
    claims = look_up(payments, valid_disputes, *TRANSFER_COLUMNS).selectExpr(
        "dispute_id",
        "dst_id AS account_id",
        "cents",
        "unix_seconds(deal_time) AS start",
        stop_times_expr,
    )
    time_ranges = save(claims.where("start < stop")).frame
    account_entries = join_evenly(
        explode_account_sides(payments),
        save(time_ranges.select("account_id").distinct()),
        "account_id",
        how="semi",
    )
    intervals = save(
        _compute_balance_intervals(
            account_entries,
            time_ranges.selectExpr(
                "account_id", "explode(array(start, stop)) AS second"
            ),
        )
    )
    # Intervals are numbered from 1, so no range fully covers block 0 at any level.
    blocks = aggregate(
        intervals.frame.selectExpr("*", _block_levels_expr("stretch")),
        ["account_id", "level", "shiftright(stretch, level) AS block"],
        lowest="min(lowest)",
        emptied="min(emptied)",
    )
    interval_ranges = time_ranges
    for boundary_col in ("start", "stop"):
        interval_numbers = intervals.frame.selectExpr(
            "account_id", f"second AS {boundary_col}", f"stretch AS {boundary_col}_no"
        )
        interval_ranges = join_evenly(
            interval_ranges,
            SavedResult(interval_numbers, intervals.figures),
            "account_id",
            boundary_col,
            keys_like=time_ranges,
        )
    probes = (
        interval_ranges.selectExpr("*", _block_levels_expr("stop_no - start_no"))
        .selectExpr(
            "*",
            "shiftright(start_no - 1, level) + 1 AS first_block",
            "shiftright(stop_no, level) - 1 AS last_block",
        )
        .where("first_block <= last_block")
        .selectExpr(
            "*", "explode(array_distinct(array(first_block, last_block))) AS block"
        )
    )
    return aggregate(
        join_evenly(checkpoint(probes), save(blocks), "account_id", "level", "block"),
        ["dispute_id", "account_id"],
        left_at_report="double(least(min(cents), min(lowest) FILTER (WHERE by_report))) / 100",
        left_at_end="double(least(min(cents), min(lowest))) / 100",
        emptied_at="timestamp_seconds(min(emptied))",
    )


def _compute_balance_intervals(
    account_entries: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Return the `lowest` balance and first zero-balance time (`emptied`) per account and interval between `boundaries`.

    Within a second, inflows are applied first, so no intermediate balance is below that second's closing balance.
    """
    deltas = account_entries.selectExpr(
        "account_id",
        "unix_seconds(deal_time) AS second",
        "if(sent, -cents, cents) AS change",
    )
    events = deltas.unionByName(boundaries, allowMissingColumns=True)
    net_changes = aggregate(
        events,
        ["account_id", "second"],
        change="sum(change)",
        cut="max(int(change IS NULL))",
    )
    running_totals = OrderedGroups(net_changes, ["account_id"], ["second"]).running(
        net=("sum", "coalesce(change, 0)"), stretch=("sum", "cut")
    )
    balance_expr = "if(change IS NULL, NULL, net - least(deepest, 0)) AS balance"
    return aggregate(
        running_totals.running(deepest=("min", "net"))
        .rows()
        .where("stretch > 0")
        .selectExpr("*", balance_expr),
        ["account_id", "stretch"],
        second="min(second)",
        lowest="min(balance)",
        emptied="min(second) FILTER (WHERE balance = 0)",
    )


def _block_levels_expr(count_expr: str) -> str:
    """Return SQL that generates each `level` whose block size is at most `count_expr`, a positive interval count."""
    return f"explode(sequence(0, length(bin({count_expr})) - 1)) AS level"
