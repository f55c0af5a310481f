"""Tests comparing the minimum balance calculation with a transfer-by-transfer replay of each account."""

from __future__ import annotations

import math
import random

from ledgertrail.analytics.recovery import compute_recoverable_funds
from ledgertrail.sources.tables import SCHEMAS
from tests.support.ledgers import (
    HOUR,
    to_naive_utc,
    frame,
    build_transfer_graph,
    generate_dense_transfers,
)
from tests.support.results import rows


def compute_running_balances(disputed_transfer, payments):
    """Return `(time, receiver balance in cents)` after the disputed transfer and after each subsequent one."""
    account = disputed_transfer[1]
    balance = 0
    history = []
    account_payments = [
        (time, src == account, src, dst, amount)
        for src, dst, time, amount in payments
        if account in (src, dst)
    ]
    for time, is_outflow, src, dst, amount in sorted(account_payments):
        balance = max(balance + round(100 * (-amount if is_outflow else amount)), 0)
        if history or (src, dst, time, amount) == disputed_transfer:
            history.append((time, balance))
    return history


def test_recoverable_funds_match_sequential_replay(spark):
    rng = random.Random(5)
    transfers = generate_dense_transfers(5)
    payments = [
        transfer
        for transfer in transfers
        if transfer[0] != transfer[1] and transfer[3] > 0
    ]
    disputes, expected = [], []
    for dispute_id, disputed_transfer in enumerate(
        [*transfers, *transfers[:50], (7, 8, 0, 5.0)]
    ):
        src, dst, time, amount = disputed_transfer
        reported_at = time + rng.choice(
            [-1, 0, HOUR - 1, HOUR, 5 * HOUR + 0.5, 99 * HOUR, math.inf]
        )
        disputes.append(
            (
                dispute_id,
                src,
                dst,
                to_naive_utc(time + 0.25),
                amount,
                None if reported_at == math.inf else to_naive_utc(reported_at),
            )
        )
        if history := compute_running_balances(disputed_transfer, payments):
            recoverable = [
                min([amount, *(balance / 100 for t, balance in history if t <= cutoff)])
                for cutoff in (reported_at, math.inf)
            ]
            expected.append(
                (
                    dispute_id,
                    dst,
                    *recoverable,
                    next((t for t, balance in history if not balance), None),
                )
            )
    actual_df = compute_recoverable_funds(
        build_transfer_graph(spark, transfers).transfers,
        frame(spark, SCHEMAS["disputes"], disputes),
    )
    assert rows(actual_df) == expected


def test_minimum_balances_are_materialized_per_dispute_not_per_transfer(
    spark, stored_sizes
):
    transfers = [(1, 2, 0, 5000.0)] + [(2, 3, 60 * i, 4.0) for i in range(1, 1001)]
    disputes = frame(
        spark,
        SCHEMAS["disputes"],
        [(7, 1, 2, to_naive_utc(0), 5000.0, to_naive_utc(600))],
    )
    assert rows(
        compute_recoverable_funds(
            build_transfer_graph(spark, transfers).transfers, disputes
        )
    ) == [(7, 2, 4960, 1000, None)]
    assert max(stored_sizes()) < 10
