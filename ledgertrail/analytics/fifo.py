"""First-in, first-out (FIFO) attribution, which gives one allocation where a trace gives alternative scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.functions.transfer import (
    TRANSFER_STRUCT,
    next_transfer_columns,
    to_cents,
    unpack_transfer,
)
from ledgertrail.operators.amounts import drop_invalid_amounts
from ledgertrail.operators.graph import explode_account_sides
from ledgertrail.operators.running import OrderedGroups
from ledgertrail.scratch import checkpoint


def compute_fifo_attribution(transfers: DataFrame) -> DataFrame:
    """Compute the `cents` attributed from each inflow to each outflow, spending the oldest funds first.

    Accounts start with a zero balance. Within a second, inflows are applied before outflows. Any
    amount exceeding the balance stays unattributed. Self-transfers and amounts under a cent are
    ignored, and rows matched by `amounts.select_invalid_amounts` are reported and dropped. An
    attributed amount that overflows 64 bits is null.

    To avoid replaying an account's history in a single task, the cents it receives are numbered
    sequentially. Running totals map each inflow and each outflow to a range of those cents, and
    the result is the overlap between inflow and outflow ranges.
    """
    cent_ranges = checkpoint(_compute_cent_ranges(drop_invalid_amounts(transfers)))
    # Every overlap begins at the start of one of its ranges and involves the latest inflow and outflow ranges so far.
    latest_ranges = OrderedGroups(
        cent_ranges, ["account_id"], ["first_cent", "sent"]
    ).running(
        brought=("max", "CASE WHEN NOT sent THEN struct(end_cent, transfer) END"),
        spent=("max", "CASE WHEN sent THEN struct(end_cent, transfer) END"),
    )
    return (
        latest_ranges.rows()
        .where("brought.end_cent > first_cent AND spent.end_cent > first_cent")
        .selectExpr(
            *unpack_transfer("brought.transfer"),
            *next_transfer_columns("spent.transfer"),
            "try_cast(least(brought.end_cent, spent.end_cent) - first_cent AS BIGINT) AS cents",
        )
    )


def _compute_cent_ranges(transfers: DataFrame) -> DataFrame:
    """Return the half-open range [`first_cent`, `end_cent`) received or spent, per account and transfer.

    The cumulative unfunded amount equals the running maximum of total outflows minus total inflows, floored at zero.
    """
    payments = transfers.where("src_id != dst_id").selectExpr(
        "*", f"{to_cents('deal_money')} AS cents"
    )
    order_cols = ["deal_time", "sent", "other_id", "deal_money"]
    balances = (
        OrderedGroups(
            explode_account_sides(payments.where("cents > 0")),
            ["account_id"],
            order_cols,
        )
        .running(
            total_in=("sum", "if(sent, 0, cents)"),
            total_out=("sum", "if(sent, cents, 0)"),
        )
        .running(
            uncovered_before=("max", "total_out - total_in + if(sent, -cents, cents)")
        )
    )
    first_cent = "if(sent, total_out - cents - uncovered_before, total_in - cents)"
    return (
        balances.rows()
        .selectExpr(
            "account_id",
            "sent",
            f"{TRANSFER_STRUCT} AS transfer",
            f"{first_cent} AS first_cent",
            f"least({first_cent} + cents, total_in) AS end_cent",
        )
        .where("end_cent > first_cent")
    )
