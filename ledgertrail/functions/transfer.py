"""Transfer representations: four columns in tables, and a single (packed) struct inside operators.

A transfer has no id; its four values form a natural key. The struct puts the time first, so that
sorting packed transfers gives the tracing order: by time, sender, receiver, then amount.
"""

from __future__ import annotations

TRANSFER_COLUMNS = ("src_id", "dst_id", "deal_time", "deal_money")
TRANSFER_SCHEMA = "src_id BIGINT, dst_id BIGINT, deal_time TIMESTAMP, deal_money DOUBLE"

TRANSFER_STRUCT = "struct(deal_time, src_id, dst_id, deal_money)"
TRANSFER_STRUCT_TYPE = (
    "STRUCT<deal_time: TIMESTAMP, src_id: BIGINT, dst_id: BIGINT, deal_money: DOUBLE>"
)

_CENTS_TYPE = "DECIMAL(38, 0)"


def packed(transfer: str) -> str:
    """Convert any struct with the four transfer fields to a packed transfer."""
    src_id, dst_id, deal_time, deal_money = unpack_transfer(transfer)
    return f"struct({deal_time}, {src_id}, {dst_id}, {deal_money})"


def unpack_transfer(transfer: str) -> list[str]:
    """Return select expressions for the four fields of a packed transfer."""
    return [f"{transfer}.{name} AS {name}" for name in TRANSFER_COLUMNS]


def prefixed_transfer_columns(transfer: str, prefix: str) -> list[str]:
    """Return a transfer's fields with prefixed aliases, e.g. `leg_src_id`, `leg_dst_id`, `leg_time`, `leg_money`."""
    return [
        f"{transfer}.{name} AS {prefix}_{name.removeprefix('deal_')}"
        for name in TRANSFER_COLUMNS
    ]


def next_transfer_columns(transfer: str) -> list[str]:
    """Return `next_dst_id`, `next_time` and `next_money` for an onward transfer, whose sender is implied."""
    return prefixed_transfer_columns(transfer, "next")[1:]


def fits_in_cents(amount: str) -> str:
    """Check that `amount`, and the sum of a million such amounts, fits in the decimal type used by `to_cents`."""
    return f"(abs({amount}) < 1e30)"


def to_cents(amount: str) -> str:
    """Convert an amount that satisfies `fits_in_cents` to whole cents, as a decimal."""
    return f"try_cast(round({amount} * 100) AS {_CENTS_TYPE})"


def total_cents(transfers: str) -> str:
    """Sum the amounts in an array of transfers, rounding each to whole cents first."""
    merge_expr = f"(subtotal, part) -> subtotal + {to_cents('part.deal_money')}"
    return f"aggregate({transfers}, CAST(0 AS {_CENTS_TYPE}), {merge_expr})"
