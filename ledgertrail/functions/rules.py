"""Predicates that determine whether one transfer may forward another's funds."""

from __future__ import annotations

from ledgertrail.functions.clock import seconds_between
from ledgertrail.limits import Limits

# Widens pruning bounds so that floating-point error can't discard a valid match.
TOLERANCE_FACTOR = 1 + 1e-9
_DELAY_SECONDS_EXPR = seconds_between("transfer.deal_time", "next.deal_time")


def number(value: float) -> str:
    """Format `value` as a DOUBLE literal that round-trips exactly."""
    return f"{float(value)!r}D"


def is_above_floor(amount: str, limits: Limits) -> str:
    """Check that `amount` exceeds the floor (`min_money`) for an onward transfer."""
    return f"({amount} > {number(limits.min_money)})"


def is_relevant_amount(amount: str, limits: Limits) -> str:
    """Check that `amount` is large enough either to be a candidate or to be matched by one."""
    return (
        f"({amount} * {number(max(limits.max_scale, 1))} >= {number(limits.min_money)})"
    )


def exceeds_floor_and_share(amount: str, base_amount: str, limits: Limits) -> str:
    """Check that `amount` is strictly above both the floor and the minimum share of `base_amount`."""
    return f"({is_above_floor(amount, limits)} AND {amount} > {base_amount} * {number(limits.single_scale)})"


def is_link(limits: Limits) -> str:
    """Check that a near link from `transfer` to `next` is a link.

    `next` must be sent strictly within the time window, with an amount strictly above both the
    floor and the minimum share. The amount has no upper bound.
    """
    return f"({_DELAY_SECONDS_EXPR} < {limits.window_seconds}L AND {exceeds_floor_and_share('next.deal_money', 'transfer.deal_money', limits)})"


def is_link_between(earlier: str, later: str, limits: Limits) -> str:
    """Check the full link condition for two arbitrary transfers."""
    delay_seconds = seconds_between(f"{earlier}.deal_time", f"{later}.deal_time")
    return f"""(
        {later}.src_id = {earlier}.dst_id AND {delay_seconds} > 0L AND {delay_seconds} < {limits.window_seconds}L
        AND {exceeds_floor_and_share(f"{later}.deal_money", f"{earlier}.deal_money", limits)}
    )"""


def is_near_link(limits: Limits) -> str:
    """Check the link condition with inclusive window and share bounds.

    Assumes that `next` is sent later than `transfer`, by its receiver. A pair exactly at the end of
    the window or at the minimum share is not a link, but `is_candidate` accepts it.
    """
    min_share = f"transfer.deal_money * {number(limits.single_scale)}"
    amount_condition = f"{is_above_floor('next.deal_money', limits)} AND next.deal_money >= {min_share}"
    return f"({_DELAY_SECONDS_EXPR} <= {limits.window_seconds}L AND {amount_condition})"


def band_lower_bound(target: str, limits: Limits) -> str:
    """Return the exclusive lower bound on a combination's sum."""
    return f"({target} * {number(limits.min_scale)})"


def band_upper_bound(target: str, limits: Limits) -> str:
    """Return the exclusive upper bound on a combination's sum."""
    return f"({target} * {number(limits.max_scale)})"


def is_in_band(amount: str, target: str, limits: Limits) -> str:
    """Check that `amount` is within the tolerance band around `target`. Both bounds are exclusive."""
    return f"({amount} > {band_lower_bound(target, limits)} AND {amount} < {band_upper_bound(target, limits)})"


def is_below_upper_bound(amount: str, target: str, limits: Limits) -> str:
    """Check that `amount` is below the band's upper bound. Safe for pruning, as candidate amounts are never negative."""
    return f"({amount} < {band_upper_bound(target, limits)})"


def can_reach_band(max_sum: str, target: str, limits: Limits) -> str:
    """Check that `max_sum` could exceed the band's lower bound. False only if it falls short in every summation order."""
    return f"(({max_sum}) * {number(TOLERANCE_FACTOR)} > {band_lower_bound(target, limits)})"


def can_be_candidate(transfer: str, limits: Limits) -> str:
    """Check that `transfer` could be a candidate for some arrival.

    A transfer exactly at the floor can only be its own candidate, so it must be a self-transfer.
    """
    is_self_transfer_at_floor = f"{transfer}.deal_money = {number(limits.min_money)} AND {transfer}.src_id = {transfer}.dst_id"
    return f"({is_above_floor(f'{transfer}.deal_money', limits)} OR {is_self_transfer_at_floor})"


def is_candidate(transfer: str, arrival: str, limits: Limits) -> str:
    """Check that `transfer` may forward the funds of `arrival`, a struct of `account_id`, `anchor_time` and `total`.

    Unlike the link bounds, these bounds are inclusive. A transfer exactly on a bound is traced
    only if it is reachable from the root through some other link.
    """
    delay_seconds = seconds_between(f"{arrival}.anchor_time", f"{transfer}.deal_time")
    return f"""(
        {transfer}.src_id = {arrival}.account_id
        AND {delay_seconds} >= 0L AND {delay_seconds} <= {limits.window_seconds}L
        AND {transfer}.deal_money >= {number(limits.min_money)}
        AND {transfer}.deal_money >= {arrival}.total * {number(limits.single_scale)}
    )"""
