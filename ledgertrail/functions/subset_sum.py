"""Subset-sum search over a small array of candidates, evaluated within a single row."""

from __future__ import annotations

from ledgertrail.functions.arrays import array_sum, let
from ledgertrail.functions.rules import (
    TOLERANCE_FACTOR,
    band_upper_bound,
    band_lower_bound,
    can_reach_band,
    number,
    is_below_upper_bound,
)
from ledgertrail.functions.transfer import to_cents, total_cents
from ledgertrail.limits import Limits

# The search nests one fold per member, and Spark can only resolve nested lambdas to a limited depth.
_MAX_NESTED_MEMBERS = 13
_EMPTY_COMBINATIONS = "CAST(array() AS ARRAY<ARRAY<INT>>)"


def max_in_row_candidates(requested: int, limits: Limits) -> int:
    """Return the largest candidate count, capped at `requested`, for which the in-row searches are complete."""
    return (
        requested
        if limits.most_members <= _MAX_NESTED_MEMBERS
        else min(requested, _MAX_NESTED_MEMBERS)
    )


def first_combinations_in_band(
    candidates: str, target: str, limits: Limits, *, backwards: bool = False
) -> str:
    """Return the first `combine_count` combinations of a sorted array of transfers, as arrays of transfers.

    A combination is up to `combine_num` candidates, in array order (reversed if `backwards`), whose
    sum is in the band around `target` and that has no shorter prefix in the band. Combinations are
    ordered lexicographically by position. The search stops as soon as it has found enough.
    """
    search_expr = _first_extensions([], _EMPTY_COMBINATIONS, limits, backwards)
    positions = let("search", _search_inputs(candidates, target, limits), search_expr)
    return f"transform({positions}, chosen -> transform(chosen, place -> {candidates}[place]))"


def all_combinations_in_band(
    candidates: str, target: str, limits: Limits, *, extend_matches: bool = False
) -> str:
    """Return the positions of all combinations in lexicographic order. The caller must keep the array small enough.

    With `extend_matches`, also include subsets that have a shorter prefix already in the band.
    """
    return let(
        "search",
        _search_inputs(candidates, target, limits),
        _all_extensions([], limits, extend_matches),
    )


def closest_combination_in_band(candidates: str, target: str, limits: Limits) -> str:
    """Return the minimum `closeness_sort_key` among subsets whose sum is in the band, or null if there are none."""
    members = f"transform(positions, place -> {candidates}[place])"
    sort_key = let("members", members, closeness_sort_key("members", target))
    return f"array_min(transform({all_combinations_in_band(candidates, target, limits, extend_matches=True)}, positions -> {sort_key}))"


def closeness_sort_key(members: str, target: str) -> str:
    """Build a struct that sorts subsets by distance from `target` in whole cents, then size, then tracing order."""
    gap_cents = f"abs({total_cents(members)} - {to_cents(target)})"
    return f"struct({gap_cents} AS gap_cents, size({members}) AS member_count, {members} AS members)"


def feasible_sum_intervals(
    amount_stats: str, low: str, high: str, remaining_members: str
) -> str:
    """Return open intervals covering every partial sum that up to `remaining_members` more members could bring into a band.

    The band and each interval run from `low` to `high`. `amount_stats` is an array that summarizes
    groups of amounts by `count`, `smallest` and `largest`. A knapsack DP over it tracks the
    intervals for each member count. Each interval is at least as wide as the band, so very few
    remain after merging. Large member counts fall back to a single coarse interval.
    """
    low = f"{low} / {number(TOLERANCE_FACTOR)}"
    high = f"{high} * {number(TOLERANCE_FACTOR)}"
    items = f"flatten(transform({amount_stats}, part -> array_repeat(part, int(least(part.count, {remaining_members})))))"
    shifted_interval = (
        "struct(span.low - item.largest AS low, span.high - item.smallest AS high)"
    )
    merged_intervals = _merge_intervals(
        f"concat(spans, transform(by_size[size - 1], span -> {shifted_interval}))"
    )
    knapsack = f"""aggregate(
        {items},
        array_repeat(array(struct({low} AS low, {high} AS high)), {remaining_members} + 1),
        (by_size, item) -> transform(by_size, (spans, size) -> if(size = 0, spans, {merged_intervals})),
        by_size -> element_at(by_size, -1)
    )"""
    max_sum = array_sum(
        f"transform({amount_stats}, part -> least(part.count, {remaining_members}) * part.largest)"
    )
    fallback = f"array(struct({low} - {max_sum} * {number(TOLERANCE_FACTOR)} AS low, {high} AS high))"
    return f"if({remaining_members} < {_MAX_NESTED_MEMBERS}, {knapsack}, {fallback})"


def _merge_intervals(intervals: str) -> str:
    """Merge overlapping open intervals.

    Lower and upper bounds are sorted independently. A gap occurs wherever a lower bound is at or
    above the preceding upper bound.
    """
    sorted_bounds = let(
        "given",
        intervals,
        "struct(sort_array(given.low) AS lows, sort_array(given.high) AS highs)",
    )
    lower_bounds = (
        "filter(ends.lows, (edge, at) -> at = 0 OR edge >= ends.highs[at - 1])"
    )
    upper_bounds = "filter(ends.highs, (edge, at) -> coalesce(get(ends.lows, at + 1) >= edge, true))"
    return let(
        "ends",
        sorted_bounds,
        f"zip_with({lower_bounds}, {upper_bounds}, (lower, upper) -> struct(lower AS low, upper AS high))",
    )


def _search_inputs(candidates: str, target: str, limits: Limits) -> str:
    amounts = f"{candidates}.deal_money"
    eligible_amounts = (
        f"filter({amounts}, amount -> {is_below_upper_bound('amount', target, limits)})"
    )
    return f"struct({amounts} AS amounts, sort_array({eligible_amounts}, false) AS descending, {target} AS target)"


def _first_extensions(
    prefix: list[str], initial_matches: str, limits: Limits, backwards: bool
) -> str:
    """Append the combinations that start with the positions in `prefix` to `initial_matches`."""
    if len(prefix) == min(limits.most_members, _MAX_NESTED_MEMBERS):
        return initial_matches
    acc = f"found{len(prefix)}"
    position = f"position{len(prefix)}"
    next_prefix = [*prefix, position]
    return f"""aggregate({_next_positions(prefix, limits, backwards)}, {initial_matches}, ({acc}, {position}) -> CASE
        WHEN size({acc}) >= {limits.combine_count} THEN {acc}
        WHEN {_sum_at_positions(next_prefix)} >= {band_upper_bound("search.target", limits)} THEN {acc}
        WHEN {_sum_at_positions(next_prefix)} > {band_lower_bound("search.target", limits)} THEN concat({acc}, {_singleton_combination(next_prefix)})
        ELSE {_first_extensions(next_prefix, acc, limits, backwards)}
    END)"""


def _all_extensions(prefix: list[str], limits: Limits, extend_matches: bool) -> str:
    if len(prefix) == min(limits.most_members, _MAX_NESTED_MEMBERS):
        return _EMPTY_COMBINATIONS
    next_prefix = [*prefix, f"position{len(prefix)}"]
    above_lower_bound = f"{_sum_at_positions(next_prefix)} > {band_lower_bound('search.target', limits)}"
    extensions = _all_extensions(next_prefix, limits, extend_matches)
    if extend_matches:
        combinations = f"concat(if({above_lower_bound}, {_singleton_combination(next_prefix)}, {_EMPTY_COMBINATIONS}), {extensions})"
    else:
        combinations = f"if({above_lower_bound}, {_singleton_combination(next_prefix)}, {extensions})"
    below_upper_bound = is_below_upper_bound(
        _sum_at_positions(next_prefix), "search.target", limits
    )
    return f"flatten(transform({_next_positions(prefix, limits)}, {next_prefix[-1]} -> if({below_upper_bound}, {combinations}, {_EMPTY_COMBINATIONS})))"


def _next_positions(prefix: list[str], limits: Limits, backwards: bool = False) -> str:
    """Return the positions to try for the next member, or an empty array if the branch can be pruned.

    A branch is pruned if adding the smallest amount overshoots the band or adding the largest ones
    falls short of it. For all but the last member, the maximum sum uses only unvisited amounts that
    stay below the upper bound when added to the prefix.
    """
    first_idx = f"{prefix[-1]} + 1" if prefix and not backwards else "0"
    last_idx = (
        f"{prefix[-1]} - 1" if prefix and backwards else "size(search.amounts) - 1"
    )
    remaining_members = limits.most_members - len(prefix)
    amounts_desc = "search.descending"
    if prefix and remaining_members > 1:
        below_upper_bound = is_below_upper_bound(
            f"{_sum_at_positions(prefix)} + amount", "search.target", limits
        )
        remaining_amounts = (
            f"slice(search.amounts, {first_idx} + 1, {last_idx} - ({first_idx}) + 1)"
        )
        amounts_desc = f"sort_array(filter({remaining_amounts}, amount -> {below_upper_bound}), false)"
    min_sum = f"{_sum_at_positions(prefix)} + try_element_at(search.descending, -1)"
    max_sum = array_sum(
        f"slice({amounts_desc}, 1, {remaining_members})",
        start=_sum_at_positions(prefix),
    )
    is_feasible = f"""
        {first_idx} <= {last_idx}
        AND {is_below_upper_bound(min_sum, "search.target", limits)}
        AND {can_reach_band(max_sum, "search.target", limits)}
    """
    return f"if({is_feasible}, sequence({first_idx}, {last_idx}), CAST(array() AS ARRAY<INT>))"


def _sum_at_positions(positions: list[str]) -> str:
    return " + ".join(f"search.amounts[{position}]" for position in positions) or "0D"


def _singleton_combination(positions: list[str]) -> str:
    return f"array(array({', '.join(positions)}))"
