"""The scenario struct and the expressions that advance it one arrival at a time.

A scenario has four array fields:

- `pending`: the queue of legs whose funds are not yet traced. Legs with the same destination
  account form one *arrival*, which takes the level and queue position of its first leg.
- `legs`: the legs recorded so far.
- `arrivals`: the *terminals*, i.e. arrivals that had no candidates. In audit mode, all arrivals so far.
- `choices`: the index of the combination chosen at each fork, used to order a root's scenarios.
"""

from __future__ import annotations

from ledgertrail.functions.arrays import array_sum, let, repeat_while
from ledgertrail.functions.rules import is_link_between, is_candidate
from ledgertrail.functions.subset_sum import first_combinations_in_band
from ledgertrail.functions.transfer import TRANSFER_COLUMNS, packed, unpack_transfer
from ledgertrail.limits import Limits

# Extra arrival fields recorded in audit mode: name -> (SQL type, expression template with the arrival as {0}).
_AUDIT_FIELDS = {
    "level": ("INT", "{0}.level"),
    "leg_count": ("INT", "size({0}.legs)"),
    "sender_count": ("INT", "size(array_distinct({0}.legs.src_id))"),
    "pooled": ("DOUBLE", array_sum("{0}.legs.deal_money")),
    "first_leg_time": ("TIMESTAMP", "{0}.legs[0].deal_time"),
    "terminal_count": ("INT", "size({0}.stopped)"),
    "carried": ("DOUBLE", array_sum("{0}.stopped")),
    "legs_left": ("INT", "size({0}.kept)"),
    "anchor_time": ("TIMESTAMP", "{0}.anchor_time"),
    "matched": ("BOOLEAN", "{matched}"),
}


def to_leg(transfer: str, level: str) -> str:
    """Convert a transfer to a scenario leg at the given level."""
    return f"struct({level} AS level, {', '.join(unpack_transfer(transfer))})"


def onward_legs(legs: str) -> str:
    """Return the legs at level 1 or deeper, deduplicated by transfer and keeping the lowest level."""
    is_same_transfer = " AND ".join(
        f"other.{name} = leg.{name}" for name in TRANSFER_COLUMNS
    )
    takes_precedence = "other.level > 0 AND (other.level < leg.level OR other.level = leg.level AND other_place < place)"
    return f"""filter({legs}, (leg, place) ->
        leg.level > 0 AND size(filter({legs}, (other, other_place) -> {is_same_transfer} AND {takes_precedence})) = 0
    )"""


def initial_scenario(root: str, account_type: str, audit: bool) -> str:
    """Build the initial scenario, with the root as its only pending leg."""
    leg_type = f"STRUCT<level INT, src_id {account_type}, dst_id {account_type}, deal_time TIMESTAMP, deal_money DOUBLE>"
    audit_fields = [
        f"{name} {data_type}" for name, (data_type, _) in _AUDIT_FIELDS.items() if audit
    ]
    arrival_type = f"STRUCT<{', '.join([f'account_id {account_type}', 'total DOUBLE', 'terminal BOOLEAN', *audit_fields])}>"
    return f"""CAST(
        struct(array(), array({to_leg(root, "0")}), array(), array())
        AS STRUCT<choices ARRAY<INT>, pending ARRAY<{leg_type}>, legs ARRAY<{leg_type}>, arrivals ARRAY<{arrival_type}>>
    )"""


def root_arrival(root: str) -> str:
    """Build the `next_arrival` result for a root's first step, which has nothing to pool, carry over or drop."""
    return f"""struct(
        0 AS level, {root}.dst_id AS account_id, array({root}) AS legs, CAST(array() AS ARRAY<DOUBLE>) AS stopped,
        array({root}) AS kept, {root}.deal_time AS anchor_time, {root}.deal_money AS total
    )"""


def arrival_record(arrival: str, has_candidates: str, matched: str, audit: bool) -> str:
    """Build an element of `arrivals`. Tracing itself needs only the first three fields."""
    fields = [
        f"{arrival}.account_id AS account_id",
        f"{arrival}.total AS total",
        f"size({arrival}.kept) > 0 AND NOT ({has_candidates}) AS terminal",
    ]
    if audit:
        fields += [
            f"{template.format(arrival, matched=matched)} AS {name}"
            for name, (_, template) in _AUDIT_FIELDS.items()
        ]
    return f"struct({', '.join(fields)})"


def is_open(scenario: str) -> str:
    """Check whether the scenario still has pending arrivals."""
    return f"(size({scenario}.pending) > 0)"


def pooled_pending_legs(scenario: str) -> str:
    """Return all pending legs into the next arrival's account (fan-in)."""
    return (
        f"filter({scenario}.pending, leg -> leg.dst_id = {scenario}.pending[0].dst_id)"
    )


def terminal_totals(scenario: str) -> str:
    """Return the totals of earlier terminals at the next arrival's account.

    A terminal is never consumed, and its total includes amounts carried over into it. A third
    arrival at an account can therefore double-count the first arrival's funds.
    """
    is_same_account = f"earlier.account_id = {scenario}.pending[0].dst_id"
    return f"filter({scenario}.arrivals, earlier -> earlier.terminal AND {is_same_account}).total"


def drop_replayed_legs(legs: str, recorded_legs: str) -> str:
    """Drop the legs of an arrival that the scenario has already recorded at a lower level.

    This is a multiset difference on sender, time and amount. Each recorded leg cancels one matching
    leg, so the n-th duplicate is kept if fewer than n were recorded.
    """
    is_duplicate = "other.src_id = leg.src_id AND other.deal_time = leg.deal_time AND other.deal_money = leg.deal_money"
    return f"""filter({legs}, (leg, place) ->
        size(filter({legs}, (other, other_place) -> other_place <= place AND {is_duplicate}))
        > size(filter({recorded_legs}, other -> {is_duplicate} AND other.level < {legs}[0].level))
    )"""


def next_arrival(scenario: str) -> str:
    """Build the first pending arrival of an open scenario.

    Pools its legs, carries over earlier terminal totals and drops replayed legs. Dropping a leg
    doesn't reduce `total`. `anchor_time`, the start of the window for onward transfers, is the time
    of the first remaining leg, or null if none remain.
    """
    pool_expr = f"struct({pooled_pending_legs(scenario)} AS legs, {terminal_totals(scenario)} AS stopped)"
    arrival_expr = f"""struct(
        pool.legs[0].level AS level,
        pool.legs[0].dst_id AS account_id,
        pool.legs AS legs,
        pool.stopped AS stopped,
        fresh AS kept,
        get(fresh, 0).deal_time AS anchor_time,
        {array_sum("pool.stopped", start=array_sum("pool.legs.deal_money"))} AS total
    )"""
    return let(
        "pool",
        pool_expr,
        let("fresh", drop_replayed_legs("pool.legs", f"{scenario}.legs"), arrival_expr),
    )


def known_reach_entries(scenario: str, limits: Limits) -> str:
    """Return the packed legs into the next arrival's account whose successors are known to be in the root's reach.

    Reachability is derived from links among the scenario's own legs. A leg's level is not enough,
    because a leg can be a candidate without being linked to the preceding legs.
    """
    scenario_transfers = f"transform(concat({scenario}.legs, {scenario}.pending), leg -> {packed('leg')})"
    is_linked = (
        f"exists(near, earlier -> {is_link_between('earlier', 'later', limits)})"
    )
    reachable_transfers = f"""aggregate(
        slice(used, 1, {limits.reach_hops}),
        slice(used, 1, 0),
        (near, unused) -> filter(used, (later, place) -> place = 0 OR {is_linked})
    )"""
    return let(
        "used",
        scenario_transfers,
        f"filter({reachable_transfers}, leg -> leg.dst_id = {scenario}.pending[0].dst_id)",
    )


def narrow_reach(root: str, reach: str, limits: Limits) -> str:
    """Return a root's sorted reach under `limits`, by breadth-first search of a `reach` computed under looser limits."""
    is_linked = f"exists(walk.frontier, earlier -> {is_link_between('earlier', 'later', limits)})"
    initial_state = f"struct(array({root}) AS frontier, filter({reach}, leg -> leg = {root}) AS found, {reach} AS rest)"
    next_state = let(
        "met",
        f"filter(walk.rest, later -> {is_linked})",
        f"struct(met AS frontier, concat(walk.found, met) AS found, filter(walk.rest, later -> NOT {is_linked}) AS rest)",
    )
    return f"sort_array(aggregate(slice({reach}, 1, {limits.reach_hops}), {initial_state}, (walk, unused) -> {next_state}).found)"


def fork_scenario(
    scenario: str, arrival: str, has_candidates: str, combinations: str, audit: bool
) -> str:
    """Process an arrival and return one scenario per combination, or a single scenario if there are none."""
    matched = "coalesce(size(options) > 0, false)"
    new_records = f"array({arrival_record(arrival, has_candidates, matched, audit)})"
    if not audit:
        new_records = f"filter({new_records}, entry -> entry.terminal)"
    base_scenario = f"""struct(
        {scenario}.choices AS choices,
        filter({scenario}.pending, leg -> leg.dst_id != {arrival}.account_id) AS pending,
        concat({scenario}.legs, transform({arrival}.kept, leg -> {to_leg("leg", f"{arrival}.level")})) AS legs,
        concat({scenario}.arrivals, {new_records}) AS arrivals
    )"""
    new_pending_legs = (
        f"transform(members, member -> {to_leg('member', f'{arrival}.level + 1')})"
    )
    branches = f"""transform(options, (members, choice) -> struct(
        concat(settled.choices, array(choice)) AS choices,
        concat(settled.pending, {new_pending_legs}) AS pending,
        settled.legs AS legs,
        settled.arrivals AS arrivals
    ))"""
    return let(
        "options",
        combinations,
        let("settled", base_scenario, f"if({matched}, {branches}, array(settled))"),
    )


def has_open_scenario(scenarios: str) -> str:
    """Check whether any scenario in the array is open."""
    return f"exists({scenarios}, sibling -> {is_open('sibling')})"


def advance_scenario(
    scenario: str,
    reach: str,
    limits: Limits,
    max_steps: int,
    max_scenarios: int,
    audit: bool,
) -> str:
    """Advance `scenario` by up to roughly `max_steps` arrivals and return the resulting scenarios, ordered by `choices`.

    `reach` is the root's reach as a sorted array. Expansion stops once there are more than
    `max_scenarios` scenarios, to keep rows small. The caller resumes those that are still open.
    """
    # Most arrivals are terminals, which can skip the search.
    combinations = f"if(size(candidates) = 0, NULL, {first_combinations_in_band('candidates', 'arrived.total', limits)})"
    step_expr = let(
        "arrived",
        next_arrival("current"),
        let(
            "candidates",
            f"filter({reach}, onward -> {is_candidate('onward', 'arrived', limits)})",
            fork_scenario(
                "current", "arrived", "size(candidates) > 0", combinations, audit
            ),
        ),
    )
    return repeat_while(
        "family",
        start=f"array({scenario})",
        condition=f"size(family) <= {max_scenarios} AND {has_open_scenario('family')}",
        step=f"flatten(transform(family, current -> if({is_open('current')}, {step_expr}, array(current))))",
        most_steps=max_steps,
    )
