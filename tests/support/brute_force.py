"""Brute-force reference implementations on plain tuples. Only practical for a few hundred transfers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from functools import reduce
from itertools import accumulate, combinations
from operator import add
from typing import NamedTuple


class Transfer(NamedTuple):
    src: int
    dst: int
    time: int
    money: float


def sort_distinct_transfers(transfers):
    return sorted(
        {Transfer(*transfer) for transfer in transfers},
        key=lambda t: (t.time, t.src, t.dst, t.money),
    )


def find_successors(transfers, limits):
    """Map each transfer to its successors within the time window and amount limits."""
    sorted_transfers = sort_distinct_transfers(transfers)
    return {
        a: [
            b
            for b in sorted_transfers
            if b.src == a.dst
            and 0 < b.time - a.time < limits.window_seconds
            and b.money > max(limits.min_money, a.money * limits.single_scale)
        ]
        for a in sorted_transfers
    }


def find_matching_sets(candidates, target, limits, extend_matches=False):
    """Return the candidate subsets that sum to `target` within tolerance, in lexicographic index order."""
    matches = []
    for size in range(1, min(limits.combine_num, len(candidates)) + 1):
        for indices in combinations(range(len(candidates)), size):
            prefix_sums = accumulate(candidates[i].money for i in indices)
            *prefix_matches, is_match = (
                target * limits.min_scale < total < target * limits.max_scale
                for total in prefix_sums
            )
            if is_match and (extend_matches or not any(prefix_matches)):
                matches.append(indices)
    return [[candidates[i] for i in indices] for indices in sorted(matches)]


class TraceStep(NamedTuple):
    """The funds and matching outcome recorded when an arrival at an account is processed."""

    level: int
    account: int
    pooled: list[Transfer]
    kept: list[Transfer]
    carried: list[float]
    total: float
    terminal: bool
    matched: bool


def compute_hop_distances(root, successors, max_hops=math.inf):
    """Map each transfer reachable from `root`, including `root`, to its minimum hop count."""
    hops, queue = {root: 0}, [root]
    for transfer in queue:
        unvisited = [
            successor
            for successor in successors[transfer]
            if successor not in hops and hops[transfer] < max_hops
        ]
        hops |= dict.fromkeys(unvisited, hops[transfer] + 1)
        queue += unvisited
    return hops


def find_candidates(account, time, total, reachable, limits):
    return [
        transfer
        for transfer in sort_distinct_transfers(reachable)
        if transfer.src == account
        and 0 <= transfer.time - time <= limits.window_seconds
        and transfer.money >= max(limits.min_money, total * limits.single_scale)
    ]


def enumerate_scenarios(transfers, limits):
    """Map each root transfer to its scenarios, each represented as a list of trace steps."""
    successors = find_successors(transfers, limits)
    return {
        root: list(
            _enumerate_completions(
                {root.dst: (0, [root])},
                [],
                compute_hop_distances(root, successors, limits.reach_hops),
                limits,
            )
        )
        for root in successors
    }


def get_scenario_legs(steps):
    return tuple((step.level, leg) for step in steps for leg in step.kept)


def scenario_rows(transfers, limits):
    """Return one row per scenario: the root's four fields, the scenario number, and legs as `(level, *transfer)`."""
    return [
        (
            *root,
            scenario_no,
            tuple((level, *leg) for level, leg in get_scenario_legs(steps)),
        )
        for root, scenarios in enumerate_scenarios(transfers, limits).items()
        for scenario_no, steps in enumerate(scenarios)
    ]


def _enumerate_completions(pending, steps, reachable, limits):
    if not pending:
        yield steps
        return
    (account, (level, pooled_legs)), *remaining = pending.items()
    carried_amounts = [
        step.total for step in steps if step.terminal and step.account == account
    ]
    total = reduce(add, [leg.money for leg in pooled_legs] + carried_amounts)
    used_counts = Counter(
        leg._replace(dst=account)
        for leg_level, leg in get_scenario_legs(steps)
        if leg_level < level
    )
    new_legs = [
        leg
        for i, leg in enumerate(pooled_legs)
        if pooled_legs[:i].count(leg) >= used_counts[leg]
    ]
    candidates = (
        find_candidates(account, new_legs[0].time, total, reachable, limits)
        if new_legs
        else []
    )
    matches = find_matching_sets(candidates, total, limits)[: limits.combine_count]
    step = TraceStep(
        level,
        account,
        pooled_legs,
        new_legs,
        carried_amounts,
        total,
        bool(new_legs and not candidates),
        bool(matches),
    )
    for members in matches or [[]]:
        next_pending = dict(remaining)
        for member in members:
            arrival_level, arrival_legs = next_pending.get(member.dst, (level + 1, []))
            next_pending[member.dst] = (arrival_level, [*arrival_legs, member])
        yield from _enumerate_completions(
            next_pending, [*steps, step], reachable, limits
        )


def find_earliest_matches(transfers, limits):
    """Return each matched transfer's four fields, earliest match completion time and minimum match size."""
    matches_by_transfer = {
        a: find_matching_sets(successors, a.money, limits, True)
        for a, successors in find_successors(transfers, limits).items()
    }
    return [
        (*a, min(match[-1].time for match in matches), min(map(len, matches)))
        for a, matches in matches_by_transfer.items()
        if matches
    ]


def fifo_rows(transfers):
    """Allocate inflows to outflows by replaying each account's history with a FIFO queue of unspent inflows."""
    events = defaultdict(list)
    for transfer in sort_distinct_transfers(transfers):
        if transfer.src != transfer.dst and round(transfer.money * 100) > 0:
            events[transfer.dst].append(
                (transfer.time, False, transfer.src, transfer.money, transfer)
            )
            events[transfer.src].append(
                (transfer.time, True, transfer.dst, transfer.money, transfer)
            )
    rows = []
    for history in events.values():
        unspent = deque()
        for _, is_outflow, _, amount, transfer in sorted(history):
            cents = round(amount * 100)
            if not is_outflow:
                unspent.append((transfer, cents))
            while is_outflow and cents and unspent:
                inflow, available = unspent.popleft()
                allocated = min(available, cents)
                rows.append((*inflow, *transfer[1:], allocated))
                cents -= allocated
                if available > allocated:
                    unspent.appendleft((inflow, available - allocated))
    return rows


def compute_reachability(edges):
    """Map each vertex to the set of vertices reachable from it, including itself."""
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    reachable = {}
    for vertex in {endpoint for edge in edges for endpoint in edge}:
        seen, frontier = set(), {vertex}
        while frontier:
            seen |= frontier
            frontier = {
                target for source in frontier for target in successors[source]
            } - seen
        reachable[vertex] = seen
    return reachable


def modularity(edges, community_by_vertex):
    volumes = Counter(
        community_by_vertex[endpoint] for edge in edges for endpoint in edge
    )
    internal_edge_count = sum(
        community_by_vertex[source] == community_by_vertex[target]
        for source, target in edges
    )
    return internal_edge_count / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def roc_auc(labelled_scores):
    """Return the probability that a positive example scores higher than a negative one, counting ties as half."""
    positive = [score for label, score in labelled_scores if label]
    negative = [score for label, score in labelled_scores if not label]
    return sum((a > b) + (a == b) / 2 for a in positive for b in negative) / (
        len(positive) * len(negative)
    )
