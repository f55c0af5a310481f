"""Expected results for the built-in plans, computed in pure Python without SQL."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq

from ledgertrail.limits import DEFAULT_LIMITS as LIMITS
from ledgertrail.sources.tables import table_path
from tests.support import brute_force
from tests.support.brute_force import (
    Transfer,
    compute_hop_distances,
    sort_distinct_transfers,
    get_scenario_legs,
)
from tests.support.ledgers import to_naive_utc
from tests.support.results import normalize_value


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def _make_transfer(src, dst, time, amount):
    if None in (src, dst, time, amount) or not math.isfinite(amount):
        return None
    return Transfer(src, dst, math.floor(time), amount)


def _total_amount(transfers):
    return sum(transfer.money for transfer in transfers)


def _day(transfer):
    return to_naive_utc(transfer.time).date()


def _follows_within_window(earlier, later):
    return (
        earlier.dst == later.src
        and 0 < later.time - earlier.time < LIMITS.window_seconds
    )


def _within_tolerance(amount, target):
    return target * LIMITS.min_scale < amount < target * LIMITS.max_scale


def _scenario_depth(steps):
    return get_scenario_legs(steps)[-1][0]


def _downstream_legs(steps):
    return {leg for level, leg in get_scenario_legs(steps) if level}


class ExpectedResults:
    """Compute expected rows from a directory of small tables, with one method named after each plan."""

    def __init__(self, folder):
        def read_table(name):
            return normalize_value(pq.read_table(table_path(folder, name)).to_pylist())

        self._rows = read_table("transfers")
        self._disputes = read_table("disputes")
        self._registry = read_table("account_registry")
        self._listings = {
            row[:2] for row in read_table("watchlist") if row[1] is not None
        }
        self._bookings = dict(
            group_by_key(
                (_make_transfer(*row[:4]), row)
                for row in self._rows
                if _make_transfer(*row[:4])
            )
        )
        self._onward = brute_force.find_successors(self._bookings, LIMITS)
        self._reach = {
            root: compute_hop_distances(root, self._onward, LIMITS.reach_hops)
            for root in self._onward
        }
        self._scenarios = brute_force.enumerate_scenarios(self._onward, LIMITS)

    def distinct_transfers(self):
        for transfer, rows in self._bookings.items():
            yield *transfer, len(rows), min(row[5] for row in rows), max(
                row[5] for row in rows
            )

    def pass_through_accounts(self):
        for account, received in group_by_key(
            (t.dst, t) for t in self._onward if t.money > LIMITS.min_money
        ):
            forwarded = [
                t
                for t in received
                if brute_force.find_matching_sets(self._onward[t], t.money, LIMITS)
            ]
            totals = (
                len(received),
                _total_amount(received),
                len(forwarded),
                _total_amount(forwarded),
            )
            yield account, *totals, _total_amount(forwarded) / _total_amount(received)

    def accounts(self):
        for account, transfers in group_by_key(
            (endpoint, t) for t in self._onward for endpoint in {t.src, t.dst}
        ):
            sent_count = sum(t.src == account for t in transfers)
            received_count = sum(t.dst == account for t in transfers)
            yield account, sent_count, received_count, transfers[0].time, transfers[
                -1
            ].time

    def root_subgraphs(self):
        return ((*root, *leg, hops) for root, leg, hops in self._reached())

    def root_adjacency(self):
        for (root, account), legs in group_by_key(
            ((root, leg.src), leg) for root, leg, _ in self._reached()
        ):
            yield *root, account, tuple(
                leg[1:] for leg in sort_distinct_transfers(legs)
            ), len(legs)

    def onward_candidates(self):
        for root, reachable in self._reach.items():
            for candidate_no, candidate in enumerate(
                brute_force.find_candidates(*root[1:], reachable, LIMITS)
            ):
                yield *root, candidate_no, *candidate[1:]

    def scenario_legs(self):
        for root, scenarios in self._scenarios.items():
            for scenario_no, steps in enumerate(scenarios):
                yield from (
                    (*root, scenario_no, leg_no, level, *leg)
                    for leg_no, (level, leg) in enumerate(get_scenario_legs(steps))
                )

    def scenario_counts(self):
        for root, scenarios in self._scenarios.items():
            depths = list(map(_scenario_depth, scenarios))
            yield *root, len(scenarios), len(
                set(map(get_scenario_legs, scenarios))
            ), min(depths), max(depths)

    def scenario_depths(self):
        depths = {
            root: list(map(_scenario_depth, scenarios))
            for root, scenarios in self._scenarios.items()
        }
        for (day, depth), roots in group_by_key(
            ((_day(root), depth), root) for root in depths for depth in depths[root]
        ):
            roots_at_max_depth = {root for root in roots if max(depths[root]) == depth}
            yield day, depth, len(roots), len(roots_at_max_depth), _total_amount(
                roots_at_max_depth
            )

    def terminal_arrivals(self):
        return (
            (*key, step.kept[0].time, step.total)
            for key, step in self._turns()
            if step.terminal
        )

    def unexplained_arrivals(self):
        for key, step in self._turns():
            if step.kept and not step.terminal and not step.matched:
                yield *key, step.kept[0].time, step.total

    def carry_terminal_funds(self):
        for key, step in self._turns():
            if step.carried:
                yield *key, len(step.carried), _total_amount(step.pooled), sum(
                    step.carried
                ), step.total

    def drop_replayed_legs(self):
        for key, step in self._turns():
            if step.kept != step.pooled:
                yield *key, len(step.pooled) - len(step.kept), len(
                    step.kept
                ), step.total

    def merge_arrivals(self):
        for key, step in self._turns():
            if len(legs := step.pooled) > 1:
                yield *key, len(legs), len({leg.src for leg in legs}), _total_amount(
                    legs
                ), legs[0].time

    def fund_destinations(self):
        for root, scenarios in self._scenarios.items():
            destinations = group_by_key(
                (account, _total_amount(leg for leg in legs if leg.dst == account))
                for legs in map(_downstream_legs, scenarios)
                for account in {leg.dst for leg in legs} - {leg.src for leg in legs}
            )
            yield from (
                (*root, account, len(sums), len(scenarios), min(sums), max(sums))
                for account, sums in destinations
            )

    def leg_support(self):
        for root, scenarios in self._scenarios.items():
            for leg, levels in group_by_key(
                (leg, level)
                for steps in scenarios
                for level, leg in get_scenario_legs(steps)
                if level
            ):
                support_count = sum(
                    leg in _downstream_legs(steps) for steps in scenarios
                )
                yield *root, *leg, min(levels), support_count, support_count / len(
                    scenarios
                )

    def origin_transfers(self):
        downstream = {
            root: set().union(*map(_downstream_legs, scenarios))
            for root, scenarios in self._scenarios.items()
        }
        for root in set(downstream).difference(*downstream.values()):
            if legs := sort_distinct_transfers(downstream[root]):
                max_depth = max(map(_scenario_depth, self._scenarios[root]))
                yield *root, len(legs), len({leg.dst for leg in legs}), max_depth, legs[
                    -1
                ].time

    def trace_between_holders(self):
        def format_leg(level, leg):
            amount = f"{leg.money / 1e7}E7" if leg.money >= 1e7 else leg.money
            return f"({level},{leg.src},{leg.dst},{leg.time * 1000},{amount})"

        get_holder = {row[0]: row[1] for row in self._registry}.get
        holder_transfers = [
            _make_transfer(get_holder(t.src), get_holder(t.dst), t.time, t.money)
            for t in self._onward
        ]
        for root, scenarios in brute_force.enumerate_scenarios(
            [t for t in holder_transfers if t and t.src != t.dst], LIMITS
        ).items():
            for steps in scenarios:
                legs = ", ".join(format_leg(*leg) for leg in get_scenario_legs(steps))
                yield root.src, root.dst, str(to_naive_utc(root.time)), root.money, len(
                    scenarios
                ), _scenario_depth(steps), f"List({legs})"

    def trace_disputed_transfers(self):
        legs_by_root = dict(
            group_by_key((row[:4], row[4:]) for row in self.scenario_legs())
        )
        return (
            (row[0], *leg)
            for row in self._disputes
            for leg in legs_by_root.get(_make_transfer(*row[1:5]), [])
        )

    def unmatched_disputes(self):
        for row in self._disputes:
            if _make_transfer(*row[1:5]) not in self._onward:
                yield *row[:5], "incomplete" if None in row[:5] else "unknown"

    def converging_disputes(self):
        disputed = {_make_transfer(*row[1:5]) for row in self._disputes}
        for account, paths in group_by_key(
            (leg.dst, (hops, root))
            for root, leg, hops in self._reached()
            if root in disputed
        ):
            roots = {root for _, root in paths}
            if len(senders := {root.src for root in roots}) > 1:
                yield account, len(senders), len(roots), _total_amount(roots), min(
                    paths
                )[0] + 1

    def upstream_sources(self):
        for (account, source), paths in group_by_key(
            ((leg.dst, root.src), (hops, root)) for root, leg, hops in self._reached()
        ):
            if self._cases(account):
                roots = {root for _, root in paths}
                yield account, source, min(paths)[0] + 1, len(roots), _total_amount(
                    roots
                )

    def watchlist_connections(self):
        connections = group_by_key(
            ((src_case, dst_case), (hops, root, leg.time))
            for root, leg, hops in self._reached()
            for src_case in self._cases(root.src)
            for dst_case in self._cases(leg.dst) - {src_case}
        )
        for cases, paths in connections:
            hops, roots, times = zip(*paths)
            yield *cases, min(hops) + 1, len(set(roots)), min(times)

    def case_reach(self):
        grouped_paths = group_by_key(
            ((case, leg.dst), (hops + 1, leg.time))
            for root in self._onward
            for case in self._cases(root.src)
            for leg, hops in compute_hop_distances(root, self._onward).items()
        )
        return ((*key, *map(min, zip(*paths))) for key, paths in grouped_paths)

    def tainted_shares(self):
        shares = {}
        for transfer in (t for t in self._onward if t.money > 0):
            sources = [source for source in shares if transfer in self._onward[source]]
            weighted_share = (
                fmean([shares[t] for t in sources], [t.money for t in sources])
                if sources
                else 0.0
            )
            shares[transfer] = 1.0 if self._cases(transfer.src) else weighted_share
        return (
            (*transfer, share, share * transfer.money)
            for transfer, share in shares.items()
            if share
        )

    def scatter_gather(self):
        successors = self._onward
        for (root, collector), gather_legs in group_by_key(
            ((a, c.dst), c)
            for a in successors
            for b in successors[a]
            for c in successors[b]
        ):
            if len(intermediaries := {leg.src for leg in gather_legs}) > 1:
                yield *root, collector, len(intermediaries), _total_amount(
                    set(gather_legs)
                ), max(leg.time for leg in gather_legs)

    def splits_below_floor(self):
        for root in self._onward:
            splits = [
                t
                for t in self._onward
                if _follows_within_window(root, t) and 0 < t.money <= 1000
            ]
            if (
                root.money > 1000
                and len(splits) > 1
                and _within_tolerance(_total_amount(splits), root.money)
            ):
                yield *root, len(splits), _total_amount(splits), len(
                    {split.dst for split in splits}
                )

    def recurring_routes(self):
        for route, pairs in group_by_key(
            ((a.src, b.src, b.dst), (a, b)) for a, b in self._relays()
        ):
            inflows, outflows = (sort_distinct_transfers(legs) for legs in zip(*pairs))
            if len(days := set(map(_day, inflows))) > 1:
                yield *route, len(days), len(pairs), _total_amount(outflows), inflows[
                    0
                ].time, outflows[-1].time

    def bank_corridors(self):
        banks = defaultdict(
            lambda: "unknown",
            {row[0]: row[2] for row in self._registry if row[2] is not None},
        )
        for corridor, outflows in group_by_key(
            ((banks[a.src], banks[b.src], banks[b.dst]), b) for a, b in self._relays()
        ):
            yield *corridor, len(outflows), len(
                {outflow.src for outflow in outflows}
            ), _total_amount(set(outflows))

    def longest_chains(self):
        downstream_lengths, upstream_lengths = {}, {}
        for transfer in reversed(self._onward):
            downstream_lengths[transfer] = 1 + max(
                map(downstream_lengths.get, self._onward[transfer]), default=0
            )
        for transfer in self._onward:
            upstream_lengths[transfer] = 1 + max(
                (
                    upstream_lengths[t]
                    for t in upstream_lengths
                    if transfer in self._onward[t]
                ),
                default=0,
            )
            yield *transfer, downstream_lengths[transfer], upstream_lengths[
                transfer
            ], max(t.time for t in compute_hop_distances(transfer, self._onward))

    def funding_combinations(self):
        for payment in (t for t in self._onward if t.money > 1000):
            min_amount = max(1000, payment.money * LIMITS.single_scale)
            inflows = [
                t
                for t in self._onward
                if _follows_within_window(t, payment) and t.money > min_amount
            ]
            for combination_no, members in enumerate(
                brute_force.find_matching_sets(inflows, payment.money, LIMITS)[:3]
            ):
                yield from (
                    (*payment, combination_no, i, t.src, t.time, t.money)
                    for i, t in enumerate(members)
                )

    def partition_quality(self):
        for day, rows in group_by_key((row[4], row[:4]) for row in self._rows):
            null_count, valid_transfers = sum(None in row for row in rows), [
                _make_transfer(*row) for row in rows if _make_transfer(*row)
            ]
            quality_flags = [
                (
                    min(self._partitions(t)) < day,
                    int(f"{_day(t):%Y%m%d}") < day,
                    t.src == t.dst,
                    t.money <= 0,
                )
                for t in set(valid_transfers)
            ]
            counts = (
                len(rows),
                null_count,
                len(rows) - null_count - len(valid_transfers),
                len(quality_flags),
                len(valid_transfers) - len(quality_flags),
            )
            yield day, *counts, *(
                sum(flags[i] for flags in quality_flags) for i in range(4)
            )

    def daily_cut_losses(self):
        for day, links in group_by_key(
            (_day(a), (a, b)) for a in self._onward for b in self._onward[a]
        ):
            cross_partition = [
                (a, b)
                for a, b in links
                if not self._partitions(a) & self._partitions(b)
            ]
            overnight_count = sum(_day(b) > day for _, b in cross_partition)
            disconnected = {
                a
                for a, _ in cross_partition
                if all((a, b) in cross_partition for b in self._onward[a])
            }
            yield day, len(links), overnight_count, len(
                cross_partition
            ) - overnight_count, len(disconnected)

    def _reached(self):
        return (
            (root, leg, hops)
            for root, reachable in self._reach.items()
            for leg, hops in reachable.items()
        )

    def _turns(self):
        for root, scenarios in self._scenarios.items():
            for scenario_no, steps in enumerate(scenarios):
                yield from (
                    ((*root, scenario_no, step.level, step.account), step)
                    for step in steps
                )

    def _relays(self):
        pairs = (
            (a, b)
            for a in self._onward
            for b in self._onward
            if _follows_within_window(a, b)
        )
        return (
            (a, b)
            for a, b in pairs
            if b.money > 1000 and _within_tolerance(b.money, a.money)
        )

    def _cases(self, account):
        return {
            case for case, listed_account in self._listings if listed_account == account
        }

    def _partitions(self, transfer):
        return {row[4] for row in self._bookings[transfer]}
