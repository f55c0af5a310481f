"""Single-hop split matching: find the transfers whose sum matches another transfer's amount."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgertrail.frames import join_on_keys, union_all
from ledgertrail.functions.rules import (
    is_above_floor,
    is_candidate,
    is_link,
    exceeds_floor_and_share,
    is_below_upper_bound,
)
from ledgertrail.functions.scenario import root_arrival
from ledgertrail.functions.transfer import next_transfer_columns, unpack_transfer
from ledgertrail.limits import Limits
from ledgertrail.operators.amounts import drop_invalid_amounts
from ledgertrail.operators.chains import onward_reach
from ledgertrail.operators.combinations import CombinationSearch
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.link_plan import Budget, LinkPlan
from ledgertrail.operators.onward import OnwardSearch
from ledgertrail.operators.reach import materialize_reach
from ledgertrail.operators.running import number_rows
from ledgertrail.operators.skew import join_evenly
from ledgertrail.operators.window_join import join_within_window
from ledgertrail.scratch import checkpoint, save


def first_hop_candidates(graph: TransferGraph) -> DataFrame:
    """Return the transfers that the trace considers at each root's receiver, numbered in tracing order."""
    numbered = number_rows(
        _find_first_hop(graph), ["arrival"], ["candidate"], "candidate_no"
    )
    return numbered.selectExpr(
        *unpack_transfer("arrival"), "candidate_no", *next_transfer_columns("candidate")
    )


def first_hop_combinations(
    graph: TransferGraph, budget: Budget = Budget()
) -> DataFrame:
    """Return the members of the combinations that the trace follows at each root's receiver.

    A hub's inflows are never paired with all of its outflows. Each inflow scans a shared index of
    the outflows only as far as needed.
    """
    plan = LinkPlan(graph.large_only, budget)
    limits = graph.limits
    below_upper_bound = is_below_upper_bound(
        "next.deal_money", "transfer.deal_money", limits
    )
    boundary_pairs = plan.near_links.frame.where(
        f"NOT {is_link(limits)} AND {below_upper_bound}"
    )
    reach = materialize_reach(
        plan, save(boundary_pairs.selectExpr("transfer AS root").distinct())
    )
    candidates = _filter_under_band_high(
        _candidates_within(plan.graph, plan.links, boundary_pairs, reach.legs), limits
    )
    lookup_root_dfs = [] if reach.unlisted is None else [reach.unlisted.frame]
    if plan.hubs is not None:
        lookup_root_dfs.append(
            plan.marking_hubs(plan.graph.packed("root"), "root")
            .where("into_hub")
            .select("root")
        )
    lookup_results = []
    if lookup_root_dfs:
        roots = save(union_all(lookup_root_dfs))
        lookup_results.append(OnwardSearch(plan).first_for_roots(roots.frame))
        candidates = join_evenly(
            candidates, roots.renamed(root="arrival"), "arrival", how="anti"
        )
    members = _explode_members(
        union_all([CombinationSearch(limits).first(candidates), *lookup_results])
    )
    return members.selectExpr(
        *unpack_transfer("arrival"),
        "combination_no",
        "member_no",
        *next_transfer_columns("member"),
    )


def amount_combinations(graph: TransferGraph) -> DataFrame:
    """Return every combination at each root's receiver as candidate `positions`, ignoring the `combine_count` cap."""
    matches = CombinationSearch(graph.limits).every(_find_first_hop(graph.large_only))
    return matches.selectExpr(
        *unpack_transfer("arrival"), "combination_no", "positions", "total"
    )


def funding_combinations(graph: TransferGraph) -> DataFrame:
    """Search one hop backwards: return the first combinations of earlier inflows matching each payment above the floor."""
    limits = graph.limits
    inflows = graph.packed("transfer").where(
        is_above_floor("transfer.deal_money", limits)
    )
    payments = graph.packed("next").where(is_above_floor("next.deal_money", limits))
    funders = (
        join_within_window(inflows, payments, limits.window_seconds)
        .selectExpr(
            "next AS arrival", "next.deal_money AS target", "transfer AS candidate"
        )
        .where(exceeds_floor_and_share("candidate.deal_money", "target", limits))
    )
    return _explode_members(
        CombinationSearch(limits).first(_filter_under_band_high(funders, limits))
    ).selectExpr(
        *unpack_transfer("arrival"),
        "combination_no",
        "member_no",
        "member.src_id AS funder_id",
        "member.deal_time AS funder_time",
        "member.deal_money AS funder_money",
    )


def find_forwarded_transfers(links: DataFrame, limits: Limits) -> DataFrame:
    """Return the transfers for which a subset of at most `combine_num` successors has a sum within the band."""
    matches = CombinationSearch(replace(limits, combine_count=1)).first(
        _filter_under_band_high(_pairs_to_candidates(links), limits)
    )
    return matches.where("size(combinations) > 0").selectExpr(
        *unpack_transfer("arrival")
    )


def earliest_matches(links: DataFrame, limits: Limits) -> DataFrame:
    """Return each forwarded transfer with its earliest completion time (`completed_at`) and its `fewest_members`."""
    matches = CombinationSearch(limits).earliest(
        _filter_under_band_high(_pairs_to_candidates(links), limits)
    )
    return matches.selectExpr(
        *unpack_transfer("arrival"), "completed_at", "fewest_members"
    )


def closest_combinations(graph: TransferGraph) -> DataFrame:
    """For each forwarded transfer, return the successors whose sum is closest to its amount, one row per successor.

    A gap that overflows 64 bits is null. Transfers selected by `amounts.select_invalid_amounts` are reported and dropped.
    """
    valid_graph = TransferGraph(
        drop_invalid_amounts(graph.large_only.transfers), graph.limits
    )
    best = CombinationSearch(graph.limits).closest(
        _filter_under_band_high(_pairs_to_candidates(valid_graph.links), graph.limits)
    )
    return best.selectExpr(
        "arrival", "gap_cents", "posexplode(members) AS (member_no, member)"
    ).selectExpr(
        *unpack_transfer("arrival"),
        "member_no",
        *next_transfer_columns("member"),
        "try_cast(gap_cents AS BIGINT) AS gap_cents",
    )


def _find_first_hop(graph: TransferGraph) -> DataFrame:
    boundary_pairs = graph.near_links.frame.where(f"NOT {is_link(graph.limits)}")
    reach = onward_reach(graph, boundary_pairs.select("transfer.*"))
    return _candidates_within(
        graph,
        graph.links.where(f"{graph.limits.reach_hops} > 0"),
        boundary_pairs,
        reach,
    )


def _candidates_within(
    graph: TransferGraph, links: DataFrame, boundary_pairs: DataFrame, reach: DataFrame
) -> DataFrame:
    """Return the roots' candidates. Successors are always in `reach`, so only boundary pairs are checked against it."""
    reachable_pairs = reach.selectExpr("root AS transfer", "leg AS next")
    self_pairs = graph.packed("transfer").selectExpr("transfer", "transfer AS next")
    pairs = [
        links,
        checkpoint(
            join_on_keys(
                boundary_pairs, reachable_pairs, "transfer", "next", how="semi"
            )
        ),
        self_pairs.where(is_candidate("next", root_arrival("transfer"), graph.limits)),
    ]
    return _pairs_to_candidates(union_all(pairs))


def _pairs_to_candidates(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "transfer AS arrival", "transfer.deal_money AS target", "next AS candidate"
    )


def _filter_under_band_high(candidates: DataFrame, limits: Limits) -> DataFrame:
    return candidates.where(
        is_below_upper_bound("candidate.deal_money", "target", limits)
    )


def _explode_members(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "arrival", "posexplode(combinations) AS (combination_no, members)"
    ).selectExpr(
        "arrival", "combination_no", "posexplode(members) AS (member_no, member)"
    )
