"""Two ways to query a root's reach: materialize it when that is cheap, or search a single account on demand.

An account's outgoing transfer is in the reach if and only if it is the root or follows an *entry*:
a transfer into that account which is fewer than `reach_hops` links from the root.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, union_all
from ledgertrail.functions.clock import seconds_between, add_seconds
from ledgertrail.functions.rules import is_above_floor, is_link_between
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.link_plan import LinkPlan
from ledgertrail.operators.skew import join_evenly, look_up, prefilter_by_keys
from ledgertrail.scratch import (
    SavedResult,
    checkpoint,
    save,
    save_table,
    repartition_across_cores,
)

# Identifies a time slice of an account's outflows (`forward`) or inflows. Its width is a power of the factor below.
_SLICE_KEY = ["forward", "account_id", "width", "slice"]
_SLICE_WIDTH_FACTOR = 16


@dataclass(frozen=True)
class MaterializedReach:
    """The reach of every root that was cheap enough to materialize.

    Attributes:
        legs: each `root` with every reachable `leg`, once per distinct path length.
        unlisted: each `root` omitted from `legs` because its traversal was abandoned, or None if there are none.
    """

    legs: DataFrame
    unlisted: SavedResult | None


def materialize_reach(plan: LinkPlan, roots: SavedResult) -> MaterializedReach:
    """Traverse the links from each distinct packed `root`, within the plan's budget.

    The size of each hop is known before it runs. If it exceeds the budget, as when many inflows
    lead to one sweep that fans out, roots above the per-transfer budget are skipped. Roots that
    reach a hub are skipped too. No hop therefore averages more than a few rows per root.
    """
    budget = plan.budget
    max_hops = plan.limits.reach_hops
    follower_counts = SavedResult(
        plan.offers.frame.selectExpr("transfer AS next", "followers"),
        plan.offers.figures,
    )
    links = plan.marking_hubs(
        join_evenly(plan.links, follower_counts, "next", how="left"), "next"
    )
    links = links if follower_counts.is_small else checkpoint(links)
    reached = join_evenly(
        links.withColumnsRenamed({"transfer": "root", "next": "leg"}),
        roots,
        "root",
        how="semi",
    )
    hops, skipped_roots = [], []
    while len(hops) + 1 < max_hops:
        frontier = save(
            reached, ahead="coalesce(sum(followers), 0)", at_hubs="count_if(into_hub)"
        )
        reached = frontier.frame
        over_budget = frontier.figures["ahead"] > budget.rows_for(roots.rows)
        if over_budget or frontier.figures["at_hubs"]:
            is_costly = f"bool_or(into_hub) OR {over_budget} AND sum(followers) > {budget.rows_per_transfer}"
            skipped_roots.append(
                save(
                    aggregate(reached, ["root"], costly=is_costly)
                    .where("costly")
                    .select("root")
                )
            )
            frontier = save(
                join_evenly(reached, skipped_roots[-1], "root", how="anti"),
                ahead="sum(followers)",
            )
        if not frontier.figures["ahead"]:
            break
        hops.append(frontier.frame)
        expandable = frontier.frame.where("followers > 0").selectExpr(
            "root", "leg AS transfer"
        )
        next_links = look_up(
            links, SavedResult(expandable, frontier.figures), "transfer"
        )
        reached = aggregate(
            next_links,
            ["root", "next AS leg"],
            followers="max(followers)",
            into_hub="max(into_hub)",
        )
    legs = union_all([*hops, reached]).select("root", "leg")
    if not any(part.rows for part in skipped_roots):
        return MaterializedReach(legs, None)
    unlisted = save(union_all(part.frame for part in skipped_roots))
    return MaterializedReach(join_evenly(legs, unlisted, "root", how="anti"), unlisted)


class EntrySearch:
    """Finds the entries of individual accounts with a bidirectional search.

    One side searches forward from the root and the other backward from the account. Each step
    expands the side with fewer neighbours in the remaining time range, and the frontiers are joined
    to find where they meet. A single hub or fan-out on the path is thus crossed without being
    materialized. If there are two, the relevant time range of the smaller one is materialized.
    """

    def __init__(self, graph: TransferGraph):
        self._graph, self._limits = graph, graph.limits
        powers = range(
            math.ceil(math.log(graph.limits.window_seconds, _SLICE_WIDTH_FACTOR))
        )
        self._widths = (
            f"array({', '.join(f'{_SLICE_WIDTH_FACTOR**power}L' for power in powers)})"
        )

    def entries(self, queries: DataFrame) -> DataFrame:
        """Return, per `question`, the `entries` that determine which outflows in its window are in the reach.

        `queries` must be materialized. It has a unique `question` key, the packed `root`, the
        `account_id`, the window start `anchor_time`, and `before`, the exclusive upper bound on
        entry times. Queries without entries are omitted.
        """
        endpoints, matches = self._both_ends(queries), []
        while len(matches) < self._limits.reach_hops:
            frontier = save_table(
                endpoints.selectExpr(
                    "*", "if(forward, leg.dst_id, leg.src_id) AS account_id"
                )
            )
            matches.append(self._meetings(frontier))
            if (
                len(matches) == self._limits.reach_hops
                or (endpoints := self._step(frontier)) is None
            ):
                break
        return _drop_dominated_entries(union_all(matches))

    def _both_ends(self, queries: DataFrame) -> DataFrame:
        """Seed the frontiers with the root and three synthetic outflows.

        Every inflow relevant to the window links to at least one of these outflows.
        """
        synthetic_outflows = ", ".join(f"""struct(false AS forward, struct(
                least({add_seconds("anchor_time", seconds)}, before) AS deal_time,
                account_id AS src_id, account_id AS dst_id, double('infinity') AS deal_money
            ) AS leg)""" for seconds in (0, 1, self._limits.window_seconds))
        return queries.selectExpr(
            "question",
            "anchor_time",
            "root.deal_time AS after",
            "before",
            "if(false, root, NULL) AS entry",
            f"inline(array(struct(true AS forward, root AS leg), {synthetic_outflows}))",
        )

    def _meetings(self, frontier: SavedResult) -> DataFrame:
        forward = frontier.frame.where("forward").selectExpr(
            "question", "account_id", "leg AS reached"
        )
        backward = frontier.frame.where("NOT forward")
        pairs = join_evenly(
            backward, SavedResult(forward, frontier.figures), "question", "account_id"
        )
        linked = pairs.where(is_link_between("reached", "leg", self._limits))
        return linked.selectExpr(
            "question", "anchor_time", "coalesce(entry, reached) AS entry"
        )

    def _step(self, frontier: SavedResult) -> DataFrame | None:
        """Expand the cheaper side of each query by one hop.

        A query is finished once either side can't be expanded. Returns None when all are finished.
        """
        probes = self._with_slices(frontier.frame)
        neighbours = save(self._neighbours(save(probes.select(_SLICE_KEY).distinct())))
        slice_sizes = SavedResult(
            aggregate(neighbours.frame, _SLICE_KEY, cost="count(*)"), neighbours.figures
        )
        costs = aggregate(
            join_evenly(probes, slice_sizes, *_SLICE_KEY),
            ["question"],
            ahead="sum(cost) FILTER (WHERE forward)",
            behind="sum(cost) FILTER (WHERE NOT forward)",
        )
        directions = save(
            costs.selectExpr("question", "ahead <= behind AS forward").dropna()
        )
        if directions.rows == 0:
            return None
        is_successor = is_link_between("leg", "neighbour", self._limits)
        is_predecessor = is_link_between("neighbour", "leg", self._limits)
        passthrough_columns = ["question", "anchor_time", "after", "before", "forward"]
        active_probes = join_evenly(
            probes, directions, "question", "forward", how="semi"
        )
        expanded = (
            join_evenly(
                repartition_across_cores(
                    active_probes, frontier.rows, "question", "leg"
                ),
                neighbours,
                *_SLICE_KEY,
                keys_like=active_probes,
            )
            .where(
                f"if(forward, {is_successor}, {is_predecessor}) AND neighbour.deal_time > after AND neighbour.deal_time < before"
            )
            .selectExpr(
                *passthrough_columns,
                "if(forward, NULL, coalesce(entry, neighbour)) AS entry",
                "neighbour AS leg",
            )
        )
        unexpanded = join_evenly(
            frontier.frame, directions.renamed(forward="moves"), "question"
        ).where("forward != moves")
        return expanded.union(unexpanded.select(expanded.columns)).distinct()

    def _with_slices(self, frontier: DataFrame) -> DataFrame:
        """Explode each frontier row into the few time slices that tightly cover its neighbours' possible times."""
        leg_second = "unix_seconds(leg.deal_time)"
        max_wait = f"{self._limits.window_seconds - 1}L"
        first_second = f"greatest({leg_second} + if(forward, 1, -{max_wait}), unix_seconds(after) + 1)"
        last_second = f"least({leg_second} + if(forward, {max_wait}, -1), unix_seconds(before) - 1)"
        return (
            frontier.selectExpr(
                "*", f"{first_second} AS first", f"{last_second} AS last"
            )
            .where("first <= last")
            .selectExpr(
                "*",
                f"array_max(filter({self._widths}, seconds -> seconds <= last - first + 1)) AS width",
            )
            .selectExpr(
                "*",
                "explode(sequence(floor(first / width), floor(last / width))) AS slice",
            )
        )

    def _neighbours(self, slices: SavedResult) -> DataFrame:
        """Return the transfers in `slices`, filtering out other accounts before exploding to one row per width."""
        directed_transfers = (
            self._graph.packed("neighbour")
            .where(is_above_floor("neighbour.deal_money", self._limits))
            .selectExpr(
                "*",
                "stack(2, true, neighbour.src_id, false, neighbour.dst_id) AS (forward, account_id)",
            )
        )
        sliced = (
            prefilter_by_keys(directed_transfers, slices, "forward", "account_id")
            .selectExpr("*", f"explode({self._widths}) AS width")
            .selectExpr(
                "*", "floor(unix_seconds(neighbour.deal_time) / width) AS slice"
            )
        )
        return join_evenly(sliced, slices, *_SLICE_KEY, how="semi")


def _drop_dominated_entries(entries: DataFrame) -> DataFrame:
    """Collect each query's entries, dropping any with an equal or smaller entry between it and the anchor."""
    per_second = aggregate(
        entries,
        ["question", f"{seconds_between('anchor_time', 'entry.deal_time')} AS wait"],
        entry="min_by(entry, entry.deal_money)",
    )
    closer_window = "PARTITION BY question, sign(wait) ORDER BY abs(wait) ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_closer_min = per_second.selectExpr(
        "*", f"min(entry.deal_money) OVER ({closer_window}) AS rival"
    )
    non_dominated = with_closer_min.where("rival IS NULL OR entry.deal_money < rival")
    return aggregate(
        non_dominated, ["question"], entries="sort_array(collect_list(entry))"
    )
