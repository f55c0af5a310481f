"""Traverse transfer links hop by hop, aggregating routes where they converge instead of enumerating them."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, join_on_keys, union_all
from ledgertrail.operators.skew import join_evenly, look_up, prefilter_by_keys
from ledgertrail.scratch import SavedResult, checkpoint, save, save_table

ROUTE_COUNT_AGG = {"routes": "sum(routes)"}

# Long traversals compact their per-hop results into one checkpoint once this many have accumulated.
_MAX_UNION_PARTS = 32


def reverse_links(links: DataFrame) -> DataFrame:
    """Reverse the links so that each one points from a transfer to its predecessor."""
    other_columns = [name for name in links.columns if name not in ("transfer", "next")]
    return links.selectExpr("next AS transfer", "transfer AS next", *other_columns)


def walk(
    starts: DataFrame,
    links: DataFrame,
    max_hops: int | None = None,
    *,
    carry: Mapping[str, str] | None = None,
    goes_on: str = "true",
    skip_revisits: bool = False,
) -> DataFrame:
    """Traverse `links` breadth-first from `starts` and return the legs reached at each hop, including hop 0.

    Timestamps increase along links, so the traversal always terminates.

    Args:
        starts: a transfer struct `leg` and the columns named in `carry`. Any other columns are labels.
        links: pairs of transfer structs `transfer`, `next`. Extra columns are available to `carry`;
            one with the same name as a label restricts the link to that label.
        max_hops: the maximum number of links to follow, or None for no limit.
        carry: maps each column to the SQL aggregate that merges it where routes with the same labels
            and length converge, such as `ROUTE_COUNT_AGG`.
        goes_on: a SQL predicate. Rows that fail it are returned but not expanded.
        skip_revisits: allow dropping rows that revisit a leg. Use when only the minimum hop count matters.

    Returns:
        The columns of `starts` plus `hops`, with one row per combination of labels, leg and hop count.
    """
    carry = carry or {}
    labels = [name for name in starts.columns if name != "leg" and name not in carry]
    join_labels = [name for name in labels if name in links.columns]
    reached = starts.selectExpr("*", "0 AS hops")
    parts: list[DataFrame] = []
    next_revisit_check = 4
    for hop in count():
        if max_hops is not None and hop >= max_hops:
            return union_all([*parts, reached])
        frontier = save(reached)
        parts.append(frontier.frame)
        if frontier.rows == 0:
            return union_all(parts)
        if len(parts) == _MAX_UNION_PARTS:
            parts = [checkpoint(union_all(parts).hint("rebalance"))]
        if max_hops is None and hop == 1:
            links = inner_links(links, *join_labels).frame
        expanded = look_up(
            links,
            frontier.where(goes_on).renamed(leg="transfer"),
            "transfer",
            *join_labels,
        )
        reached = aggregate(
            expanded, [*labels, "next AS leg"], **carry, hops="min(hops) + 1"
        )
        # The anti join scans all earlier hops. Running it only at hops 4, 8, 16... at most doubles the hop count.
        if skip_revisits and hop + 1 == next_revisit_check:
            next_revisit_check *= 2
            reached = join_on_keys(
                reached, union_all(parts), *labels, "leg", how="anti"
            )


def inner_links(links: DataFrame, *labels: str) -> SavedResult:
    """Checkpoint the small subset of links that can be a second or later hop, so iterations scan only those."""
    link_targets = save(links.selectExpr("next AS transfer", *labels).distinct())
    return save(join_evenly(links, link_targets, "transfer", *labels, how="semi"))


class _FinishedLegs:
    """Collect legs with no unresolved links in `parts`, so that later iterations don't reprocess them."""

    def __init__(self, *labels: str):
        self._labels = labels
        self._still_needed: list[DataFrame] = []
        self.parts: list[DataFrame] = []

    def sort_out(self, legs: DataFrame) -> SavedResult:
        """Checkpoint an iteration's `leg`, `ways` and `only_way` rows, plus finished legs a shortcut may target."""
        combined = union_all(
            [legs.selectExpr("*", "true AS fresh"), *self._still_needed]
        )
        saved = save(combined, skipped="count_if(ways = 1)")
        finished = saved.frame.where("ways = 0")
        shortcut_targets = saved.frame.where("ways = 1").selectExpr(
            *self._labels, "only_way AS leg"
        )
        target_keys = SavedResult(
            shortcut_targets, saved.figures | {"rows": saved.figures["skipped"]}
        )
        referenced = prefilter_by_keys(
            finished.drop("fresh"), target_keys, *self._labels, "leg"
        )
        self._still_needed = [referenced.selectExpr("*", "false AS fresh")]
        self.parts.append(finished.where("fresh"))
        if len(self.parts) == _MAX_UNION_PARTS:
            self.parts = [checkpoint(union_all(self.parts).hint("rebalance"))]
        return saved


def longest_routes(links: DataFrame, *labels: str) -> DataFrame:
    """Return the maximum `hops` and latest reachable `last_time` per labels and `leg` with an outgoing link.

    Uses pointer jumping: links become shortcuts that skip every transfer with exactly one unresolved
    outgoing link, so an unbranched path halves in each iteration. A shortcut is resolved once its
    target has no unresolved links. The number of shortcuts never grows.
    """
    shortcuts = links.selectExpr(
        *labels, "transfer AS leg", "next", "1 AS hops", "next.deal_time AS last_time"
    )
    finished = _FinishedLegs(*labels)
    result_columns = [*labels, "leg", "known_hops AS hops", "known_time AS last_time"]
    while (saved := save_table(shortcuts, open="count(next)")).figures["open"]:
        outgoing_stats = aggregate(
            saved.frame,
            [*labels, "leg"],
            ways="count(next)",
            only_way="max(next)",
            way_hops="max(hops) FILTER (WHERE next IS NOT NULL)",
            known_hops="max(hops)",
            known_time="max(last_time)",
        )
        legs = finished.sort_out(outgoing_stats)
        joined = join_evenly(
            saved.frame.where("next IS NOT NULL"),
            legs.renamed(leg="next"),
            *labels,
            "next",
            how="left",
        )
        stack_expr = """stack(2,
            NULL, hops + coalesce(known_hops, 0),
            if(ways > 1, next, only_way), if(ways = 1, hops + way_hops, hops)
        ) AS (next, hops)"""
        extended = joined.selectExpr(
            *labels, "leg", stack_expr, "greatest(last_time, known_time) AS last_time"
        )
        shortcuts = aggregate(
            extended.unionByName(
                legs.frame.where("ways > 0").selectExpr(*result_columns, "NULL AS next")
            ),
            [*labels, "leg", "next"],
            hops="max(hops)",
            last_time="max(last_time)",
        )
    return union_all(
        [
            saved.frame.drop("next"),
            *(part.selectExpr(*result_columns) for part in finished.parts),
        ]
    )


def accumulate(
    initial_values: DataFrame,
    links: DataFrame,
    merge_expr: str,
    propagate_expr: str = "value",
) -> DataFrame:
    """Propagate values over any number of links and return each `leg` with its accumulated `value`.

    Legs that neither start with nor receive a value are omitted. As in `longest_routes`, a transfer
    with at most one unresolved incoming link is skipped, so an unbranched path halves in each
    iteration. Any other transfer waits for its inputs, then propagates its accumulated value at once.

    Args:
        initial_values: a unique transfer struct `leg` and its `value`.
        links: pairs of transfer structs `transfer`, `next`, with a `weight`. Weights multiply along a route.
        merge_expr: the SQL aggregate that merges `value` where routes converge.
        propagate_expr: SQL for the result of propagating `value` over routes whose weights sum to `weight`.
    """
    value_agg = f"if(count(value) > 0, {merge_expr}, NULL)"
    terms = links.selectExpr("next AS leg", "transfer", "weight").unionByName(
        initial_values, allowMissingColumns=True
    )
    finished = _FinishedLegs()
    while (saved := save_table(terms, open="count(transfer)")).figures["open"]:
        incoming_stats = aggregate(
            saved.frame,
            ["leg"],
            ways="count(transfer)",
            only_way="max(transfer)",
            way_weight="max(weight)",
            value="any_value(value, true)",
        )
        legs = finished.sort_out(incoming_stats)
        predecessors = legs.frame.selectExpr(
            "leg AS transfer",
            "ways",
            "only_way",
            "way_weight",
            "if(ways > 1, NULL, value) AS value",
        )
        unresolved_links = saved.frame.where("transfer IS NOT NULL").drop("value")
        stack_expr = f"""stack(2,
            NULL, NULL, {propagate_expr},
            if(ways > 1, transfer, only_way), if(ways > 1, weight, weight * way_weight), NULL
        ) AS (transfer, weight, value)"""
        propagated = (
            join_evenly(
                unresolved_links, SavedResult(predecessors, legs.figures), "transfer"
            )
            .selectExpr("leg", stack_expr)
            .where("transfer IS NOT NULL OR value IS NOT NULL")
        )
        partial_values = legs.frame.where("ways > 0 AND value IS NOT NULL").select(
            "leg", "value"
        )
        combined = propagated.unionByName(partial_values, allowMissingColumns=True)
        terms = aggregate(
            combined, ["leg", "transfer"], weight="sum(weight)", value=value_agg
        )
    return union_all(
        part.select("leg", "value") for part in [saved.frame, *finished.parts]
    )
