"""Connected components, strongly connected components and community detection on an edge list.

Edges have two BIGINT columns, `source` and `target`. Every step is a skew-aware join or an aggregation
with a map-side combine, so a vertex's neighbours are never collected into one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, join_on_keys, union_all
from ledgertrail.functions.rules import number
from ledgertrail.operators.skew import (
    join_evenly,
    look_up,
    prefilter_by_keys,
    reusable_join,
)
from ledgertrail.scratch import SavedResult, checkpoint, save, save_table

_BIDIRECTIONAL_EDGES_EXPR = (
    "stack(2, source, target, true, target, source, false) AS (source, target, forward)"
)
_COMPONENT_EDGE_COLUMNS = ("source_component AS source", "target_component AS target")

_HOPS_PER_CHECKPOINT = 4
# The BFS compacts its visited set into one checkpoint whenever it consists of this many DataFrames.
_MAX_UNION_PARTS = 8
# Trimming stops once a pass retains more than this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.75
# Merging stops once an iteration improves modularity by less than this.
_MIN_MODULARITY_GAIN = 0.005


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `vertex` with its `component`, identified by one of its vertices. Edge direction is ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every vertex is mapped to the member
    of its neighbourhood with the smallest hash. The graph shrinks by a constant factor per iteration,
    regardless of its diameter.
    """
    mappings = []
    for iteration in count():
        neighbours = edges.selectExpr(_BIDIRECTIONAL_EDGES_EXPR).selectExpr(
            "source", "explode(array(source, target)) AS member"
        )
        mapping = save(
            aggregate(
                neighbours,
                ["source AS vertex"],
                component=f"min_by(member, xxhash64(member, {iteration}))",
            )
        )
        mappings.append(mapping)
        relabelled_edges = _join_endpoints(edges, mapping).selectExpr(
            *_COMPONENT_EDGE_COLUMNS
        )
        contracted_edges = save_table(
            relabelled_edges.where("source != target").distinct()
        )
        if contracted_edges.rows == 0:
            return _compose_mappings(mappings)
        edges = contracted_edges.frame


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `vertex` on a multi-vertex directed cycle with its `component` (smallest vertex ID) and `size`.

    One giant component often contains most of the cycles, so that of a high-degree pivot is removed first.
    Every other vertex is labelled with its minimum ancestor and minimum descendant. If the two are equal,
    it belongs to that vertex's component. An edge whose endpoints have different label pairs is not on
    any cycle and is dropped, and the search repeats on the remaining edges.
    """
    remaining = _trim_dead_ends(save_table(edges.where("source != target").distinct()))
    assignments = [
        remaining.frame.selectExpr("source AS vertex", "source AS component").where(
            "false"
        )
    ]
    if remaining.rows:
        pivot_component = _find_pivot_component(remaining.frame)
        outside_edges = remaining.frame
        assignments.append(
            pivot_component.frame.selectExpr(
                "vertex", f"{pivot_component.figures['least']}L AS component"
            )
        )
        for endpoint in ("source", "target"):
            outside_edges = join_evenly(
                outside_edges,
                pivot_component.renamed(vertex=endpoint),
                endpoint,
                how="anti",
                keys_like=remaining.frame,
            )
        remaining = _trim_dead_ends(save_table(outside_edges))
    while remaining.rows:
        labels = _propagate_min_labels(remaining.frame)
        assignments.append(
            labels.frame.where("ancestor = descendant").selectExpr(
                "vertex", "ancestor AS component"
            )
        )
        unresolved_edges = _join_endpoints(remaining.frame, labels).where("""
            source_ancestor = target_ancestor AND source_descendant = target_descendant
            AND source_ancestor != source_descendant
        """)
        remaining = _trim_dead_ends(
            save_table(unresolved_edges.select("source", "target"))
        )
    members = union_all(assignments)
    sizes = save(aggregate(members, ["component"], size="count(*)").where("size > 1"))
    return join_evenly(members, sizes, "component")


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each `vertex` with its `component`: a connected, high-modularity community identified by a member.

    Edge direction is ignored and duplicate edges add weight. In each iteration every community selects
    the neighbour with the highest affinity. Mutually selected pairs merge, along with the communities
    that selected either of them, until modularity stops improving. The result is deterministic.
    """
    weighted_edges = aggregate(
        edges.selectExpr(_BIDIRECTIONAL_EDGES_EXPR),
        ["source", "target"],
        weight="count(*)",
    )
    saved = save(weighted_edges, total="sum(weight)")
    graph = saved.frame
    total_weight = number(saved.figures["total"] or 1)
    volumes = _compute_community_volumes(graph, total_weight)
    mappings = [
        SavedResult(
            volumes.frame.selectExpr("vertex", "vertex AS component"), volumes.figures
        )
    ]
    while True:
        mapping = save(
            _select_merges(graph, volumes, total_weight),
            merged="count_if(vertex != component)",
        )
        if mapping.figures["merged"] == 0:
            return _compose_mappings(mappings)
        graph = save_table(
            aggregate(
                _join_endpoints(graph, mapping),
                _COMPONENT_EDGE_COLUMNS,
                weight="sum(weight)",
            )
        ).frame
        previous_modularity = volumes.figures["modularity"]
        volumes = _compute_community_volumes(graph, total_weight)
        gain = volumes.figures["modularity"] - previous_modularity
        if gain > 0:
            mappings.append(mapping)
        if gain < _MIN_MODULARITY_GAIN:
            return _compose_mappings(mappings)


def _join_endpoints(edges: DataFrame, vertices: SavedResult) -> DataFrame:
    """Inner-join both edge endpoints to `vertices`, adding its other columns as `source_...` and `target_...`."""
    joined = edges
    for endpoint in ("source", "target"):
        renames = {
            name: endpoint if name == "vertex" else f"{endpoint}_{name}"
            for name in vertices.frame.columns
        }
        joined = join_evenly(
            joined, vertices.renamed(**renames), endpoint, keys_like=edges
        )
    return joined


def _compose_mappings(mappings: Sequence[SavedResult]) -> DataFrame:
    """Resolve each vertex of the first mapping to its final component, joining the later, smaller mappings first."""
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        saved = composed if composed.is_small else save(composed.frame)
        lookup = SavedResult(
            saved.frame.selectExpr("vertex AS component", "component AS final"),
            saved.figures,
        )
        joined = join_evenly(mapping.frame, lookup, "component", how="left")
        composed = SavedResult(
            joined.selectExpr("vertex", "coalesce(final, component) AS component"),
            mapping.figures,
        )
    return checkpoint(composed.frame)


def _trim_dead_ends(edges: SavedResult) -> SavedResult:
    """Repeatedly drop the edges of vertices with zero in-degree or out-degree, until a pass removes too few."""
    while edges.rows:
        endpoints = aggregate(
            edges.frame.selectExpr(_BIDIRECTIONAL_EDGES_EXPR),
            ["source AS vertex"],
            both="min(forward) < max(forward)",
        )
        trimmed_edges = _join_endpoints(
            edges.frame, save(endpoints.where("both").select("vertex"))
        )
        previous_count = edges.rows
        edges = save_table(trimmed_edges)
        if edges.rows > _TRIM_RATIO_THRESHOLD * previous_count:
            break
    return edges


def _find_pivot_component(edges: DataFrame) -> SavedResult:
    """Return each `vertex` in the pivot's strongly connected component, with the smallest as the `least` metric.

    The pivot is the vertex with the largest product of in-degree and out-degree. A forward and backward
    breadth-first search traverses each edge once, whereas label propagation does so on every hop.
    """
    state_keys = ["vertex", "forward"]
    adjacency = save(edges.selectExpr(_BIDIRECTIONAL_EDGES_EXPR)).renamed(
        source="vertex"
    )
    degrees = save(aggregate(adjacency.frame, state_keys, degree="count(*)"))
    degree_products = aggregate(
        degrees.frame,
        ["vertex"],
        ways="if(count(*) = 2, double(min(degree)) * max(degree), 0)",
    )
    pivot = aggregate(degree_products, [], vertex="max(struct(ways, vertex)).vertex")
    frontier = save(
        pivot.selectExpr("vertex", "explode(array(true, false)) AS forward")
    )
    visited = [frontier.frame]
    while frontier.rows:
        frontier_edges = look_up(adjacency.frame, frontier, *state_keys, how="semi")
        reached = save(
            frontier_edges.selectExpr("target AS vertex", "forward").distinct()
        )
        frontier = save(
            join_on_keys(
                reached.frame,
                prefilter_by_keys(union_all(visited), reached, *state_keys),
                *state_keys,
                how="anti",
            )
        )
        visited.append(frontier.frame)
        if len(visited) == _MAX_UNION_PARTS:
            visited = [checkpoint(union_all(visited).hint("rebalance"))]
    mutually_reachable = aggregate(
        union_all(visited), ["vertex"], directions="count(*)"
    ).where("directions = 2")
    return save(mutually_reachable.select("vertex"), least="min(vertex)")


def _propagate_min_labels(edges: DataFrame) -> SavedResult:
    """Return the minimum `ancestor` and `descendant` of each `vertex`, including the vertex itself."""
    # Self-loops let every vertex keep its own label, so each hop reads the labels only once.
    with_self_loops_expr = (
        "stack(3, source, target, source, source, target, target) AS (vertex, onward)"
    )
    adjacency = save(
        edges.selectExpr(_BIDIRECTIONAL_EDGES_EXPR)
        .selectExpr("forward", with_self_loops_expr)
        .distinct()
    )
    labels = adjacency.frame.where("vertex = onward").selectExpr(
        "forward", "vertex", "vertex AS label"
    )
    saved = save(labels, changes="count(*)")
    with reusable_join(
        adjacency, "vertex", "forward", others_like=saved
    ) as join_adjacency:
        while saved.figures["changes"]:
            labels = saved.frame
            for _ in range(_HOPS_PER_CHECKPOINT):
                labels = aggregate(
                    join_adjacency(labels),
                    ["forward", "onward AS vertex"],
                    label="min(label)",
                    changed="min(label) < min(label) FILTER (WHERE vertex = onward)",
                )
            saved = save(labels, changes="count_if(changed)")
    return save(
        aggregate(
            saved.frame,
            ["vertex"],
            ancestor="min(label) FILTER (WHERE forward)",
            descendant="min(label) FILTER (WHERE NOT forward)",
        )
    )


def _compute_community_volumes(graph: DataFrame, total_weight: str) -> SavedResult:
    """Compute each community's total edge weight and the overall modularity."""
    volumes = aggregate(
        graph,
        ["source AS vertex"],
        volume="double(sum(weight))",
        inside="sum(if(source = target, weight, 0))",
    )
    return save(
        volumes,
        modularity=f"round(sum(inside / {total_weight} - pow(volume / {total_weight}, 2)), 9)",
    )


def _select_merges(
    graph: DataFrame, volumes: SavedResult, total_weight: str
) -> DataFrame:
    """Map each community to its merge target for one iteration.

    Affinity is symmetric, so the two communities in the best pair always select each other.
    """
    excess_weight = f"(weight - source_volume * target_volume / {total_weight})"
    affinity = f"struct({excess_weight} / sqrt(source_volume * target_volume), xxhash64(source) ^ xxhash64(target))"
    candidates = _join_endpoints(graph, volumes).where(
        f"source != target AND {excess_weight} > 0"
    )
    best_neighbours = checkpoint(
        aggregate(candidates, ["source AS vertex"], pick=f"max_by(target, {affinity})")
    )
    pairs = aggregate(
        best_neighbours,
        ["least(vertex, pick) AS component", "greatest(vertex, pick) AS mate"],
        votes="count(*)",
    )
    mutual_pair_members = pairs.where("votes = 2").selectExpr(
        "explode(array(component, mate)) AS pick", "component"
    )
    merges = volumes.frame.join(
        join_evenly(best_neighbours, save(mutual_pair_members), "pick"),
        "vertex",
        "left",
    )
    return merges.selectExpr("vertex", "coalesce(component, vertex) AS component")
