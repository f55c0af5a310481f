"""Parameter sweep that compares threshold profiles on one ledger."""

from __future__ import annotations

import logging
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row

from ledgertrail.frames import aggregate
from ledgertrail.functions.rules import is_relevant_amount
from ledgertrail.functions.transfer import TRANSFER_COLUMNS
from ledgertrail.limits import Limits
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.tracing import (
    StoredReach,
    TraceSettings,
    store_reach,
    trace_scenarios,
)

# Profiles in a group share their links, which are released before the next group's links are built.
_PROFILES_PER_GROUP = 100
_SCHEMA = (
    "profile_name STRING, valid BOOLEAN, report_rows BIGINT, traced_roots BIGINT, ambiguous_roots BIGINT, "
    "most_scenarios INT, deepest INT"
)
_NULL_METRICS = (None,) * 5

_log = logging.getLogger(__name__)


def run_limit_sweep(
    transfers: DataFrame,
    profiles: DataFrame,
    max_concurrent_traces: int = 4,
    *,
    settings: TraceSettings = TraceSettings(),
) -> DataFrame:
    """Return report size and trace coverage metrics for each profile.

    Args:
        transfers: materialized, deduplicated transfers, such as those of a `TransferGraph`.
        profiles: `profile_name` and the eight thresholds. Each valid row requires a full trace. An
            invalid row is logged and returned with `valid` false and null metrics, without failing the sweep.
    """
    spark = transfers.sparkSession
    root_count, results = transfers.count(), []
    materialize_reach = inheritable_thread_target(spark)(
        lambda graph: store_reach(graph, settings)
    )
    compute_metrics = inheritable_thread_target(spark)(
        lambda graph, reach: _compute_report_metrics(graph, reach, root_count, settings)
    )
    for group in batched(profiles.toLocalIterator(), _PROFILES_PER_GROUP):
        profile_limits = [(row.profile_name, _limits(row)) for row in group]
        graphs = _build_graphs(
            transfers, {limits for _, limits in profile_limits if limits is not None}
        )
        widest_graphs = [_find_widest_graph(graph, graphs) for graph in graphs]
        shared_graphs = [
            graph
            for graph, trace_count in Counter(widest_graphs).items()
            if trace_count > 1
        ]
        with ThreadPoolExecutor(max_concurrent_traces) as pool:
            reach_by_graph = dict(
                zip(shared_graphs, pool.map(materialize_reach, shared_graphs))
            )
            metrics = pool.map(
                compute_metrics, graphs, map(reach_by_graph.get, widest_graphs)
            )
            metrics_by_limits = dict(zip((graph.limits for graph in graphs), metrics))
        results += [
            (name, limits is not None, *metrics_by_limits.get(limits, _NULL_METRICS))
            for name, limits in profile_limits
        ]
    return spark.createDataFrame(results, _SCHEMA)


def _limits(profile: Row) -> Limits | None:
    try:
        return Limits(**{name: profile[name] for name in Limits.names()})
    except ValueError as error:
        _log.warning("profile %s is invalid: %s", profile.profile_name, error)
        return None


def _build_graphs(
    transfers: DataFrame, distinct_limits: set[Limits]
) -> list[TransferGraph]:
    """Build one graph per set of limits. Stricter graphs filter a looser graph's links to avoid another self-join."""
    graphs: list[TransferGraph] = []
    # A transfer that is too small under every profile yields one row of depth 0, so it is counted without tracing.
    transfers = transfers.where(
        " OR ".join(
            {is_relevant_amount("deal_money", limits) for limits in distinct_limits}
        )
        or "false"
    )
    for limits in sorted(distinct_limits, key=_permissiveness_sort_key):
        looser_graph = next(
            (graph for graph in graphs if graph.limits.links_all_of(limits)), None
        )
        graphs.append(
            TransferGraph(transfers, limits)
            if looser_graph is None
            else looser_graph.narrowed(limits)
        )
    return graphs


def _permissiveness_sort_key(limits: Limits) -> tuple[float, ...]:
    return (
        -limits.hours,
        limits.min_money,
        limits.single_scale,
        -limits.max_depth,
        limits.min_scale,
        -limits.max_scale,
    )


def _find_widest_graph(
    graph: TransferGraph, graphs: list[TransferGraph]
) -> TransferGraph:
    """Return the graph whose reachable set `graph` can reuse.

    It always belongs to an actual profile, so sharing never enumerates more than that profile's own trace would.
    """
    return next(
        (
            other
            for other in graphs
            if other.has_links and other.limits.reaches_all_of(graph.limits)
        ),
        graph,
    )


def _compute_report_metrics(
    graph: TransferGraph,
    shared_reach: StoredReach | None,
    root_count: int,
    settings: TraceSettings,
) -> tuple[int, ...]:
    """Compute report metrics. Most roots have exactly one row of depth 0, so only the others are aggregated."""
    nontrivial_scenarios = trace_scenarios(
        graph, settings=settings, within=shared_reach
    ).where("depth > 0 OR scenario_count > 1")
    root_stats = aggregate(
        nontrivial_scenarios, TRANSFER_COLUMNS, scenarios="count(*)", depth="max(depth)"
    )
    summary = aggregate(
        root_stats,
        [],
        report_rows=f"{root_count}L + coalesce(sum(scenarios - 1), 0)",
        traced_roots="count_if(depth > 0)",
        ambiguous_roots="count_if(scenarios > 1)",
        most_scenarios=f"coalesce(max(scenarios), {min(root_count, 1)})",
        deepest="coalesce(max(depth), 0)",
    )
    return tuple(summary.first())
