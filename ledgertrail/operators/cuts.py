"""Minimum cuts: the set of transfers with the smallest total that intersects every chain from a root to an account.

That total equals the maximum flow through those chains (Ford and Fulkerson, 1956). A *network*
consists of the links on the chains of one `root` and `account_id`, and each is solved independently:

- A small network is solved in a single task using shortest augmenting paths (Edmonds-Karp).
- A large network stays distributed. Joins find chains that bypass the current cut, and a task recomputes
  the cut from only the chains found so far. Once no chain bypasses it, the cut is valid for the whole network.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from fractions import Fraction
from typing import TYPE_CHECKING

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ledgertrail.frames import aggregate
from ledgertrail.operators.skew import join_evenly
from ledgertrail.operators.walk import walk
from ledgertrail.scratch import checkpoint, save, save_table, repartition_across_cores

if TYPE_CHECKING:
    import pyarrow as pa

# Pickle this module by value so executors can run the UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NETWORK_KEY = ["root", "account_id"]
LINKS_PER_TASK = 100_000

_CHAINS_PER_PASS = 1000


def find_min_cuts(
    networks: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return one row per network and transfer struct (`next`) in its minimum cut. The cut may be just the root.

    Args:
        networks: the `NETWORK_KEY` columns and distinct links (`transfer`, `next`). All amounts must be positive.
        links_per_task: the maximum size of a network solved whole in one task. It never affects the cut's total.
    """
    saved = save(networks)
    large_network_keys = save(
        aggregate(saved.frame, NETWORK_KEY, links="count(*)")
        .where(f"links > {links_per_task}")
        .drop("links")
    )
    cuts = _min_cuts_in_tasks(
        join_evenly(saved.frame, large_network_keys, *NETWORK_KEY, how="anti"),
        saved.rows,
    )
    if large_network_keys.rows == 0:
        return cuts
    return cuts.union(
        _min_cuts_iterative(
            checkpoint(
                join_evenly(saved.frame, large_network_keys, *NETWORK_KEY, how="semi")
            )
        )
    )


def _min_cuts_iterative(networks: DataFrame) -> DataFrame:
    known_links = new_links = save_table(_find_widest_chains(networks, networks))
    while True:
        cuts = save_table(_min_cuts_in_tasks(known_links.frame, known_links.rows))
        uncut_links = checkpoint(
            join_evenly(networks, cuts, *NETWORK_KEY, "next", how="anti")
        )
        unresolved_networks = join_evenly(
            new_links.frame, cuts.where("next = root"), *NETWORK_KEY, how="anti"
        )
        new_links = save_table(_find_widest_chains(unresolved_networks, uncut_links))
        if new_links.rows == 0:
            return cuts.frame
        known_links = save_table(known_links.frame.union(new_links.frame).distinct())


def _find_widest_chains(networks: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links of a subset of each network's root-to-account chains, preferring large bottleneck amounts.

    At least one chain is returned for every network whose account is reachable.
    """
    seeds = networks.selectExpr(
        *NETWORK_KEY, "root AS leg", "array(root) AS chain"
    ).distinct()
    bottleneck = "array_min(chain.deal_money)"
    reached_target = "leg.dst_id = account_id"
    extend_chain_agg = {
        "chain": f"array_append(max_by(chain, {bottleneck}), first(next))"
    }
    return (
        walk(
            seeds,
            links,
            carry=extend_chain_agg,
            goes_on=f"NOT {reached_target}",
            skip_revisits=True,
        )
        .where(reached_target)
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(NETWORK_KEY)} ORDER BY {bottleneck} DESC) AS rank",
        )
        .where(f"rank <= {_CHAINS_PER_PASS}")
        .selectExpr(
            *NETWORK_KEY,
            "chain",
            "posexplode(slice(chain, 2, size(chain))) AS (place, next)",
        )
        .selectExpr(*NETWORK_KEY, "chain[place] AS transfer", "next")
        .distinct()
    )


def _min_cuts_in_tasks(networks: DataFrame, estimated_rows: int) -> DataFrame:
    network_links = networks.select(*NETWORK_KEY, "transfer", "next")
    utc_schema = to_arrow_schema(network_links.schema)

    def cut_network(network: pa.Table) -> pa.Table:
        table = network.cast(utc_schema)
        links = table.to_pylist()
        cut_transfers = _solve_min_cut(links, links[0]["root"], links[0]["account_id"])
        return table.from_pylist(
            [links[0] | {"next": transfer} for transfer in cut_transfers], utc_schema
        ).drop_columns("transfer")

    return (
        repartition_across_cores(network_links, estimated_rows, *NETWORK_KEY)
        .groupBy(*NETWORK_KEY)
        .applyInArrow(cut_network, network_links.drop("transfer").schema)
    )


def _solve_min_cut(links: list[dict], root: dict, account_id: int) -> list[dict]:
    """Return the transfers in a minimum cut of one network.

    Each transfer is modelled as an arc from vertex 2i to vertex 2i + 1, with its exact amount as capacity.
    """
    source, sink = 0, -1
    entry_vertices: dict[tuple, int] = {}
    residual: dict[int, dict[int, Fraction | float]] = defaultdict(dict)

    def get_or_add_vertex(transfer: dict) -> int:
        values = tuple(transfer.values())
        if values not in entry_vertices:
            vertex = entry_vertices[values] = 2 * len(entry_vertices)
            residual[vertex][vertex + 1] = Fraction(transfer["deal_money"])
            if transfer["dst_id"] == account_id:
                residual[vertex + 1][sink] = math.inf
        return entry_vertices[values]

    get_or_add_vertex(root)
    for link in links:
        residual[get_or_add_vertex(link["transfer"]) + 1][
            get_or_add_vertex(link["next"])
        ] = math.inf
    while sink in (parents := _bfs_residual_graph(residual, source)):
        path = [(parents[sink], sink)]
        while (tail := path[-1][0]) != source:
            path.append((parents[tail], tail))
        bottleneck = min(residual[tail][head] for tail, head in path)
        for tail, head in path:
            residual[tail][head] -= bottleneck
            residual[head][tail] = residual[head].get(tail, 0) + bottleneck
    cut_arcs = (
        values
        for values, vertex in entry_vertices.items()
        if vertex in parents and vertex + 1 not in parents
    )
    return [dict(zip(root, values)) for values in cut_arcs]


def _bfs_residual_graph(
    residual: dict[int, dict[int, Fraction | float]], source: int
) -> dict[int, int]:
    """Map each vertex reachable through arcs with residual capacity to its predecessor on a shortest path."""
    parents, queue = {source: source}, [source]
    for tail in queue:
        heads = [
            head
            for head, capacity in residual[tail].items()
            if capacity and head not in parents
        ]
        parents |= dict.fromkeys(heads, tail)
        queue += heads
    return parents
