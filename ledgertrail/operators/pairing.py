"""Maximum bipartite matching of transfer pairs, using each `transfer` and each `next` at most once.

Both transfers of a pair meet at one account, so each account is an independent matching problem. A
matching is maximum once it has no augmenting path (Berge, 1957), and these paths are found in phases:

- An account with few pairs is matched in memory in a single task.
- Larger accounts stay distributed, and joins grow disjoint alternating trees from all unmatched transfers.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from itertools import count
from typing import TYPE_CHECKING

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ledgertrail.frames import aggregate, join_on_keys, union_all
from ledgertrail.operators.skew import join_evenly
from ledgertrail.scratch import (
    SavedResult,
    checkpoint,
    save,
    save_table,
    repartition_across_cores,
)

if TYPE_CHECKING:
    import pyarrow as pa

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_TASK = 100_000


def maximum_bipartite_matching(
    pairs: SavedResult, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Return a maximum matching of distinct packed pairs. `pairs_per_task` affects the strategy, never the matching's size."""
    keyed_pairs = pairs.frame.selectExpr(
        "transfer", "next", "next.src_id AS account_id"
    )
    pair_counts = aggregate(keyed_pairs, ["account_id"], size="count(*)")
    large_accounts = save(
        pair_counts.where(f"size > {pairs_per_task}").select("account_id")
    )
    batch_expr = f"pmod(xxhash64(account_id), {math.ceil(pairs.rows / pairs_per_task) + 1}) AS batch"
    small_account_pairs = join_evenly(
        keyed_pairs, large_accounts, "account_id", how="anti"
    ).selectExpr("transfer", "next", batch_expr)
    batches = repartition_across_cores(
        small_account_pairs, pairs.rows, "batch"
    ).groupBy("batch")
    utc_arrow_schema = to_arrow_schema(small_account_pairs.schema)
    matching = batches.applyInArrow(
        lambda rows: _match_in_task(rows).cast(utc_arrow_schema),
        small_account_pairs.schema,
    ).drop("batch")
    if large_accounts.rows == 0:
        return matching
    return matching.union(
        _match_with_joins(
            checkpoint(
                join_evenly(keyed_pairs, large_accounts, "account_id", how="semi")
            )
        )
    )


def _match_with_joins(pairs: DataFrame) -> DataFrame:
    matching = pairs.select("transfer", "next").where("false")
    for phase in count():
        new_pairs = save_table(
            _find_augmenting_paths(pairs, matching, phase).selectExpr("inline(path)")
        )
        if new_pairs.rows == 0:
            return matching
        matching = save_table(
            join_evenly(matching, new_pairs, "transfer", how="anti").union(
                new_pairs.frame
            )
        ).frame


def _find_augmenting_paths(
    pairs: DataFrame, matching: DataFrame, phase: int
) -> DataFrame:
    """Return disjoint augmenting paths, each as the pairs it adds. The result is empty only if `matching` is maximum."""
    unmatched = join_on_keys(
        pairs.select("transfer").distinct(), matching, "transfer", how="anti"
    )
    frontier = save(
        unmatched.selectExpr("transfer", "transfer AS tree", "array() AS path")
    )
    paths, visited = [], []
    while True:
        parent_expr = (
            f"min_by(struct(tree, transfer), xxhash64(transfer, next, {phase}))"
        )
        leaves = SavedResult(frontier.frame.drop("path"), frontier.figures)
        parents = aggregate(
            join_evenly(pairs, leaves, "transfer"), ["next"], winner=parent_expr
        ).select("next", "winner.*")
        unvisited = (
            join_on_keys(parents, union_all(visited), "next", how="anti")
            if visited
            else parents
        )
        extended_paths = join_evenly(
            unvisited, frontier, "transfer", "tree", keys_like=pairs
        ).selectExpr(
            "next", "tree", "concat(path, array(struct(transfer, next))) AS path"
        )
        layer = save_table(
            join_on_keys(extended_paths, matching, "next", how="left")
        ).frame
        visited.append(layer.select("next"))
        any_path = f"min_by(path, xxhash64(next, {phase}))"
        completed_paths = save(
            aggregate(layer.where("transfer IS NULL"), ["tree"], path=any_path)
        )
        paths.append(completed_paths.frame)
        frontier = save(
            join_evenly(
                layer.where("transfer IS NOT NULL").drop("next"),
                completed_paths,
                "tree",
                how="anti",
            )
        )
        if frontier.rows == 0:
            return union_all(paths)


def _match_in_task(pairs: pa.Table) -> pa.Table:
    left_nodes, right_nodes = (
        list(zip(*(field.to_numpy().tolist() for field in pairs[column].flatten())))
        for column in ("transfer", "next")
    )
    adjacency = defaultdict(list)
    left_match = {}
    right_match = {}
    for edge, left in enumerate(left_nodes):
        adjacency[left].append(edge)

    def augment(start: tuple, parent_edge: dict) -> bool:
        queue = [start]
        for edge in (
            edge
            for left in queue
            for edge in adjacency[left]
            if right_nodes[edge] not in parent_edge
        ):
            parent_edge[right_nodes[edge]] = edge
            if right_nodes[edge] in right_match:
                queue.append(left_nodes[right_match[right_nodes[edge]]])
                continue
            while edge is not None:
                replaced_edge = left_match.get(left_nodes[edge])
                left_match[left_nodes[edge]] = right_match[right_nodes[edge]] = edge
                edge = (
                    None
                    if replaced_edge is None
                    else parent_edge[right_nodes[replaced_edge]]
                )
            return True
        return False

    while True:
        parent_edge = {}
        if not sum(
            augment(left, parent_edge) for left in adjacency if left not in left_match
        ):
            return pairs.take(list(left_match.values()))
