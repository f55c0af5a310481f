"""Avoid double-counting relayed funds by computing a minimum path cover of the relay graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import join_on_keys
from ledgertrail.functions.transfer import prefixed_transfer_columns, unpack_transfer
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.pairing import PAIRS_PER_TASK, maximum_bipartite_matching
from ledgertrail.scratch import save, save_table


def find_disjoint_trails(
    graph: TransferGraph, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Split the transfers involved in relays into the minimum number of disjoint *trails*.

    In a trail, each transfer relays the previous one. Each transfer is returned with its head (the
    first transfer of its trail) and a zero-based `step_no`. Every matched pair reduces the trail
    count by one, so a maximum matching minimizes it. Which maximum matching is used is unspecified.
    """
    relays = save(graph.find_relays())
    vertices = relays.frame.selectExpr(
        "explode(array(transfer, next)) AS leg"
    ).distinct()
    predecessors = maximum_bipartite_matching(relays, pairs_per_task).selectExpr(
        "next AS leg", "transfer AS head"
    )
    pointers = join_on_keys(vertices, predecessors, "leg", how="left").selectExpr(
        "leg",
        "coalesce(head, leg) AS head",
        "int(head IS NOT NULL) AS step_no",
        "head IS NOT NULL AS open",
    )
    # Pointer jumping: each iteration doubles the distance an unresolved (`open`) pointer spans.
    # Unresolved pointers never share a target.
    while (checkpoint := save_table(pointers, open="count_if(open)")).figures["open"]:
        ancestors = checkpoint.for_join().selectExpr(
            "leg AS head", "struct(head, step_no, open) AS beyond"
        )
        advanced_pointers = join_on_keys(
            checkpoint.frame.where("open"), ancestors, "head"
        ).selectExpr("leg", "beyond.head", "step_no + beyond.step_no", "beyond.open")
        pointers = checkpoint.frame.where("NOT open").union(advanced_pointers)
    return checkpoint.frame.selectExpr(
        *unpack_transfer("leg"), *prefixed_transfer_columns("head", "head"), "step_no"
    )
