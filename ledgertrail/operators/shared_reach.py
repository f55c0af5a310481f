"""Compute the reach of many roots without duplicating the parts they share.

When many inflows lead to one sweep that funds a payroll run, each inflow reaches every salary
payment. The traversal from a root therefore stops at a *fan*, a transfer with very high fan-out,
and the legs downstream of each fan are stored once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.skew import join_evenly
from ledgertrail.operators.walk import walk
from ledgertrail.scratch import SavedResult, checkpoint, save


class SharedReach:
    """The reach of each distinct packed `root`, split at each packed `transfer` in `fans`, if given."""

    def __init__(
        self, graph: TransferGraph, roots: SavedResult, fans: SavedResult | None
    ):
        self._graph = graph
        self._roots = roots
        self._fans = fans
        self._most_hops = graph.limits.reach_hops

    @cached_property
    def own(self) -> DataFrame:
        """Each `root` with every `leg` reachable without passing through a downstream fan, and its `hops` (from 1)."""
        links = self._graph.links.where(f"{self._most_hops} > 0")
        first_hops = join_evenly(
            links.selectExpr("transfer AS root", "next AS leg"),
            self._roots,
            "root",
            how="semi",
        )
        non_fan_links = (
            links
            if self._fans is None
            else join_evenly(links, self._fans, "transfer", how="anti")
        )
        return walk(first_hops, non_fan_links, self._most_hops - 1).selectExpr(
            "root", "leg", "hops + 1 AS hops"
        )

    @cached_property
    def gates(self) -> SavedResult:
        """Each `root` with every `fan` it reaches below the hop limit, and its `hops_left` there. Requires `fans`."""
        expandable = self.own.where(f"hops < {self._most_hops}")
        fan_legs = join_evenly(
            expandable, self._fans.renamed(transfer="leg"), "leg", how="semi"
        )
        return save(
            aggregate(
                fan_legs,
                ["root", "leg AS fan"],
                hops_left=f"{self._most_hops} - min(hops)",
            )
        )

    def legs_at(self, probes: DataFrame, account_field: str) -> DataFrame:
        """Join each distinct probe to every `leg` in its `root`'s reach whose `account_field` equals its `account_id`."""
        saved_probes = save(probes)
        direct_legs = join_evenly(
            self._with_roots.selectExpr("*", f"leg.{account_field} AS account_id"),
            saved_probes,
            "root",
            "account_id",
        )
        if self._fans is None:
            return direct_legs
        fan_probes = save(join_evenly(saved_probes.frame, self.gates, "root"))
        shared_legs = join_evenly(
            self._beyond.selectExpr("*", f"leg.{account_field} AS account_id"),
            fan_probes,
            "fan",
            "account_id",
        )
        return direct_legs.unionByName(
            shared_legs.where("hops <= hops_left").select(direct_legs.columns)
        ).distinct()

    @cached_property
    def _with_roots(self) -> DataFrame:
        return checkpoint(
            self.own.drop("hops")
            .distinct()
            .union(self._roots.frame.selectExpr("root", "root"))
        )

    @cached_property
    def _beyond(self) -> DataFrame:
        start_fans = self.gates.frame.selectExpr("fan", "fan AS leg").distinct()
        reached = walk(start_fans, self._graph.links, self._most_hops - 1)
        return checkpoint(aggregate(reached, ["fan", "leg"], hops="min(hops)"))
