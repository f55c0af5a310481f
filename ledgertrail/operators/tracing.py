"""The trace phase: enumerate every plausible way in which a transfer's funds were forwarded.

Arrivals are processed sequentially, one per *turn*, because their order determines whether flows
merge. A shuffle per turn would cost dozens of passes over the data, so each root uses one of three
strategies:

- A root whose onward transfers can't add up to its amount has a single, root-only scenario. Its
  reach is never computed, which matters when many small inflows link to one large sweep.
- A root with a small reach stores it in an array column, and array functions run many turns in one
  stage. If its scenarios grow too numerous, they are exploded into rows and repartitioned.
- A reach that is large or touches a hub is not materialized. Each turn looks up its combinations
  among the outflows of its own account, and only their members are checked for reachability.

The last two share the rules in `functions.scenario`, and the strategy never affects the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, join_on_keys, find_oversized_group, union_all
from ledgertrail.functions.arrays import array_sum
from ledgertrail.functions.rules import (
    can_reach_band,
    is_candidate,
    is_relevant_amount,
    is_below_upper_bound,
)
from ledgertrail.functions.scenario import (
    advance_scenario,
    arrival_record,
    to_leg,
    fork_scenario,
    has_open_scenario,
    is_open,
    known_reach_entries,
    narrow_reach,
    next_arrival,
    initial_scenario,
    root_arrival,
)
from ledgertrail.functions.subset_sum import max_in_row_candidates
from ledgertrail.functions.transfer import TRANSFER_STRUCT, unpack_transfer
from ledgertrail.limits import Limits
from ledgertrail.operators.combinations import MAX_SHORT_LIST_SIZE
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.link_plan import Budget, LinkPlan
from ledgertrail.operators.onward import OnwardSearch, funds_key_expr
from ledgertrail.operators.reach import materialize_reach
from ledgertrail.operators.running import collect_bounded_sets, number_rows
from ledgertrail.operators.skew import join_evenly
from ledgertrail.scratch import (
    SavedResult,
    checkpoint,
    save,
    save_table,
    repartition_across_cores,
)


class TooManyScenarios(RuntimeError):
    """Raised when a root exceeds the scenario limit. Scenarios are never silently truncated."""


@dataclass(frozen=True)
class TraceSettings:
    """Performance tuning and safety limits for a trace. None of these changes the rows of a result.

    Attributes:
        short_list: the maximum size of a reach stored in a single row.
        turns_per_pass: how many turns run in a row before its scenarios are saved and repartitioned.
        scenarios_per_row: the scenario count at which a row stops and is repartitioned early.
        most_scenarios: the maximum scenarios per root. Exceeding it fails the job, since so many
            forks tell an investigator nothing. None disables the check.
        budget: how many links and reach rows may be materialized.
    """

    short_list: int = MAX_SHORT_LIST_SIZE
    turns_per_pass: int = 64
    scenarios_per_row: int = 4096
    most_scenarios: int | None = 10_000_000
    budget: Budget = Budget()


@dataclass(frozen=True)
class StoredReach:
    """Each `root` that may have been forwarded under `limits`, with its `reach`, or null if that is too large."""

    limits: Limits
    lists: SavedResult


def store_reach(
    graph: TransferGraph, settings: TraceSettings = TraceSettings()
) -> StoredReach:
    """Precompute the reach for traces under the same or narrower limits. The graph must have all its links."""
    if not graph.has_links:
        raise ValueError(
            "the reach can be stored only for a graph that has all its links"
        )
    plan = LinkPlan(graph.large_only, settings.budget)
    reach_lists = _Tracer(plan, False, settings).reach_lists(
        plan.graph.packed("root"), narrowed=False
    )
    partitioned = repartition_across_cores(reach_lists, plan.near_links.rows, "root")
    return StoredReach(
        graph.limits, save(partitioned, unlisted="count_if(reach IS NULL)")
    )


def trace_scenarios(
    graph: TransferGraph,
    roots: DataFrame | None = None,
    *,
    audit: bool = False,
    settings: TraceSettings = TraceSettings(),
    within: StoredReach | None = None,
) -> DataFrame:
    """Return one row per root and scenario. Scenarios with identical legs are not deduplicated.

    Args:
        roots: distinct transfers of the graph to trace, or None for all. Onward legs may be any transfer.
        audit: also record the outcome of each turn, for the views in `operators.arrivals`.
        within: the `store_reach` result for the same transfers. A trace of all roots reuses it to
            avoid the shuffles of recomputing the reach.

    Returns:
        The root's four columns and
        - `scenario_no`: zero-based, in lexicographic order of the combinations chosen;
        - `scenario_count`: the root's number of scenarios;
        - `depth`: the last leg's level, which is not capped by `max_depth`;
        - `legs`: in recorded order, starting with the root;
        - with `audit`, the number of `turns` and their `arrivals`.
    """
    if within is not None and (
        audit or roots is not None or not within.limits.reaches_all_of(graph.limits)
    ):
        raise ValueError(
            f"a stored reach serves only a trace of all roots, without audit, inside {within.limits}"
        )
    # An audit distinguishes terminal from unexplained arrivals even for small roots, so it needs their links too.
    scoped_graph, is_relevant = (
        (graph, "true")
        if audit
        else (graph.large_only, is_relevant_amount("root.deal_money", graph.limits))
    )
    packed_roots = (graph.transfers if roots is None else roots).selectExpr(
        f"{TRANSFER_STRUCT} AS root"
    )
    if roots is None:
        plan = LinkPlan(scoped_graph, settings.budget)
    else:
        plan = LinkPlan.for_roots(
            scoped_graph, packed_roots.where(is_relevant), settings.budget
        )
    tracer = _Tracer(plan, audit, settings)
    traced = tracer.run(
        packed_roots.where(is_relevant), narrowed=roots is not None, within=within
    )
    return traced.unionByName(tracer.untraced(packed_roots.where(f"NOT {is_relevant}")))


@dataclass(frozen=True)
class _Tracer:
    plan: LinkPlan
    audit: bool
    settings: TraceSettings

    def run(
        self, roots: DataFrame, narrowed: bool, within: StoredReach | None
    ) -> DataFrame:
        """Return the scenarios of each packed `root`. `narrowed` means only a subset of the transfers is traced."""
        first_pass = save(
            (
                self._first_turns(roots, narrowed)
                if within is None
                else self._first_turns_within(within)
            ),
            short="count_if(open AND reach IS NOT NULL)",
            long="count_if(open AND reach IS NULL)",
            largest="coalesce(max(size(family)), 0)",
        )
        families = first_pass.frame
        self._guard([_split_families(families)], first_pass.figures["largest"])
        # Count before exploding. In the same projection, the whole array would be copied into every scenario row.
        counted = families.where("NOT open").selectExpr(
            "root", "family", "size(family) AS scenario_count"
        )
        complete = counted.selectExpr(
            "root", "scenario_count", "posexplode(family) AS (scenario_no, scenario)"
        )
        parts = [
            self.untraced(join_on_keys(roots, families, "root", how="anti")),
            self._unnested(complete),
        ]
        if first_pass.figures["short"]:
            parts.append(
                self._finish_in_rows(
                    _split_families(families.where("open AND reach IS NOT NULL"))
                )
            )
        if first_pass.figures["long"]:
            parts.append(
                self._finish_by_joins(
                    _split_families(families.where("open AND reach IS NULL"))
                )
            )
        return union_all(parts)

    @cached_property
    def _onward(self) -> OnwardSearch:
        return OnwardSearch(self.plan)

    def _first_turns(self, roots: DataFrame, narrowed: bool) -> DataFrame:
        return self._take_turns_in_rows(
            self._openings(self.reach_lists(roots, narrowed)), self.plan.near_links.rows
        )

    def _first_turns_within(self, stored: StoredReach) -> DataFrame:
        """Run the first pass on stored reach lists, which are already partitioned and need no shuffle.

        The reach is recomputed only for roots without a stored list.
        """
        limits = self.plan.limits
        reach_lists = stored.lists.frame
        if stored.limits == limits:
            return self._families(self._openings(reach_lists))
        reach_lists = reach_lists.where(is_relevant_amount("root.deal_money", limits))
        families = self._families(
            self._openings(self._cut_down(reach_lists.where("reach IS NOT NULL")))
        )
        if stored.lists.figures["unlisted"] == 0:
            return families
        return families.unionByName(
            self._first_turns(
                reach_lists.where("reach IS NULL").select("root"), narrowed=True
            )
        )

    def _cut_down(self, wider_lists: DataFrame) -> DataFrame:
        """Derive the output of `reach_lists` by filtering lists that were built under wider limits."""
        limits = self.plan.limits
        amount = "root.deal_money"
        is_candidate_leg = is_candidate("leg", root_arrival("root"), limits)
        eligible_legs = f"filter(legs, leg -> {is_candidate_leg} AND {is_below_upper_bound('leg.deal_money', amount, limits)})"
        has_sufficient_total = can_reach_band(
            array_sum(f"{eligible_legs}.deal_money"), amount, limits
        )
        narrowed_reach = narrow_reach("root", "reach", limits)
        max_size = max_in_row_candidates(self.settings.short_list, limits)
        viable_roots = wider_lists.selectExpr(
            "root",
            f"explode(filter(array({narrowed_reach}), legs -> {has_sufficient_total})) AS own",
        )
        return viable_roots.selectExpr(
            "root", f"if(size(own) <= {max_size}, own, NULL) AS reach"
        )

    def reach_lists(self, roots: DataFrame, narrowed: bool) -> DataFrame:
        """Return each `root` that may have been forwarded, with its `reach`, or null if that isn't stored in the row."""
        limits = self.plan.limits
        # A self-transfer can be its own candidate, so it is traced even if nothing follows it.
        is_self_transfer = f"root.src_id = root.dst_id AND {is_relevant_amount('root.deal_money', limits)}"
        has_sufficient_total = can_reach_band("offered", "root.deal_money", limits)
        viable_roots = self.plan.offers.renamed(transfer="root").where(
            f"{has_sufficient_total} OR {is_self_transfer}"
        )
        if narrowed:
            viable_roots = save(
                join_on_keys(roots, viable_roots.for_join(), "root", how="semi")
            )
        reach = materialize_reach(self.plan, viable_roots)
        flagged_roots = self.plan.marking_hubs(roots, "root")
        self_loops = flagged_roots.where(
            f"NOT into_hub AND {is_self_transfer}"
        ).selectExpr("root", "root AS leg")
        parts = []
        if reach.unlisted is not None:
            self_loops = join_evenly(self_loops, reach.unlisted, "root", how="anti")
            parts.append(reach.unlisted.frame.selectExpr("root", "NULL AS reach"))
        max_size = max_in_row_candidates(self.settings.short_list, limits)
        parts.append(
            collect_bounded_sets(
                reach.legs.union(self_loops), ["root"], "leg", "reach", max_size
            )
        )
        if (
            self.plan.hubs is not None
            and (hub_roots := save(flagged_roots.where("into_hub").select("root"))).rows
        ):
            viable_hub_roots = self._onward.promising(
                hub_roots.frame, any_candidate=self.audit
            )
            parts.append(viable_hub_roots.selectExpr("root", "NULL AS reach"))
        return union_all(parts)

    def _openings(self, reach_lists: DataFrame) -> DataFrame:
        """Add the initial `scenario` of each `root`."""
        account_type = self.plan.graph.transfers.schema[
            "src_id"
        ].dataType.simpleString()
        return reach_lists.selectExpr(
            "*", f"{initial_scenario('root', account_type, self.audit)} AS scenario"
        )

    def _take_turns_in_rows(
        self, scenarios: DataFrame, estimated_rows: int
    ) -> DataFrame:
        return self._families(
            repartition_across_cores(
                scenarios, estimated_rows, "root", "scenario.choices"
            )
        )

    def _families(self, scenarios: DataFrame) -> DataFrame:
        """Advance each `scenario` into a `family` array of its forks, and flag whether any is still `open`.

        A scenario with a null `reach` is not advanced.
        """
        max_turns = self.settings.turns_per_pass
        max_scenarios = self.settings.scenarios_per_row
        family = advance_scenario(
            "scenario", "reach", self.plan.limits, max_turns, max_scenarios, self.audit
        )
        return (
            scenarios.selectExpr(
                "root",
                "reach",
                f"if(reach IS NULL, array(scenario), {family}) AS family",
            )
            .selectExpr("*", f"{has_open_scenario('family')} AS open")
            .selectExpr("root", "family", "open", "if(open, reach, NULL) AS reach")
        )

    def _finish_in_rows(self, scenarios: DataFrame) -> DataFrame:
        """Complete scenarios that store their root's reach in the row."""
        return self._finish(
            scenarios,
            lambda pending: _split_families(
                self._take_turns_in_rows(pending.frame, pending.rows)
            ),
        )

    def _finish_by_joins(self, scenarios: DataFrame) -> DataFrame:
        """Complete scenarios of roots whose reach isn't materialized, one turn per pass."""
        forked = fork_scenario(
            "scenario", "next", "combinations IS NOT NULL", "combinations", self.audit
        )
        entries = f"{known_reach_entries('scenario', self.plan.limits)} AS entries"
        joint_reach = self._onward.joint_reach(scenarios)

        def advance_one_turn(pending: SavedResult) -> DataFrame:
            turns = checkpoint(
                repartition_across_cores(
                    pending.frame, pending.rows, "root", "scenario.choices"
                )
                .selectExpr(
                    "root", "scenario", f"{next_arrival('scenario')} AS next", entries
                )
                .selectExpr("*", f"{funds_key_expr('root', 'next')} AS arrival")
            )
            # Sibling scenarios often share an arrival, so deduplicate to search each one only once.
            arrivals = aggregate(
                turns.where("size(next.kept) > 0"), ["arrival"], entries="max(entries)"
            )
            combinations = self._onward.first(arrivals, joint_reach)
            with_combinations = join_evenly(
                turns, save(combinations), "arrival", how="left"
            )
            return with_combinations.selectExpr(
                "root", f"explode({forked}) AS scenario"
            )

        return self._finish(scenarios, advance_one_turn)

    def _finish(
        self, scenarios: DataFrame, step: Callable[[SavedResult], DataFrame]
    ) -> DataFrame:
        """Apply `step` to the open scenarios until none remain, then number and count the scenarios per root."""
        still_open = is_open("scenario")
        finished, finished_count = [], 0
        while True:
            saved = save_table(scenarios, open=f"count_if({still_open})")
            self._guard([*finished, saved.frame], finished_count + saved.rows)
            finished.append(
                saved.frame.where(f"NOT {still_open}").selectExpr(
                    "root", "scenario", "scenario.choices"
                )
            )
            finished_count += saved.rows - saved.figures["open"]
            if saved.figures["open"] == 0:
                break
            scenarios = step(saved.where(still_open))
        all_finished = union_all(finished)
        counts = save(aggregate(all_finished, ["root"], scenario_count="int(count(*))"))
        numbered = number_rows(all_finished, ["root"], ["choices"], "scenario_no")
        return self._unnested(
            join_evenly(numbered, counts, "root", keys_like=all_finished)
        )

    def _guard(self, scenarios: list[DataFrame], per_root_upper_bound: int) -> None:
        max_scenarios = self.settings.most_scenarios
        if max_scenarios is None or per_root_upper_bound <= max_scenarios:
            return
        if oversized_root := find_oversized_group(
            union_all(part.select("root") for part in scenarios),
            unpack_transfer("root"),
            max_scenarios,
        ):
            raise TooManyScenarios(
                f"more than {max_scenarios} scenarios for {oversized_root}: tighten limits or set most_scenarios"
            )

    def untraced(self, roots: DataFrame) -> DataFrame:
        """Return the root-only scenario for roots that have no combination.

        Its literal columns let Spark prune this branch for many filters.
        """
        columns = [
            "0 AS scenario_no",
            "1 AS scenario_count",
            "0 AS depth",
            f"array({to_leg('root', '0')}) AS legs",
        ]
        if self.audit:
            linked_roots = self.plan.links.selectExpr(
                "transfer AS root", "true AS followed"
            ).distinct()
            roots = join_on_keys(roots, linked_roots, "root", how="left")
            record = arrival_record(
                root_arrival("root"),
                "followed IS NOT NULL",
                matched="false",
                audit=True,
            )
            columns += ["1 AS turns", f"array({record}) AS arrivals"]
        return roots.selectExpr(*unpack_transfer("root"), *columns)

    def _unnested(self, numbered: DataFrame) -> DataFrame:
        columns = [
            "scenario_no",
            "scenario_count",
            "element_at(scenario.legs, -1).level AS depth",
            "scenario.legs",
        ]
        if self.audit:
            columns += ["size(scenario.arrivals) AS turns", "scenario.arrivals"]
        return numbered.selectExpr(*unpack_transfer("root"), *columns)


def _split_families(families: DataFrame) -> DataFrame:
    # `family` is never empty. A plain explode would make Spark recompute each array just to check that.
    exploded = families.selectExpr("root", "reach", "explode_outer(family) AS scenario")
    return exploded.selectExpr(
        "root", f"if({is_open('scenario')}, reach, NULL) AS reach", "scenario"
    )
