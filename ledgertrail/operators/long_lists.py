"""Distributed versions of the `combinations` searches, for candidate lists too long for one row, such as a payroll run.

Subsets are extended by joins, one member at a time. Each *prefix* (a partial subset) is a row, and
it is joined to the candidates in blocks that are distributed across many tasks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, flatten_struct_columns, union_all
from ledgertrail.functions.rules import (
    band_upper_bound,
    band_lower_bound,
    can_reach_band,
    is_in_band,
    is_below_upper_bound,
)
from ledgertrail.functions.subset_sum import (
    closeness_sort_key,
    closest_combination_in_band,
)
from ledgertrail.functions.transfer import to_cents, total_cents
from ledgertrail.limits import Limits
from ledgertrail.operators.running import OrderedGroups, number_rows
from ledgertrail.operators.skew import join_evenly
from ledgertrail.scratch import (
    SavedResult,
    checkpoint,
    save,
    save_table,
    repartition_across_cores,
)

_BLOCK_SIZE = 1000
_NUM_AMOUNT_BUCKETS = 16
_GROWTH_FACTOR = 4


class LongListSearch:
    """Subset-sum search over the materialized candidates of any number of arrivals at once."""

    def __init__(self, candidates: DataFrame):
        self._candidates = candidates

    def arrivals(self) -> DataFrame:
        """Return the distinct `arrival` values."""
        return self._candidates.select("arrival").distinct()

    def first(self, limits: Limits, *, backwards: bool = False) -> DataFrame:
        """Return the first `combinations` of each `arrival` that has any.

        Each iteration extends only an arrival's earliest unmatched prefixes and prunes everything
        that sorts after its `combine_count`-th match, so a list with many matches is scanned only a
        few times. The batch size grows geometrically, so a list with few matches takes a logarithmic
        number of iterations.
        """
        prefixes = self._single_members(limits, backwards)
        batch_size = 1
        while True:
            ranked = OrderedGroups(
                checkpoint(prefixes), ["arrival"], ["positions"]
            ).running(
                match_rank=("sum", "int(matched)"),
                open_rank=("sum", "int(NOT matched)"),
            )
            within_limit = ranked.rows().where(
                f"match_rank - int(matched) < {limits.combine_count}"
            )
            active = save_table(within_limit, open="count_if(NOT matched)")
            if active.figures["open"] == 0:
                sorted_combinations = (
                    "sort_array(collect_list(struct(positions, members))).members"
                )
                return aggregate(
                    active.frame, ["arrival"], combinations=sorted_combinations
                )
            in_batch = f"NOT matched AND open_rank <= {batch_size}"
            carried_over = active.frame.where(f"NOT ({in_batch})").select(
                *prefixes.columns
            )
            prefixes = carried_over.unionByName(
                self._extend(active.frame.where(in_batch), limits, backwards)
            )
            batch_size *= _GROWTH_FACTOR

    def every(self, limits: Limits) -> DataFrame:
        """Return all combinations as `arrival`, `positions`, `total` and `combination_no`."""
        prefixes = self._single_members(limits)
        matches = []
        while True:
            saved = save(prefixes, open="count_if(NOT matched)")
            matches.append(
                saved.frame.where("matched").select("arrival", "positions", "total")
            )
            if saved.figures["open"] == 0:
                return number_rows(
                    union_all(matches), ["arrival"], ["positions"], "combination_no"
                )
            prefixes = self._extend(saved.frame.where("NOT matched"), limits)

    def closest(self, limits: Limits, sample_size: int) -> DataFrame:
        """Return each `arrival` with its `best` match as a `closeness_sort_key`, or null if it has none.

        Among candidates with the same amount, only the first few can be in the best match. Searching
        a sample of `sample_size` remaining candidates gives an upper bound on the gap. All of them are
        then searched by increasing subset size: the last member is looked up by the remaining amount,
        and an arrival stops early once no larger subset can improve on its best match.
        """
        eligible = checkpoint(
            _top_n_candidates(
                self._candidates,
                limits.most_members,
                "candidate",
                "candidate.deal_money",
            )
        )
        sample = _top_n_candidates(eligible, max(sample_size, 1), "xxhash64(candidate)")
        sample_lists = aggregate(
            sample,
            ["arrival", "target"],
            candidates="sort_array(collect_list(candidate))",
        )
        best = save(
            sample_lists.selectExpr(
                "arrival",
                f"{closest_combination_in_band('candidates', 'target', limits)} AS best",
            )
        )
        return LongListSearch(eligible)._improve(best, limits)

    def _improve(self, best: SavedResult, limits: Limits) -> DataFrame:
        prefixes = checkpoint(self._single_members(limits))
        matches = prefixes.where("matched")
        for subset_size in range(1, limits.most_members + 1):
            scored_matches = matches.selectExpr(
                "arrival", f"{closeness_sort_key('members', 'target')} AS best"
            )
            best = save_table(
                aggregate(
                    best.frame.union(scored_matches), ["arrival"], best="min(best)"
                )
            )
            improvable = best.frame.where(
                f"best IS NULL OR best.gap_cents > 0 OR best.member_count > {subset_size}"
            )
            gaps = save(improvable.selectExpr("arrival", "best.gap_cents AS gap"))
            if gaps.rows == 0 or subset_size == limits.most_members:
                break
            prefixes = join_evenly(prefixes, gaps, "arrival", how="semi")
            if subset_size > 1:
                prefixes = checkpoint(self._extend(prefixes, limits))
            matches = self._completions(prefixes, gaps, limits)
        return best.frame

    @cached_property
    def _blocks(self) -> SavedResult:
        numbered = number_rows(
            self._candidates, ["arrival"], ["candidate"], "candidate_no"
        )
        return save(
            numbered.selectExpr("*", f"candidate_no DIV {_BLOCK_SIZE} AS block")
        )

    def _single_members(self, limits: Limits, backwards: bool = False) -> DataFrame:
        """Build the one-member prefixes, each with statistics of its candidate list for pruning infeasible ones.

        The statistics are a few amount buckets (`grades`), each with its min and max amount and position.
        """
        eligible = self._blocks.frame.where(
            is_below_upper_bound("candidate.deal_money", "target", limits)
        )
        bucket_stats = aggregate(
            eligible,
            [
                "arrival",
                f"floor(candidate.deal_money / {band_upper_bound('target', limits)} * {_NUM_AMOUNT_BUCKETS})",
            ],
            smallest="min(candidate.deal_money)",
            largest="max(candidate.deal_money)",
            first_no="min(candidate_no)",
            last_no="max(candidate_no)",
        )
        bounds = aggregate(
            bucket_stats,
            ["arrival"],
            grades="collect_list(struct(smallest, largest, first_no, last_no))",
        )
        with_bounds = join_evenly(eligible, save(bounds), "arrival")
        empty_prefixes = with_bounds.selectExpr(
            "*", "array() AS positions", "array() AS members", "0D AS total"
        )
        return _extend_prefixes(empty_prefixes, limits, backwards)

    def _extend(
        self, prefixes: DataFrame, limits: Limits, backwards: bool = False
    ) -> DataFrame:
        """Extend each prefix with each candidate after its last member, or before it if `backwards`."""
        first_pos = "array_min(grades.first_no)"
        last_pos = "array_max(grades.last_no)"
        if backwards:
            last_pos = f"least({last_pos}, element_at(positions, -1) - 1)"
        else:
            first_pos = f"greatest({first_pos}, element_at(positions, -1) + 1)"
        probes = prefixes.where("size(grades) > 0").selectExpr(
            "*", f"{first_pos} AS first_no", f"{last_pos} AS last_no"
        )
        probes = probes.selectExpr(
            "*",
            f"explode(sequence(first_no DIV {_BLOCK_SIZE}, last_no DIV {_BLOCK_SIZE})) AS block",
        )
        probes = repartition_across_cores(
            probes.drop("target"), self._blocks.rows, "arrival", "positions", "block"
        )
        extensions = join_evenly(probes, self._blocks, "arrival", "block")
        return _extend_prefixes(
            extensions.where("candidate_no BETWEEN first_no AND last_no"),
            limits,
            backwards,
        )

    def _completions(
        self, prefixes: DataFrame, gaps: SavedResult, limits: Limits
    ) -> DataFrame:
        """Return matches that add one member to a prefix, including all those within their arrival's `gap`.

        Candidates are binned by amount (`shelf`). Each bin is as wide as the gap, so a prefix probes only three.
        """
        # The 1e34 cap is far above any sum of valid amounts, however wide the band is.
        max_gap = to_cents(
            f"least(greatest(target, {band_upper_bound('target', limits)}), 1e34)"
        )
        bin_width = f"(coalesce(gap, {max_gap} + {limits.most_members}) + 1)"
        remaining_cents = f"({to_cents('target')} - {total_cents('members')})"
        bin_start = f"{remaining_cents} - pmod({remaining_cents}, {bin_width})"
        candidate_cents = to_cents("candidate.deal_money")
        probes = join_evenly(prefixes, gaps, "arrival").selectExpr(
            *prefixes.columns,
            f"explode(array({bin_start} - {bin_width}, {bin_start}, {bin_start} + {bin_width})) AS shelf",
        )
        binned_candidates = join_evenly(self._blocks.frame, gaps, "arrival").selectExpr(
            "arrival",
            "candidate",
            "candidate_no",
            f"{candidate_cents} - pmod({candidate_cents}, {bin_width}) AS shelf",
        )
        return (
            join_evenly(probes, save(binned_candidates), "arrival", "shelf")
            .where("candidate_no > element_at(positions, -1)")
            .where(is_in_band("total + candidate.deal_money", "target", limits))
            .selectExpr(
                "arrival", "target", "concat(members, array(candidate)) AS members"
            )
        )


def _top_n_candidates(
    candidates: DataFrame, n: int, order_by: str, *extra_keys: str
) -> DataFrame:
    """Return the top `n` candidates per arrival and `extra_keys`. Spark applies the limit in each task before the shuffle."""
    partition_by = ", ".join(
        [*flatten_struct_columns(candidates, ["arrival"]), *extra_keys]
    )
    ranked = candidates.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place",
    )
    return ranked.where(f"place <= {n}").drop("place")


def _extend_prefixes(
    extensions: DataFrame, limits: Limits, backwards: bool
) -> DataFrame:
    """Append each row's `candidate` to its prefix, and keep the subsets that are in the band or can still reach it.

    A subset keeps only the amount buckets (`grades`) that have candidates left in the search direction
    and can keep its total below the upper bound. With one member left, a bucket must also be able to
    bring the total into the band.
    """
    members_left = f"({limits.most_members} - size(positions))"
    is_usable_bucket = f"""
        {"grade.first_no < candidate_no" if backwards else "grade.last_no > candidate_no"}
        AND {is_below_upper_bound("total + grade.smallest", "target", limits)}
        AND ({members_left} > 1 OR {can_reach_band("total + grade.largest", "target", limits)})
    """
    is_feasible = can_reach_band(
        f"total + {members_left} * array_max(grades.largest)", "target", limits
    )
    return (
        extensions.selectExpr(
            "arrival",
            "target",
            "grades",
            "candidate_no",
            "concat(positions, array(candidate_no)) AS positions",
            "concat(members, array(candidate)) AS members",
            "total + candidate.deal_money AS total",
        )
        .where(is_below_upper_bound("total", "target", limits))
        .selectExpr(
            "* EXCEPT (grades, candidate_no)",
            f"filter(grades, grade -> {members_left} > 0 AND {is_usable_bucket}) AS grades",
            f"total > {band_lower_bound('target', limits)} AS matched",
        )
        .where(f"matched OR {is_feasible}")
    )
