"""Split detection: subset-sum searches for candidates that add up to approximately the amount received.

Every search takes a DataFrame of candidates with three columns:

- `arrival`: any value that identifies the incoming funds to match.
- `target`: the amount of those funds.
- `candidate`: a transfer struct with a non-negative amount, unique per arrival.

An arrival may have any number of candidates. A short list is collected into an array and searched
in-row. A long list is never collected: `long_lists` computes the same results using joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, join_on_keys, union_all
from ledgertrail.functions.subset_sum import (
    all_combinations_in_band,
    closest_combination_in_band,
    first_combinations_in_band,
    max_in_row_candidates,
)
from ledgertrail.limits import Limits
from ledgertrail.operators.long_lists import LongListSearch
from ledgertrail.operators.running import collect_bounded_sets
from ledgertrail.operators.skew import join_evenly
from ledgertrail.scratch import checkpoint, save

# Per-row limits on the number of transfers collected and the number of subsets enumerated.
MAX_SHORT_LIST_SIZE = 500
_SETS_PER_ROW = 200_000


@dataclass(frozen=True)
class CombinationSearch:
    """Subset-sum searches over candidates. `short_list` selects the execution strategy and never affects results.

    A *match* is a set of up to `combine_num` candidates whose sum is within the tolerance band. A
    *combination* is a match that, in tracing order, has no proper prefix that is also a match.
    """

    limits: Limits
    short_list: int = MAX_SHORT_LIST_SIZE

    def first(self, candidates: DataFrame) -> DataFrame:
        """Return one row per `arrival` with its first `combine_count` `combinations`, each an array of transfers.

        Combinations are ordered by member position, not by closeness to the target. The array is
        empty for an arrival that has candidates but no combination.
        """

        def join_search(long_lists: LongListSearch) -> DataFrame:
            results = join_on_keys(
                long_lists.arrivals(),
                long_lists.first(self.limits),
                "arrival",
                how="left",
            )
            return results.selectExpr(
                "arrival", "coalesce(combinations, array()) AS combinations"
            )

        in_row_expr = first_combinations_in_band("candidates", "target", self.limits)
        return self._search(
            candidates,
            self.short_list,
            in_row_expr,
            ["answer AS combinations"],
            join_search,
        )

    def every(self, candidates: DataFrame) -> DataFrame:
        """Return one row per `arrival` and combination, with no cap: `combination_no`, `positions` and `total`."""
        total_expr = "aggregate(positions, 0D, (subtotal, place) -> subtotal + candidates[place].deal_money)"
        combinations_expr = all_combinations_in_band(
            "candidates", "target", self.limits
        )
        in_row_expr = f"transform({combinations_expr}, (positions, no) -> struct(no AS combination_no, positions, {total_expr} AS total))"
        return self._search(
            candidates,
            self._exhaustible,
            in_row_expr,
            ["inline(answer)"],
            lambda long_lists: long_lists.every(self.limits),
        )

    def closest(self, candidates: DataFrame) -> DataFrame:
        """Return the `members` and `gap_cents` of the match closest to the target, for each `arrival` with a match.

        Ties are broken by fewest members, then by earliest position.
        """
        in_row_expr = closest_combination_in_band("candidates", "target", self.limits)
        best_matches = self._search(
            candidates,
            self._exhaustible,
            in_row_expr,
            ["answer AS best"],
            lambda long_lists: long_lists.closest(self.limits, self._exhaustible),
        )
        return best_matches.where("best IS NOT NULL").select(
            "arrival", "best.members", "best.gap_cents"
        )

    def earliest(self, candidates: DataFrame) -> DataFrame:
        """Return the earliest `completed_at` and the `fewest_members` of any match, for each `arrival` with a match.

        When searching backwards from the last member, the first match is the one that completes
        earliest. One such search per size gives both values without enumerating all matches.
        """
        single_match_limits = replace(self.limits, combine_count=1)
        limits_by_size = [
            replace(single_match_limits, combine_num=size)
            for size in range(1, self.limits.most_members + 1)
        ]
        search_exprs = [
            first_combinations_in_band("candidates", "target", limits, backwards=True)
            for limits in limits_by_size
        ]

        def join_search(long_lists: LongListSearch) -> DataFrame:
            results = union_all(
                long_lists.first(limits, backwards=True) for limits in limits_by_size
            )
            return results.selectExpr("arrival", "explode(combinations) AS members")

        in_row_expr = f"concat({', '.join(search_exprs[: max_in_row_candidates(len(search_exprs), self.limits)])})"
        matches = self._search(
            candidates,
            self.short_list,
            in_row_expr,
            ["explode(answer) AS members"],
            join_search,
        )
        return aggregate(
            matches,
            ["arrival"],
            completed_at="min(members[0].deal_time)",
            fewest_members="min(size(members))",
        )

    @property
    def _exhaustible(self) -> int:
        """The maximum length of a short list whose subsets can all be enumerated in one row."""

        def count_subsets(length: int) -> int:
            return sum(
                math.comb(length, size + 1)
                for size in range(min(length, self.limits.most_members))
            )

        return next(
            (
                length
                for length in range(self.short_list)
                if count_subsets(length + 1) > _SETS_PER_ROW
            ),
            self.short_list,
        )

    def _search(
        self,
        candidates: DataFrame,
        max_list_size: int,
        in_row_expr: str,
        output_exprs: list[str],
        join_search: Callable[[LongListSearch], DataFrame],
    ) -> DataFrame:
        """Search lists of up to `max_list_size` candidates with `in_row_expr`, and the rest with `join_search`.

        The in-row result is stored in the `answer` column and projected with `output_exprs`.
        """
        candidate_lists = collect_bounded_sets(
            candidates,
            ["arrival", "target"],
            "candidate",
            "candidates",
            max_in_row_candidates(max_list_size, self.limits),
        )
        in_row_results = save(
            candidate_lists.selectExpr(
                "arrival",
                "candidates IS NULL AS is_long",
                f"if(candidates IS NULL, NULL, {in_row_expr}) AS answer",
            ),
            long="count_if(is_long)",
        )
        short_list_results = in_row_results.frame.where("NOT is_long").selectExpr(
            "arrival", *output_exprs
        )
        if in_row_results.figures["long"] == 0:
            return short_list_results
        long_list_arrivals = save(
            in_row_results.frame.where("is_long").select("arrival")
        )
        long_lists = LongListSearch(
            checkpoint(
                join_evenly(candidates, long_list_arrivals, "arrival", how="semi")
            )
        )
        return short_list_results.unionByName(join_search(long_lists))
