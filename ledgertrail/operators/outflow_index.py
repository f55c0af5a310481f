"""Block index over the outflows of busy cells in tracing order, materialized once and shared by all arrivals.

Outflows are numbered within their cell and split into *blocks*. Amounts fall into log-scale
*buckets* (`grade`), and each block has a suffix summary of its cell (`outline`): per bucket, the
number of remaining outflows, their min and max amount, and the next block that contains one. Counts
over a window are then the difference of two summaries, and a search can prune infeasible sums and
skip to the next relevant block. It stops as soon as it has the requested number of matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, flatten_struct_columns, union_all
from ledgertrail.functions.arrays import let
from ledgertrail.functions.subset_sum import feasible_sum_intervals
from ledgertrail.operators.cells import CELL_KEY
from ledgertrail.operators.running import OrderedGroups
from ledgertrail.operators.skew import join_evenly
from ledgertrail.scratch import SavedResult, checkpoint, save, repartition_across_cores

_BUCKETS_PER_DOUBLING = 4
# Without false positives from the summaries, a search takes one pass per member plus a few for widely spaced matches.
_SPARE_PASSES = 9
_MAX_BRANCHES = 16
# When matches are dense, scanning this many outflows of a block is enough.
_INITIAL_SCAN_SIZE = 8
_MAX_BLOCKS_PER_READ = 4096


@dataclass(frozen=True)
class MatchResult:
    """The result of `OutflowIndex.first_matches`.

    Attributes:
        found: one row per match, with the search's columns and the match's `positions` and `members`.
        unfinished: the columns of each abandoned search, or None if there are none. These have no rows in `found`.
    """

    found: DataFrame
    unfinished: SavedResult | None


def number_outflows(outflows: DataFrame) -> DataFrame:
    """Add each packed `outflow`'s zero-based row number `no` within its cell, and checkpoint the result."""
    counted = (
        OrderedGroups(outflows, CELL_KEY, ["outflow"])
        .running(so_far=("sum", "1L"))
        .rows()
    )
    return checkpoint(counted.selectExpr(*CELL_KEY, "outflow", "so_far - 1 AS no"))


def amount_bucket_bounds(outflows: DataFrame) -> DataFrame:
    """Return the min and max amount and epoch second, and the `latest` packed `outflow`, per cell and amount bucket."""
    return aggregate(
        outflows,
        [*CELL_KEY, f"{_amount_bucket_expr('outflow')} AS grade"],
        smallest="min(outflow.deal_money)",
        largest="max(outflow.deal_money)",
        first_second="unix_seconds(min(outflow.deal_time))",
        last_second="unix_seconds(max(outflow.deal_time))",
        latest="max(outflow)",
    )


class OutflowIndex:
    """Block index over the output of `number_outflows`. Amounts must be non-negative."""

    def __init__(self, numbered_outflows: DataFrame, block_size: int):
        self._block_size = block_size
        with_blocks = numbered_outflows.selectExpr("*", f"no DIV {block_size} AS block")
        self._blocks = save(
            aggregate(
                with_blocks.unionByName(
                    _build_block_summaries(with_blocks, block_size),
                    allowMissingColumns=True,
                ),
                [*CELL_KEY, "block"],
                outflows="sort_array(collect_list(outflow))",
                outline="sort_array(collect_list(grade))",
                last_second="unix_seconds(max(outflow.deal_time))",
            )
        )

    def supplies(self, windows: DataFrame) -> DataFrame:
        """Summarize the outflows in each window, using two lookups regardless of its length.

        Args:
            windows: materialized rows with a cell key, the first and last epoch second as `opens` and
                `closes`, and the minimum relevant amount as `least`.

        Returns:
            The rows whose window may contain such an outflow, with its `first_no`, `last_no` and
            `supply`: per amount bucket (`grade`), the exact `count`, the count `beyond` the window,
            and bounds on the `smallest` and `largest` amount.
        """
        offsets = self._marks(
            windows.selectExpr(
                *CELL_KEY, "explode(array(opens, closes + 1)) AS second"
            ).distinct()
        )
        starts = offsets.frame.selectExpr(
            *CELL_KEY, "second AS opens", "no AS first_no", "outline"
        )
        stops = offsets.frame.selectExpr(
            *CELL_KEY,
            "second - 1 AS closes",
            "no AS stop_no",
            "map_from_arrays(outline.grade, outline.count) AS later",
        )
        with_start = join_evenly(
            windows, SavedResult(starts, offsets.figures), *CELL_KEY, "opens"
        )
        with_range = join_evenly(
            with_start,
            SavedResult(stops, offsets.figures),
            *CELL_KEY,
            "closes",
            how="left",
            keys_like=windows,
        )
        count_after = "coalesce(try_element_at(later, part.grade), 0L)"
        bucket_stats = f"""transform(
            filter(outline, part -> part.largest >= least AND part.count > {count_after}),
            part -> struct(part.grade, part.count - {count_after} AS count, {count_after} AS beyond, part.smallest, part.largest)
        )"""
        # Filtering on the array's size would evaluate the array expression twice.
        return with_range.selectExpr(
            *windows.columns,
            "first_no",
            "coalesce(stop_no - 1, array_max(outline.last_no)) AS last_no",
            f"explode(filter(array({bucket_stats}), parts -> size(parts) > 0)) AS supply",
        )

    def first_matches(
        self, searches: DataFrame, max_members: int, is_eligible: Callable[[str], str]
    ) -> MatchResult:
        """Find the lexicographically first sets of outflows whose sum is in a band while no shorter prefix's is.

        Each search keeps a few *branches*: a prefix and the range of the cell that may hold its next
        member. Every pass reads a block or two for the earliest branches. Summaries can give false
        positives when amounts within a bucket differ, and a search that keeps hitting them is abandoned.

        Args:
            searches: rows from `supplies` with a unique `search` ID, the exclusive band bounds `low` and
                `high`, and the number of matches `wanted`.
            is_eligible: builds a SQL predicate over the columns of `searches` for whether an outflow may be a member.
        """
        search_columns = [
            name for name in searches.columns if name not in ("first_no", "supply")
        ]
        eligible_buckets = "filter(supply, part -> part.smallest < high)"
        outflows_type = self._blocks.frame.schema["outflows"].dataType.simpleString()
        branches = searches.selectExpr(
            *search_columns,
            f"map_from_entries(transform({eligible_buckets}, part -> struct(part.grade, part.beyond))) AS beyond",
            "CAST(array() AS ARRAY<BIGINT>) AS positions",
            f"CAST(array() AS {outflows_type}) AS members",
            "0D AS subtotal",
            "false AS matched",
            "first_no AS from_no",
            "last_no AS to_no",
            "1 AS blocks",
        )
        active = save(branches.selectExpr("*", "1 AS turn", "true AS open"))
        matches = []
        for pass_no in range(max_members + _SPARE_PASSES):
            should_expand = (
                f"NOT matched AND turn <= {min(max(pass_no, 1) ** 2, _MAX_BRANCHES)}"
            )
            expanded = self._read(
                active.where(should_expand),
                [*search_columns, "beyond"],
                max_members,
                is_eligible,
            )
            deferred = active.frame.where(f"open AND NOT ({should_expand})").select(
                branches.columns
            )
            active = save(
                _prune_and_rank_branches(deferred.unionByName(expanded)),
                open="count_if(open)",
            )
            matches.append(
                active.frame.where("NOT open").select(
                    *search_columns, "positions", "members"
                )
            )
            if active.figures["open"] == 0:
                return MatchResult(union_all(matches), None)
        return MatchResult(
            union_all(matches),
            save(active.frame.where("NOT matched AND turn = 1").select(search_columns)),
        )

    def _marks(self, seconds: DataFrame) -> SavedResult:
        """For each distinct cell and `second`, look up the `no` and suffix summary of the first outflow at or after it."""
        block_ends = aggregate(
            self._blocks.frame, [*CELL_KEY, "last_second AS second"], block="min(block)"
        )
        # Both sides have at most one row per second, regardless of how many transfers the cell has.
        window_spec = f"PARTITION BY {', '.join(flatten_struct_columns(seconds, CELL_KEY))} ORDER BY second DESC"
        block_lookups = (
            seconds.unionByName(block_ends, allowMissingColumns=True)
            .selectExpr(
                *CELL_KEY,
                "second",
                "block IS NULL AS asked",
                f"min(block) OVER ({window_spec}) AS block",
            )
            .where("asked")
        )
        earlier_outflows = (
            "filter(outflows, outflow -> unix_seconds(outflow.deal_time) < second)"
        )
        summary = """transform(outline, part -> struct(
            part.grade, part.count - size(passed) + size(array_remove(passed, part.grade)) AS count,
            part.smallest, part.largest, part.last_no
        ))"""
        return save(
            join_evenly(self._blocks.frame, save(block_lookups), *CELL_KEY, "block")
            .selectExpr(
                "*",
                f"transform({earlier_outflows}, outflow -> {_amount_bucket_expr('outflow')}) AS passed",
            )
            .selectExpr(
                *CELL_KEY,
                "second",
                f"block * {self._block_size} + size(passed) AS no",
                f"{summary} AS outline",
            )
        )

    def _read(
        self,
        branches: SavedResult,
        passthrough_columns: list[str],
        max_members: int,
        is_eligible: Callable[[str], str],
    ) -> DataFrame:
        """Expand each branch into its first few viable extensions, plus its remaining range if that may hold more."""
        block_size = self._block_size
        last_block = (
            f"least(from_no DIV {block_size} + blocks - 1, to_no DIV {block_size})"
        )
        probes = branches.frame.selectExpr(
            "*", f"explode(sequence(from_no DIV {block_size}, {last_block})) AS block"
        )
        remaining_buckets = """filter(
            transform(filter(outline, part -> part.last_no >= from_no AND subtotal + part.smallest < high), part ->
                struct(part.count - beyond[part.grade] AS count, part.smallest, part.largest, part.next_block)
            ),
            part -> part.count > 0
        )"""
        candidate_sum = "subtotal + outflow.deal_money"
        is_viable = f"{candidate_sum} < high AND {_overlaps_target_range(candidate_sum, candidate_sum)} AND {is_eligible('outflow')}"

        def scan_viable_positions(scan_size: int) -> str:
            scanned = f"slice(outflows, int(start % {block_size}) + 1, int(least(to_no - start + 1, {scan_size})))"
            return f"array_compact(transform({scanned}, (outflow, at) -> if({is_viable}, start + at, NULL)))"

        viable_positions = let(
            "early",
            scan_viable_positions(_INITIAL_SCAN_SIZE),
            f"if(size(early) > wanted, early, {scan_viable_positions(block_size)})",
        )
        outflow = f"outflows[int(no % {block_size})]"
        new_subtotal = f"(subtotal + {outflow}.deal_money)"
        viable_buckets = f"filter(stock, part -> {_overlaps_target_range('subtotal + part.smallest', 'subtotal + part.largest')})"
        resume_position = f"coalesce(get(useful, wanted), if(is_last, {block_size} * array_min({viable_buckets}.next_block), NULL))"
        remaining_members = f"if(low < 0, 0, {max_members - 1} - size(members))"
        return (
            join_evenly(
                repartition_across_cores(probes, branches.rows, "search"),
                self._blocks,
                *CELL_KEY,
                "block",
                keys_like=probes,
            )
            .selectExpr(
                "*",
                f"greatest(from_no, block * {block_size}) AS start",
                f"block = {last_block} AS is_last",
            )
            .selectExpr("*", f"{remaining_buckets} AS stock")
            .selectExpr(
                "*",
                f"{feasible_sum_intervals('stock', 'low', 'high', remaining_members)} AS goals",
            )
            .selectExpr("*", f"{viable_positions} AS useful")
            .selectExpr(
                "*",
                f"posexplode(concat(array({resume_position}), slice(useful, 1, wanted))) AS (place, no)",
            )
            .where("no <= to_no")
            .selectExpr(
                *passthrough_columns,
                "if(place = 0, positions, concat(positions, array(no))) AS positions",
                f"if(place = 0, members, concat(members, array({outflow}))) AS members",
                f"if(place = 0, subtotal, {new_subtotal}) AS subtotal",
                f"place > 0 AND {new_subtotal} > low AS matched",
                "if(place = 0, no, no + 1) AS from_no",
                f"CASE WHEN place > 0 THEN last_no WHEN is_last THEN to_no ELSE (block + 1) * {block_size} - 1 END AS to_no",
                f"if(place = 0 AND size(useful) <= wanted, least(4 * blocks, {_MAX_BLOCKS_PER_READ}), 1) AS blocks",
            )
            .where(f"matched OR size(members) < {max_members} AND from_no <= to_no")
        )


def _amount_bucket_expr(outflow: str) -> str:
    return f"coalesce(int(floor(log2({outflow}.deal_money) * {_BUCKETS_PER_DOUBLING})), -2147483647)"


def _overlaps_target_range(min_sum: str, max_sum: str) -> str:
    return f"exists(goals, goal -> {max_sum} > goal.low AND {min_sum} < goal.high)"


def _build_block_summaries(outflows: DataFrame, block_size: int) -> DataFrame:
    """Return, per cell and block, a `grade` summary struct for each amount bucket in that block or a later one."""
    bucketed = outflows.selectExpr("*", f"{_amount_bucket_expr('outflow')} AS grade")
    last_blocks = save(
        aggregate(bucketed, [*CELL_KEY, "grade"], last_block="max(block)")
    )
    blocks = outflows.where(f"no % {block_size} = 0").select(*CELL_KEY, "block")
    filler_rows = join_evenly(blocks, last_blocks, *CELL_KEY).where(
        "block <= last_block"
    )
    pointers = bucketed.where("block > 0").selectExpr(
        *CELL_KEY, "grade", "block - 1 AS block", "block AS next_block"
    )
    block_stats = aggregate(
        bucketed.unionByName(filler_rows, allowMissingColumns=True).unionByName(
            pointers, allowMissingColumns=True
        ),
        [*CELL_KEY, "grade", "-block AS backwards"],
        here="count(no)",
        smallest_here="min(outflow.deal_money)",
        largest_here="max(outflow.deal_money)",
        last_here="max(no)",
        adjacent="min(next_block)",
    )
    suffix_stats = OrderedGroups(
        checkpoint(block_stats), [*CELL_KEY, "grade"], ["backwards"]
    ).running(
        count=("sum", "here"),
        smallest=("min", "smallest_here"),
        largest=("max", "largest_here"),
        last_no=("max", "last_here"),
        next_block=("min", "adjacent"),
    )
    return suffix_stats.rows().selectExpr(
        *CELL_KEY,
        "-backwards AS block",
        "struct(grade, count, smallest, largest, last_no, next_block) AS grade",
    )


def _prune_and_rank_branches(branches: DataFrame) -> DataFrame:
    """Drop branches that sort after a search's last requested match, and rank the rest as `turn`.

    A search is `open` while it has an unmatched branch. Its row count is bounded by its passes and reads.
    """
    running_window = "OVER (PARTITION BY search ORDER BY concat(positions, array(from_no)) ROWS UNBOUNDED PRECEDING)"
    return (
        branches.selectExpr(
            "*",
            f"count_if(matched) {running_window} AS matches",
            f"count_if(NOT matched) {running_window} AS turn",
        )
        .where("matches - int(matched) < wanted")
        .selectExpr(
            "* EXCEPT (matches)", "max(turn) OVER (PARTITION BY search) > 0 AS open"
        )
    )
