"""Fast path for finding the combinations of arrivals in a busy cell.

Nearly all combinations are found among the first outflows of their window. A cell's outflows are
therefore split into *pages*, and the windows that start in the same page are searched together, in
that page and the next. A task holds two pages and a bounded shard of their windows, regardless of
the cell's size.

Results are exact. A window whose result depends on later pages, or that exceeds the step limit,
is returned as `undecided` and falls back to `operators.outflow_index`.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgertrail.frames import aggregate, join_on_keys, flatten_struct_columns
from ledgertrail.functions.rules import TOLERANCE_FACTOR
from ledgertrail.operators.cells import CELL_KEY
from ledgertrail.operators.skew import join_evenly
from ledgertrail.scratch import SavedResult, checkpoint, save

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAGE_KEY = [*CELL_KEY, "page"]
_WINDOWS_PER_TASK = 20_000
_MOST_STEPS = 256
_COMPARISONS_PER_STEP = 2**17
_MIN_STRIDE = 8


class OutflowPages:
    """Pages of `outflow_index.number_outflows`, with the `outflow_index.amount_bucket_bounds` of the same outflows."""

    def __init__(
        self, numbered_outflows: DataFrame, grades: SavedResult, page_size: int
    ):
        paged = numbered_outflows.selectExpr(
            *CELL_KEY, "outflow", f"no DIV {page_size} AS page"
        )
        page_ends = aggregate(
            paged, _PAGE_KEY, page_end="unix_seconds(max(outflow.deal_time))"
        )
        window_spec = f"PARTITION BY {', '.join(flatten_struct_columns(page_ends, CELL_KEY))} ORDER BY page"
        self._ends = save(
            page_ends.selectExpr(
                "*", f"lag(page_end) OVER ({window_spec}) AS previous_end"
            )
        )
        overlapping = paged.selectExpr(
            *CELL_KEY, "outflow", "stack(2, page - 1, page) AS page"
        ).where("page >= 0")
        is_full = f"count(*) = {2 * page_size}"
        pages = aggregate(
            overlapping,
            _PAGE_KEY,
            outflows="sort_array(collect_list(outflow))",
            is_full=is_full,
        )
        summary = (
            "collect_list(struct(smallest, largest, first_second, last_second, latest))"
        )
        self._pages = checkpoint(
            join_on_keys(
                pages, aggregate(grades.frame, CELL_KEY, outline=summary), *CELL_KEY
            )
        )

    def search(
        self, windows: DataFrame, max_members: int, max_matches: int
    ) -> DataFrame:
        """Find each window's first `max_matches` sets whose sum is in its band while no shorter prefix's is.

        Args:
            windows: materialized rows with a unique `request` ID, a cell key, the first and last epoch
                second as `opens` and `closes`, the minimum candidate amount as `least`, and the
                exclusive band bounds `low` and `high`.

        Returns:
            The rows that have a candidate, with one such candidate as `first_candidate` and their
            `combinations`, plus the `undecided` rows, for which those two columns are undefined.
        """
        starts_in_page = "opens <= closes AND opens <= page_end AND (previous_end IS NULL OR opens > previous_end)"
        paged_windows = join_evenly(
            windows, self._ends, *CELL_KEY, where=starts_in_page
        )
        shard_counts = save(
            aggregate(
                paged_windows, _PAGE_KEY, shares=f"ceil(count(*) / {_WINDOWS_PER_TASK})"
            )
        )
        salted_windows = join_evenly(
            paged_windows, shard_counts, *_PAGE_KEY
        ).selectExpr(
            *windows.columns, "page", "pmod(xxhash64(request), shares) AS share"
        )
        replicated_pages = join_evenly(
            self._pages, shard_counts, *_PAGE_KEY
        ).selectExpr(
            *_PAGE_KEY,
            "outflows",
            "is_full",
            "outline",
            "explode(sequence(0L, shares - 1)) AS share",
        )
        outflow_type = self._pages.schema[
            "outflows"
        ].dataType.elementType.simpleString()
        input_fields = [f"{name} {data_type}" for name, data_type in windows.dtypes]
        result_fields = [
            f"first_candidate {outflow_type}",
            f"combinations ARRAY<ARRAY<{outflow_type}>>",
            "undecided BOOLEAN",
        ]
        schema = StructType.fromDDL(", ".join(input_fields + result_fields))
        utc_arrow_schema = to_arrow_schema(schema)

        def search_page(requests: pa.Table, page: pa.Table) -> pa.Table:
            return _search_page(
                requests, page, max_members, max_matches, utc_arrow_schema
            )

        # Both sides derive from `shard_counts`, so re-alias their columns to avoid ambiguous references in Spark.
        left, right = (
            side.toDF(*side.columns).groupBy(*_PAGE_KEY, "share")
            for side in (salted_windows, replicated_pages)
        )
        return left.cogroup(right).applyInArrow(search_page, schema)


@dataclass(frozen=True)
class _SearchBatch:
    """Search parameters, with one array element per window.

    `smallest` and `largest` bound the amounts of the window's candidates below `high`, including
    those past the loaded pages when the window is truncated (`cut_off`).
    """

    start: np.ndarray
    stop: np.ndarray
    cut_off: np.ndarray
    least: np.ndarray
    low: np.ndarray
    high: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def _search_page(
    requests: pa.Table,
    page: pa.Table,
    max_members: int,
    max_matches: int,
    schema: pa.Schema,
) -> pa.Table:
    outflow_type = schema.field("first_candidate").type
    summary = page["outline"][0].values
    outflows = page["outflows"][0].values.cast(outflow_type)
    latest = summary.field("latest").cast(outflow_type)
    seconds = outflows.field("deal_time").cast(pa.int64()).to_numpy() // 10**6
    amounts = outflows.field("deal_money").to_numpy()
    window_start, window_end, min_amount, low, high = (
        requests[name].to_numpy()
        for name in ("opens", "closes", "least", "low", "high")
    )

    smallest = np.full(len(requests), np.inf)
    largest = np.zeros(len(requests))
    candidate_idx = np.full(len(requests), -1)
    bucket_bounds = [
        summary.field(name).to_numpy()
        for name in ("smallest", "largest", "first_second", "last_second")
    ]
    for bucket_idx, (lower, upper, first, last, amount) in enumerate(
        zip(*bucket_bounds, latest.field("deal_money").to_numpy())
    ):
        overlaps = (
            (first <= window_end) & (last >= window_start) & (upper >= min_amount)
        )
        np.minimum(
            smallest, np.maximum(lower, min_amount), out=smallest, where=overlaps
        )
        np.maximum(
            largest,
            np.minimum(upper, high),
            out=largest,
            where=overlaps & (lower < high),
        )
        candidate_idx[overlaps & (last <= window_end) & (amount >= min_amount)] = (
            len(outflows) + bucket_idx
        )

    start = np.searchsorted(seconds, window_start)
    stop = np.searchsorted(seconds, window_end, "right")
    truncated = page["is_full"][0].as_py() & (stop == len(outflows))
    searches = _SearchBatch(
        start, stop, truncated, min_amount, low, high, smallest, largest
    )
    search_ids, sizes, member_indices, undecided = _find_first_combinations(
        amounts, searches, max_members, max_matches
    )
    unbounded_searches = replace(
        searches, low=np.full(len(requests), -1.0), high=np.full(len(requests), np.inf)
    )
    ids_with_candidate, _, first_indices, candidate_undecided = (
        _find_first_combinations(amounts, unbounded_searches, 1, 1)
    )
    candidate_idx[ids_with_candidate] = first_indices
    undecided |= candidate_undecided & (candidate_idx < 0)

    combinations = _to_list_array(outflows.take(member_indices), sizes).take(
        np.argsort(search_ids, kind="stable")
    )
    columns = {name: requests[name] for name in requests.column_names} | {
        "first_candidate": pa.concat_arrays([outflows, latest]).take(
            np.maximum(candidate_idx, 0)
        ),
        "combinations": _to_list_array(
            combinations, np.bincount(search_ids, minlength=len(requests))
        ),
        "undecided": undecided,
    }
    return (
        pa.table({name: columns[name] for name in schema.names})
        .cast(schema)
        .filter(undecided | (candidate_idx >= 0))
    )


def _find_first_combinations(
    amounts: np.ndarray, searches: _SearchBatch, max_members: int, max_matches: int
) -> tuple[np.ndarray, ...]:
    """Run vectorized depth-first searches in lockstep. Each step advances every search toward its next viable member.

    Returns:
        The search index of each combination, the size of each combination, the flattened indices of
        their members, and a per-search flag for whether it is undecided.
    """
    num_searches = len(searches.start)
    max_depth = min(max_members, _MOST_STEPS)
    chosen = np.zeros((num_searches, max_depth), np.int64)
    subtotals = np.zeros((num_searches, max_depth + 1))
    cursor = searches.start.copy()
    depth = np.zeros(num_searches, np.int64)
    match_counts = np.zeros(num_searches, np.int64)
    undecided = np.zeros(num_searches, bool)
    matches = [(depth[:0], depth[:0], depth[:0])]
    feasible = (searches.smallest < searches.high) & (
        max_members * searches.largest * TOLERANCE_FACTOR > searches.low
    )
    active = np.flatnonzero(feasible)
    for step in range(_MOST_STEPS):
        if active.size == 0:
            break
        stride = min(
            _MIN_STRIDE << step,
            max(_COMPARISONS_PER_STEP // active.size, _MIN_STRIDE),
            len(amounts),
        )
        rows = active[:, None]
        positions = cursor[rows] + np.arange(stride)
        low = searches.low[rows]
        high = searches.high[rows]
        scanned_amounts = amounts.take(positions, mode="clip")
        totals = subtotals[rows, depth[rows]] + scanned_amounts
        remaining_members = max_members - 1 - depth[rows]
        can_extend = (remaining_members > 0) & (totals + searches.smallest[rows] < high)
        can_extend &= (
            totals + remaining_members * searches.largest[rows]
        ) * TOLERANCE_FACTOR > low
        in_bounds = (
            (positions < searches.stop[rows])
            & (scanned_amounts >= searches.least[rows])
            & (totals < high)
        )
        viable = in_bounds & ((totals > low) | can_extend)
        first_viable = np.arange(active.size), viable.argmax(axis=1)
        hit = viable[first_viable]
        matched = viable[first_viable] & (totals[first_viable] > low[:, 0])

        chosen[active, depth[active]], subtotals[active, depth[active] + 1] = (
            positions[first_viable],
            totals[first_viable],
        )
        cursor[active] = np.where(
            hit, positions[first_viable] + 1, cursor[active] + stride
        )
        matched_ids = active[matched]
        matches.append(
            (
                matched_ids,
                depth[matched_ids] + 1,
                chosen[matched_ids][np.arange(max_depth) <= depth[matched_ids, None]],
            )
        )
        match_counts[matched_ids] += 1
        depth[active[hit & ~matched]] += 1

        active = active[match_counts[active] < max_matches]
        exhausted = active[cursor[active] >= searches.stop[active]]
        undecided[exhausted] = searches.cut_off[exhausted]
        depth[exhausted] -= 1
        cursor[exhausted] = chosen[exhausted, depth[exhausted]] + 1
        active = active[(depth[active] >= 0) & ~undecided[active]]
    undecided[active] = True
    return *map(np.concatenate, zip(*matches)), undecided


def _to_list_array(items: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), items
    )
