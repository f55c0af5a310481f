"""Range-join each account's incoming transfers to the outgoing transfers that follow within a time window.

The join key is a cell (see `operators.cells`): an account and a time bucket as long as the window.

That is enough for nearly all accounts, but one cell of a hub account can hold a large part of the
ledger. Skewed cells are therefore split into narrow time slices. Only slices within one window of
each other are joined, and each such pair (a block) is salted on both sides. No task gets more than
part of a block, and a hub whose inflows and outflows are a window apart needs no comparisons.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, join_on_keys
from ledgertrail.functions.clock import period_index, seconds_between
from ledgertrail.functions.rules import number
from ledgertrail.operators.cells import CELL_KEY, with_inflow_cell, with_outflow_cells
from ledgertrail.operators.skew import (
    SALT_COLUMNS,
    SkewConfig,
    find_skewed_keys,
    join_evenly,
    salt_columns,
)
from ledgertrail.scratch import SavedResult, save

_SLICE_COLUMNS = ["slice_left", "slice_right"]
_SLICES_PER_WINDOW = 32
_AMOUNT_RATIO_PER_SLICE = 1.5


def join_within_window(
    incoming: DataFrame,
    outgoing: DataFrame,
    window_seconds: int,
    *,
    inclusive: bool = False,
    shares: tuple[float, float] | None = None,
    crowding: SkewConfig = SkewConfig(),
    crowded: SavedResult | None = None,
    skipped: SavedResult | None = None,
) -> DataFrame:
    """Return all pairs where the receiver of `transfer` sends `next` strictly later and within the window.

    Args:
        incoming: rows with a `transfer` struct. Other columns are preserved.
        outgoing: rows with a `next` struct. Other columns are preserved.
        inclusive: whether a gap of exactly `window_seconds` matches.
        shares: the minimum and maximum relevant ratio of the `next` amount to the `transfer` amount. If set,
            skewed cells are also sliced by amount, which prunes most of their out-of-range pairs.
        crowded: the skewed cells, if the caller has already counted them. Otherwise they are detected by sampling.
        skipped: cells whose inflows are excluded from the join.

    Both inputs are read more than once, so they should be materialized or cheap to recompute.
    """
    left, right = _assign_cells(incoming, outgoing, window_seconds)
    columns = [*incoming.columns, *outgoing.columns]
    if skipped is not None:
        left, right = (
            join_evenly(side, skipped, *CELL_KEY, how="anti") for side in (left, right)
        )
    if crowded is None:
        crowded = find_skewed_keys(left, right, CELL_KEY, crowding)
    if crowded.rows == 0:
        pairs = join_on_keys(left, right, *CELL_KEY).selectExpr(*columns)
    else:
        hot_cells = crowded.for_join()
        regular_pairs = join_on_keys(
            left.join(hot_cells, CELL_KEY, "anti"),
            right.join(hot_cells, CELL_KEY, "anti"),
            *CELL_KEY,
        )
        skewed_left = left.join(hot_cells, CELL_KEY, "semi")
        skewed_right = right.join(hot_cells, CELL_KEY, "semi")
        skewed_pairs = _join_in_blocks(
            skewed_left, skewed_right, window_seconds, shares, crowding
        )
        pairs = regular_pairs.selectExpr(*columns).union(
            skewed_pairs.selectExpr(*columns)
        )
    gap_seconds = seconds_between("transfer.deal_time", "next.deal_time")
    return pairs.where(
        f"{gap_seconds} > 0 AND {gap_seconds} {'<=' if inclusive else '<'} {window_seconds}L"
    )


def find_mixing_accounts(
    incoming: DataFrame, outgoing: DataFrame, window_seconds: int, crowding: SkewConfig
) -> SavedResult:
    """Return each `account_id` with a cell estimated to be skewed on both sides, where the join would explode."""
    crowded = find_skewed_keys(
        *_assign_cells(incoming, outgoing, window_seconds), CELL_KEY, crowding
    ).frame
    return save(
        crowded.where("salts_left > 1 AND salts_right > 1")
        .selectExpr("cell_account AS account_id")
        .distinct()
    )


def _assign_cells(
    incoming: DataFrame, outgoing: DataFrame, window_seconds: int
) -> tuple[DataFrame, DataFrame]:
    return with_inflow_cell(incoming, "transfer", window_seconds), with_outflow_cells(
        outgoing, "next", window_seconds
    )


def _join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    window_seconds: int,
    shares: tuple[float, float] | None,
    crowding: SkewConfig,
) -> DataFrame:
    def build_slice_expr(transfer_col: str) -> str:
        time_bucket = period_index(
            f"{transfer_col}.deal_time", math.ceil(window_seconds / _SLICES_PER_WINDOW)
        )
        amount_bucket = (
            f"floor(log({_AMOUNT_RATIO_PER_SLICE}, {transfer_col}.deal_money))"
        )
        return f"xxhash64({time_bucket}, {amount_bucket})" if shares else time_bucket

    left = left.selectExpr("*", f"{build_slice_expr('transfer')} AS slice_left")
    right = right.selectExpr("*", f"{build_slice_expr('next')} AS slice_right")
    amounts_overlap = "true"
    if shares:
        min_share, max_share = map(number, shares)
        amounts_overlap = f"largest_right >= smallest_left * {min_share} AND smallest_right <= largest_left * {max_share}"
    blocks = save(
        _compute_slice_bounds(left, "left", "transfer", crowding)
        .join(_compute_slice_bounds(right, "right", "next", crowding), CELL_KEY)
        .where(
            f"last_right > first_left AND {seconds_between('last_left', 'first_right')} <= {window_seconds}L"
        )
        .where(amounts_overlap)
        .select(*CELL_KEY, *_SLICE_COLUMNS, "salts_left", "salts_right")
    ).for_join()
    left = left.join(blocks, [*CELL_KEY, "slice_left"]).selectExpr(
        *left.columns, "slice_right", *salt_columns("left", ["transfer"])
    )
    right = right.join(blocks, [*CELL_KEY, "slice_right"]).selectExpr(
        *right.columns, "slice_left", *salt_columns("right", ["next"])
    )
    # Force a sort-merge join: a broadcast would defeat the salting and leave a hub's pairs in the tasks that scan it.
    return left.join(right.hint("merge"), [*CELL_KEY, *_SLICE_COLUMNS, *SALT_COLUMNS])


def _compute_slice_bounds(
    df: DataFrame, side: str, transfer_col: str, crowding: SkewConfig
) -> DataFrame:
    agg_exprs = {
        "first": f"min({transfer_col}.deal_time)",
        "last": f"max({transfer_col}.deal_time)",
        "smallest": f"min({transfer_col}.deal_money)",
        "largest": f"max({transfer_col}.deal_money)",
        "salts": crowding.salts("count(*)"),
    }
    return aggregate(
        df,
        [*CELL_KEY, f"slice_{side}"],
        **{f"{name}_{side}": sql for name, sql in agg_exprs.items()},
    )
