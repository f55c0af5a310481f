"""Time-bucketed join keys for matching an account's inflows to its outflows, and their skew statistics.

A *cell* is an account and a time bucket as long as the window. An inflow is assigned to one cell, and an
outflow to its own cell and the previous one, so a transfer shares a cell with all its possible successors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.functions.clock import period_index
from ledgertrail.functions.rules import can_be_candidate
from ledgertrail.limits import Limits
from ledgertrail.operators.skew import SkewConfig, prefilter_by_keys
from ledgertrail.scratch import SavedResult, save

CELL_KEY = ["cell_account", "cell_period"]


def cell_key_exprs(account_col: str, time_col: str, window_seconds: int) -> list[str]:
    """Return the SQL expressions for the cell key of an account and timestamp."""
    return [
        f"{account_col} AS cell_account",
        f"{period_index(time_col, window_seconds)} AS cell_period",
    ]


def with_inflow_cell(
    df: DataFrame, transfer_col: str, window_seconds: int
) -> DataFrame:
    """Add the key of the cell that receives the transfer struct in `transfer_col`."""
    return df.selectExpr(
        "*",
        *cell_key_exprs(
            f"{transfer_col}.dst_id", f"{transfer_col}.deal_time", window_seconds
        ),
    )


def with_outflow_cells(
    df: DataFrame, transfer_col: str, window_seconds: int
) -> DataFrame:
    """Emit each row twice, once per cell whose inflows can precede the transfer struct in `transfer_col`."""
    period = period_index(f"{transfer_col}.deal_time", window_seconds)
    periods_expr = f"stack(2, {period} - 1, {period}) AS cell_period"
    return df.selectExpr("*", f"{transfer_col}.src_id AS cell_account", periods_expr)


def prefilter_adjacent(
    transfers: DataFrame,
    seeds: SavedResult,
    window_seconds: int,
    *,
    backwards: bool = False,
) -> DataFrame:
    """Filter `transfers` to a superset of the successors of `seeds`, or of their predecessors if `backwards`."""
    account_col, seed_account_col, offset = (
        ("dst_id", "src_id", -1) if backwards else ("src_id", "dst_id", 1)
    )
    period = period_index("deal_time", window_seconds)
    cells = seeds.frame.selectExpr(
        f"{seed_account_col} AS cell_account",
        f"stack(2, {period}, {period} + {offset}) AS cell_period",
    )
    cell_keys = SavedResult(
        cells, {name: 2 * seeds.figures[name] for name in ("rows", "bytes")}
    )
    return prefilter_by_keys(
        transfers.selectExpr(
            "*", *cell_key_exprs(account_col, "deal_time", window_seconds)
        ),
        cell_keys,
        *CELL_KEY,
    ).drop(*CELL_KEY)


@dataclass(frozen=True)
class LinkLoad:
    """Skewed cells, identified by exact counts. All other cells produce only a few pairs per transfer.

    Attributes:
        mixing: cells with far more inflow-outflow pairs than transfers.
        busy: mixing cells, plus cells with at least one inflow and more outflows than fit in one block.
        mixed_pairs: the number of pairs in mixing cells, before filtering on time and amount.
        crowded: cells with too many rows or pairs for one task.
        crowded_elsewhere: crowded cells that are not mixing cells.
    """

    busy: SavedResult
    mixing: SavedResult
    mixed_pairs: float
    crowded: SavedResult
    crowded_elsewhere: SavedResult


def count_link_load(
    transfers: DataFrame, limits: Limits, block_size: int, pairs_per_transfer: int
) -> LinkLoad:
    """Find skewed cells by counting inflows and outflows in one aggregation. Requires a `transfer` struct column."""
    period = period_index("transfer.deal_time", limits.window_seconds)
    cell_rows = transfers.selectExpr(
        f"{can_be_candidate('transfer', limits)} AS goes_on",
        f"""stack(3,
            transfer.dst_id, {period}, true, transfer.src_id, {period}, false, transfer.src_id, {period} - 1, false
        ) AS (cell_account, cell_period, incoming)""",
    ).where("incoming OR goes_on")
    cell_stats = aggregate(
        cell_rows,
        CELL_KEY,
        inflows="count_if(incoming)",
        outflows="count_if(NOT incoming)",
    ).selectExpr(
        *CELL_KEY,
        "double(inflows) * outflows AS pairs",
        f"pairs > {pairs_per_transfer} * (inflows + outflows) AS mixing",
        f"mixing OR inflows > 0 AND outflows > {block_size} AS busy",
        f"{SkewConfig().is_crowded('inflows', 'outflows')} AS crowded",
    )
    conditions = {
        "busy": "busy",
        "mixing": "mixing",
        "crowded": "crowded",
        "crowded_elsewhere": "crowded AND NOT mixing",
    }
    skewed_cells = save(
        cell_stats.where("busy OR crowded"),
        mixed_pairs="coalesce(sum(if(mixing, pairs, 0)), 0)",
        **{
            category: f"count_if({condition})"
            for category, condition in conditions.items()
        },
    )
    cells_by_category = {
        category: SavedResult(
            skewed_cells.frame.where(condition).select(CELL_KEY),
            skewed_cells.figures | {"rows": skewed_cells.figures[category]},
        )
        for category, condition in conditions.items()
    }
    return LinkLoad(
        mixed_pairs=skewed_cells.figures["mixed_pairs"], **cells_by_category
    )
