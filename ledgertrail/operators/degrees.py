"""Link counts per transfer, including at hub accounts with too many links to enumerate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.functions.rules import is_above_floor, is_link, number
from ledgertrail.limits import Limits
from ledgertrail.operators.graph import TransferGraph, find_near_links
from ledgertrail.operators.running import OrderedGroups
from ledgertrail.operators.skew import SkewConfig, join_evenly
from ledgertrail.operators.window_join import find_mixing_accounts
from ledgertrail.scratch import checkpoint, save

_TILE_KEY = ["account_id", "width", "tile"]


def link_degrees(
    graph: TransferGraph, skew_config: SkewConfig = SkewConfig()
) -> DataFrame:
    """Return the `degree` per `account_id` and `leg` struct: its successor count if `incoming`, else its predecessor count.

    Transfers with no links at the account are omitted. Regular accounts are counted by joining inflows
    to outflows. Hub accounts with many inflows and many outflows are counted without generating pairs.
    """
    limits = graph.limits
    inflows = graph.packed("transfer").selectExpr("*", "transfer.dst_id AS account_id")
    outflows = graph.packed("next").where(is_above_floor("next.deal_money", limits))
    hubs = find_mixing_accounts(inflows, outflows, limits.window_seconds, skew_config)
    if hubs.rows == 0:
        return _by_pairs(inflows, outflows, limits)
    outflows = outflows.selectExpr("*", "next.src_id AS account_id")
    regular_flows = [
        join_evenly(side, hubs, "account_id", how="anti")
        for side in (inflows, outflows)
    ]
    hub_flows = [
        join_evenly(side, hubs, "account_id", how="semi")
        for side in (inflows, outflows)
    ]
    return _by_pairs(*regular_flows, limits).unionByName(
        _count_degrees_by_rank(*hub_flows, limits)
    )


def _by_pairs(inflows: DataFrame, outflows: DataFrame, limits: Limits) -> DataFrame:
    links = find_near_links(inflows, outflows.select("next"), limits).where(
        is_link(limits)
    )
    endpoints = links.selectExpr(
        "account_id", "stack(2, transfer, true, next, false) AS (leg, incoming)"
    )
    return aggregate(endpoints, ["account_id", "leg", "incoming"], degree="count(*)")


def _count_degrees_by_rank(
    inflows: DataFrame, outflows: DataFrame, limits: Limits
) -> DataFrame:
    """Count links by sorting within dyadic time intervals (tiles) of 1, 2, 4... seconds.

    An inflow's window decomposes into at most two tiles of each width, and an outflow falls in one tile
    of each width. A pair therefore shares exactly one tile if it is within the window, and none otherwise.
    Within a tile only the minimum amount ratio remains to be checked, using a running count ordered by amount.
    """
    exponents = range(limits.window_seconds.bit_length())
    widths_expr = f"explode(array({', '.join(f'{2**exponent}L' for exponent in exponents)})) AS width"
    window_start, window_end = (
        f"(unix_seconds(transfer.deal_time) + {offset}L)"
        for offset in (1, limits.window_seconds)
    )
    min_outflow_amount = f"transfer.deal_money * {number(limits.single_scale)}"

    def is_in_window(tile: str, width: str) -> str:
        return f"({tile} * {width} >= {window_start} AND ({tile} + 1) * {width} <= {window_end})"

    inflow_tiles = (
        inflows.selectExpr("*", widths_expr)
        .selectExpr(
            "*",
            f"explode(array_distinct(array(ceil({window_start} / width), floor({window_end} / width) - 1))) AS tile",
        )
        .where(
            f"{is_in_window('tile', 'width')} AND NOT {is_in_window('floor(tile / 2)', '2 * width')}"
        )
        .selectExpr(
            *_TILE_KEY,
            "transfer AS leg",
            "true AS incoming",
            f"{min_outflow_amount} AS bar",
        )
    )
    outflow_tiles = outflows.selectExpr("*", widths_expr).selectExpr(
        "account_id",
        "width",
        "floor(unix_seconds(next.deal_time) / width)",
        "next",
        "false",
        "next.deal_money",
    )
    tiles = checkpoint(inflow_tiles.union(outflow_tiles))
    ranked = OrderedGroups(tiles, _TILE_KEY, ["bar", "incoming", "leg"]).running(
        inflows_below=("sum", "int(incoming)"),
        outflows_not_above=("sum", "int(NOT incoming)"),
    )
    outflow_counts = save(
        aggregate(tiles, _TILE_KEY, outflows="count_if(NOT incoming)")
    )
    return aggregate(
        join_evenly(ranked.rows(), outflow_counts, *_TILE_KEY, keys_like=tiles),
        ["account_id", "leg", "incoming"],
        degree="sum(if(incoming, outflows - outflows_not_above, inflows_below))",
    ).where("degree > 0")
