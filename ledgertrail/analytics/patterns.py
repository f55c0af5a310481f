"""Layering pattern detection: pass-through accounts, round trips, scatter-gather, structuring and recurring routes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.functions.clock import utc_date
from ledgertrail.functions.rules import is_above_floor, is_in_band
from ledgertrail.functions.transfer import TRANSFER_COLUMNS, unpack_transfer
from ledgertrail.operators.combinations import MAX_SHORT_LIST_SIZE
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.matching import find_forwarded_transfers
from ledgertrail.operators.shared_reach import SharedReach
from ledgertrail.operators.skew import join_evenly
from ledgertrail.operators.walk import ROUTE_COUNT_AGG, reverse_links, walk
from ledgertrail.scratch import checkpoint, save


def find_pass_through_accounts(graph: TransferGraph) -> DataFrame:
    """Compute the share of each account's inflows above the amount floor that it forwards in the window, whole or split."""
    received = graph.transfers.selectExpr("dst_id", "deal_money", "false AS passed")
    forwarded = find_forwarded_transfers(
        graph.large_only.links, graph.limits
    ).selectExpr("dst_id", "deal_money", "true AS passed")
    return aggregate(
        received.union(forwarded).where(is_above_floor("deal_money", graph.limits)),
        ["dst_id AS account_id"],
        received_count="count_if(NOT passed)",
        received_money="sum(if(passed, 0D, deal_money))",
        passed_count="count_if(passed)",
        passed_money="sum(if(passed, deal_money, 0D))",
    ).selectExpr("*", "passed_money / received_money AS passed_share")


def find_round_trips(
    graph: TransferGraph, fan_size: int = MAX_SHORT_LIST_SIZE
) -> DataFrame:
    """Find transfers that start a chain back to their sender. Each chain ends at its first return.

    If any transfer has a fan-out above `fan_size`, roots are first filtered to those with a return
    path before routes are counted. This optimisation does not change the result.
    """
    start_legs = graph.links.where(
        f"transfer.src_id != transfer.dst_id AND {graph.limits.reach_hops} > 0"
    ).selectExpr("transfer AS root", "next AS leg", "1L AS routes")
    high_fan_out = save(
        aggregate(graph.links, ["transfer"], followers="count(*)").where(
            f"followers > {fan_size}"
        )
    )
    if high_fan_out.rows:
        senders = save(
            start_legs.selectExpr("root", "root.src_id AS account_id").distinct()
        )
        round_trip_roots = (
            SharedReach(graph, senders, high_fan_out)
            .legs_at(senders.frame, "dst_id")
            .select("root")
            .distinct()
        )
        start_legs = join_evenly(start_legs, save(round_trip_roots), "root", how="semi")
    is_return_leg = "leg.dst_id = root.src_id"
    reachable = walk(
        start_legs,
        graph.links,
        graph.limits.reach_hops - 1,
        carry=ROUTE_COUNT_AGG,
        goes_on=f"NOT {is_return_leg}",
    )
    return_legs = aggregate(
        reachable.where(is_return_leg),
        ["root", "leg"],
        routes="sum(routes)",
        length="min(hops) + 2",
    )
    return aggregate(
        return_legs,
        unpack_transfer("root"),
        trip_count="sum(routes)",
        shortest_trip="min(length)",
        first_return="min(leg.deal_time)",
        returned_money="sum(leg.deal_money)",
    )


def find_scatter_gather(graph: TransferGraph) -> DataFrame:
    """Find transfers whose funds reach the same collector two hops later through at least two intermediaries."""
    scatter_roots = aggregate(
        graph.links, ["transfer"], several="min(next.dst_id) < max(next.dst_id)"
    ).where("several")
    first_hops = join_evenly(
        graph.links, save(scatter_roots), "transfer", how="semi"
    ).selectExpr("transfer AS root", "next AS leg")
    return aggregate(
        walk(first_hops, graph.links, 1).where("hops = 1"),
        [*unpack_transfer("root"), "leg.dst_id AS collector_id"],
        intermediary_count="count(DISTINCT leg.src_id)",
        gathered_money="sum(leg.deal_money)",
        last_time="max(leg.deal_time)",
    ).where("intermediary_count >= 2")


def find_splits_below_floor(graph: TransferGraph) -> DataFrame:
    """Find transfers above the amount floor whose receiver forwards a similar total in payments too small to trace.

    Small payments are all of the receiver's positive outflows in the window that are at or below the floor.
    At a hub account nearly every inflow matches them, so window totals are used instead of a pairwise join.
    """
    limits = graph.limits
    large_transfers = graph.transfers.where(
        is_above_floor("deal_money", limits)
    ).selectExpr("*", "dst_id AS account_id", "unix_seconds(deal_time) AS second")
    small_payments = graph.transfers.where(
        f"deal_money > 0 AND NOT {is_above_floor('deal_money', limits)}"
    )
    totals = _compute_window_totals(
        small_payments,
        large_transfers.select("account_id", "second"),
        limits.window_seconds,
    )
    return (
        join_evenly(
            large_transfers,
            save(totals.where("piece_count >= 2")),
            "account_id",
            "second",
        )
        .where(is_in_band("piece_money", "deal_money", limits))
        .select(*TRANSFER_COLUMNS, "piece_count", "piece_money", "receiver_count")
    )


def _compute_window_totals(
    payments: DataFrame, query_times: DataFrame, window: int
) -> DataFrame:
    """Aggregate outgoing payments over the `window` seconds after each `account_id` and `second` in `query_times`.

    A payment at second t counts for query times from t - window + 1 to t - 1, and adds a distinct
    receiver only from the time of the previous payment to that receiver. Each payment is encoded as
    positive and negative deltas whose running sum gives the totals. Deltas are pre-aggregated per second
    and partitioned by period, so a window partition has at most one row per second of two periods.
    """
    payment_totals = aggregate(
        payments,
        ["src_id AS account_id", "dst_id", "unix_seconds(deal_time) AS paid"],
        pieces="count(*)",
        money="sum(CAST(deal_money AS DECIMAL(28, 12)))",
    ).selectExpr(
        "*",
        f"explode(array(floor(paid / {window}) - 1, floor(paid / {window}))) AS period",
    )
    previous_paid = (
        "lag(paid) OVER (PARTITION BY account_id, dst_id, period ORDER BY paid)"
    )
    deltas = payment_totals.selectExpr(
        "*", f"paid - {window} + 1 AS opens", f"{previous_paid} AS previous"
    ).selectExpr(
        "account_id",
        "period",
        """stack(3,
            opens, pieces, money, 0,
            greatest(opens, previous), 0L, NULL, 1,
            paid, -pieces, -money, -1
        ) AS (second, pieces, money, receivers)""",
    )
    probes = query_times.selectExpr(
        "account_id", f"floor(second / {window}) AS period", "second", "true AS asked"
    )
    per_second = aggregate(
        deltas.unionByName(probes, allowMissingColumns=True).where(
            f"second < (period + 1) * {window}"
        ),
        ["account_id", "period", f"greatest(second, period * {window}) AS second"],
        pieces="sum(pieces)",
        money="sum(money)",
        receivers="sum(receivers)",
        asked="bool_or(asked)",
    )
    running_window = "OVER (PARTITION BY account_id, period ORDER BY second ROWS UNBOUNDED PRECEDING)"
    return per_second.selectExpr(
        "account_id",
        "second",
        "asked",
        f"sum(pieces) {running_window} AS piece_count",
        f"double(sum(money) {running_window}) AS piece_money",
        f"sum(receivers) {running_window} AS receiver_count",
    ).where("asked")


def find_recurring_routes(graph: TransferGraph) -> DataFrame:
    """Find three-account routes along which funds are relayed unsplit on at least two distinct days."""
    onward_legs = aggregate(
        graph.find_relays(),
        ["transfer.src_id", "next", f"{utc_date('transfer.deal_time')} AS day"],
        relays="count(*)",
        first_time="min(transfer.deal_time)",
    ).selectExpr("*", "day = min(day) OVER (PARTITION BY src_id, next) AS counts_money")
    return aggregate(
        onward_legs,
        ["src_id", "next.src_id AS via_id", "next.dst_id"],
        day_count="int(count(DISTINCT day))",
        relay_count="sum(relays)",
        onward_money="sum(if(counts_money, next.deal_money, 0D))",
        first_time="min(first_time)",
        last_time="max(next.deal_time)",
    ).where("day_count >= 2")


def aggregate_bank_corridors(graph: TransferGraph, registry: DataFrame) -> DataFrame:
    """Aggregate unsplit relays by source, intermediary and destination bank. Missing banks default to 'unknown'."""
    banks = save(registry.select("account_id", "bank_code"))
    relays = checkpoint(graph.find_relays().select("transfer.src_id", "next"))

    def with_bank(df: DataFrame, account_col: str, output_col: str) -> DataFrame:
        keyed, key_sample = (
            table.selectExpr("*", f"{account_col} AS account_id")
            for table in (df, relays)
        )
        joined = join_evenly(
            keyed, banks, "account_id", how="left", keys_like=key_sample
        )
        return joined.selectExpr(
            *df.columns, f"coalesce(bank_code, 'unknown') AS {output_col}"
        )

    onward_legs = aggregate(
        with_bank(relays, "src_id", "from_bank"),
        ["from_bank", "next"],
        relays="count(*)",
    )
    return aggregate(
        with_bank(
            with_bank(onward_legs, "next.src_id", "via_bank"), "next.dst_id", "to_bank"
        ),
        ["from_bank", "via_bank", "to_bank"],
        relay_count="sum(relays)",
        via_accounts="count(DISTINCT next.src_id)",
        onward_money="sum(next.deal_money)",
    )


def find_chokepoint_accounts(graph: TransferGraph) -> DataFrame:
    """Count the chains through each account, along with their distinct original senders and final receivers.

    Chains are not enumerated. Each is split where it first enters the account, and the upstream path
    count is multiplied by the downstream path count, so a chain that revisits the account counts once.
    """
    max_extra_hops = graph.limits.max_depth - 2
    links = graph.links.where(f"{max_extra_hops} >= 0")
    reversed_links = reverse_links(links)

    downstream_paths = walk(
        aggregate(links, ["transfer AS leg"], routes="count(*)"),
        reversed_links,
        max_extra_hops,
        carry=ROUTE_COUNT_AGG,
    )
    is_first_entry = "(hops = 0 OR leg.dst_id != account_id)"
    full_paths = walk(
        downstream_paths.selectExpr(
            "leg.dst_id AS account_id", "hops AS hops_after", "leg", "routes"
        ),
        reversed_links,
        max_extra_hops,
        carry=ROUTE_COUNT_AGG,
        goes_on=f"{is_first_entry} AND hops + hops_after < {max_extra_hops}",
    )
    source_counts = aggregate(
        full_paths.where(is_first_entry),
        ["account_id"],
        chain_count="sum(routes)",
        source_count="count(DISTINCT leg.src_id)",
    )
    outflows = links.selectExpr("next.src_id AS account_id", "next AS leg").distinct()
    target_counts = aggregate(
        walk(outflows, links, max_extra_hops),
        ["account_id"],
        target_count="count(DISTINCT leg.dst_id)",
    )
    return source_counts.join(target_counts, "account_id")
