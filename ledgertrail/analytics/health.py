"""Data quality checks and profiling to validate the input, schedule and limits before a trace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.functions.clock import seconds_between, utc_date, utc_date_key
from ledgertrail.functions.rules import is_above_floor, is_link
from ledgertrail.functions.transfer import TRANSFER_STRUCT, TRANSFER_COLUMNS
from ledgertrail.limits import DEFAULT_LIMITS, Limits
from ledgertrail.operators.degrees import link_degrees
from ledgertrail.operators.graph import TransferGraph, accounts, find_near_links
from ledgertrail.operators.scenarios import depth_shares
from ledgertrail.operators.tracing import trace_scenarios
from ledgertrail.scratch import checkpoint
from ledgertrail.sources.ledger import normalize_transfers, select_valid_rows


def compute_partition_quality(ledger: DataFrame) -> DataFrame:
    """Count invalid and duplicate rows, and rebooked, late-arriving and anomalous transfers, per `partition_dt`.

    `row_count` is the sum of `null_rows`, `non_finite_rows`, `transfer_count` and `repeat_rows`.
    """
    has_null = " OR ".join(f"{name} IS NULL" for name in TRANSFER_COLUMNS)
    normalized = normalize_transfers(
        ledger.selectExpr("*", f"{has_null} AS has_null"),
        keep=["partition_dt", "has_null"],
    )
    # Aggregate duplicates first, so the window sees each transfer at most once per partition.
    deduplicated = aggregate(
        normalized,
        ["partition_dt", *TRANSFER_COLUMNS, "has_null", "fault IS NULL AS usable"],
        copies="count(*)",
    ).selectExpr(
        "*",
        f"min(partition_dt) OVER (PARTITION BY {', '.join(TRANSFER_COLUMNS)}) AS first_partition",
    )
    return aggregate(
        deduplicated,
        ["partition_dt"],
        row_count="sum(copies)",
        null_rows="sum(if(has_null, copies, 0))",
        non_finite_rows="sum(if(has_null OR usable, 0, copies))",
        transfer_count="count_if(usable)",
        repeat_rows="sum(if(usable, copies - 1, 0))",
        rebooked="count_if(usable AND first_partition < partition_dt)",
        late=f"count_if({utc_date_key('deal_time')} < partition_dt)",
        self_transfers="count_if(src_id = dst_id)",
        non_positive="count_if(deal_money <= 0)",
    )


def count_cross_partition_links(
    ledger: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count, per day, the links that a per-partition trace would miss because their transfers share no partition."""
    transfer_partitions = checkpoint(
        aggregate(
            select_valid_rows(ledger, keep=["partition_dt"]),
            TRANSFER_COLUMNS,
            partitions="collect_set(partition_dt)",
        )
    )
    candidate_pairs = find_near_links(
        transfer_partitions.selectExpr(f"{TRANSFER_STRUCT} AS transfer", "partitions"),
        transfer_partitions.selectExpr(
            f"{TRANSFER_STRUCT} AS next", "partitions AS next_partitions"
        ),
        limits,
    )
    links = candidate_pairs.where(is_link(limits)).selectExpr(
        "transfer.*",
        "NOT arrays_overlap(partitions, next_partitions) AS lost",
        f"{utc_date('next.deal_time')} > {utc_date('transfer.deal_time')} AS overnight",
    )
    per_transfer = aggregate(
        links,
        TRANSFER_COLUMNS,
        links="count(*)",
        lost="count_if(lost)",
        overnight="count_if(lost AND overnight)",
    )
    return aggregate(
        per_transfer,
        [f"{utc_date('deal_time')} AS deal_date"],
        link_count="sum(links)",
        lost_overnight="sum(overnight)",
        lost_same_day="sum(lost - overnight)",
        cut_off_transfers="count_if(lost = links)",
    )


def compute_account_link_load(graph: TransferGraph) -> DataFrame:
    """Return the link count and maximum per-transfer fan-out and fan-in for each account that receives and sends."""
    link_stats = aggregate(
        link_degrees(graph),
        ["account_id"],
        link_count="sum(degree) FILTER (WHERE incoming)",
        max_followers="max(degree) FILTER (WHERE incoming)",
        max_predecessors="max(degree) FILTER (WHERE NOT incoming)",
    )
    intermediaries = accounts(graph.transfers).where(
        "received_count > 0 AND sent_count > 0"
    )
    return (
        intermediaries.select("account_id", "received_count", "sent_count")
        .join(link_stats, "account_id", "left")
        .fillna(0)
    )


def compute_hop_quantiles(
    graph: TransferGraph, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute daily percentiles of wait time and amount ratio for links from transfers above the amount floor.

    Percentiles are approximate. Each value occurs in the data and is within 0.05% of the exact rank.
    """
    fractions = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    daily_stats = aggregate(
        graph.find_links().where(is_above_floor("transfer.deal_money", graph.limits)),
        [f"{utc_date('transfer.deal_time')} AS deal_date"],
        link_count="count(*)",
        waits=f"percentile_approx({seconds_between('transfer.deal_time', 'next.deal_time')}, {fractions}, 2000)",
        ratios=f"percentile_approx(next.deal_money / transfer.deal_money, {fractions}, 2000)",
    )
    explode_expr = (
        f"posexplode(array({', '.join(map(str, percentiles))})) AS (place, percentile)"
    )
    return daily_stats.selectExpr("*", explode_expr).selectExpr(
        "deal_date",
        "percentile",
        "link_count",
        "waits[place] AS wait_seconds",
        "ratios[place] AS amount_ratio",
    )


def estimate_depth_distribution(
    graph: TransferGraph, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the depth distribution of a full run by tracing a sample of roots against all transfers.

    Sampling is hash-based, so it is deterministic regardless of row order, duplicates and task retries.
    """
    sample_expr = f"pmod(xxhash64({int(seed)}L, {', '.join(TRANSFER_COLUMNS)}), 1000000000) / 1E9D"
    scenarios = trace_scenarios(
        graph, graph.transfers.where(f"{sample_expr} < {float(fraction)}D")
    )
    return depth_shares(scenarios, max(graph.limits.reach_hops, 1)).withColumnRenamed(
        "roots", "sampled_roots"
    )
