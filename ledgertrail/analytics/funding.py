"""Backward tracing to find a payment's source of funds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.tracing import trace_scenarios


def trace_funding(graph: TransferGraph) -> DataFrame:
    """Run `trace_scenarios` backwards, so each level holds the earlier inflows that fund the previous level.

    Swapping senders with receivers and negating timestamps turns this into a forward trace. The
    same rules and limits therefore apply, and the most recent inflows are tried first.
    """
    scenarios = trace_scenarios(
        TransferGraph(
            graph.transfers.selectExpr(*_reversed_transfer_columns()), graph.limits
        )
    )
    legs_expr = f"transform(legs, leg -> struct(leg.level AS level, {', '.join(_reversed_transfer_columns('leg.'))}))"
    return scenarios.selectExpr(
        *_reversed_transfer_columns(),
        "scenario_no",
        "scenario_count",
        "depth",
        f"{legs_expr} AS legs",
    )


def _reversed_transfer_columns(prefix: str = "") -> list[str]:
    return [
        f"{prefix}dst_id AS src_id",
        f"{prefix}src_id AS dst_id",
        f"timestamp_seconds(-unix_seconds({prefix}deal_time)) AS deal_time",
        f"{prefix}deal_money AS deal_money",
    ]
