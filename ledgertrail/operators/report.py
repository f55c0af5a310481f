"""Build the seven-column report and parse stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.functions.clock import format_utc_timestamp
from ledgertrail.functions.report_text import (
    is_readable,
    is_root_alone,
    legs_text,
    parse_legs,
)
from ledgertrail.functions.scenario import onward_legs
from ledgertrail.functions.transfer import (
    TRANSFER_STRUCT,
    TRANSFER_COLUMNS,
    prefixed_transfer_columns,
)
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.tracing import TraceSettings, trace_scenarios

REPORT_SCHEMA = "src_id BIGINT, dst_id BIGINT, deal_time STRING, deal_money DOUBLE, combine_num INT, depth_num INT, result STRING"
REPORT_COLUMNS = (*TRANSFER_COLUMNS, "combine_num", "depth_num", "result")


def trace_report(
    graph: TransferGraph,
    roots: DataFrame | None = None,
    *,
    settings: TraceSettings = TraceSettings(),
) -> DataFrame:
    """Trace all transfers, or only `roots`, and return one report row per root and scenario."""
    return format_scenarios(trace_scenarios(graph, roots, settings=settings))


def trace_account(
    graph: TransferGraph,
    accounts: DataFrame,
    *,
    settings: TraceSettings = TraceSettings(),
) -> DataFrame:
    """Return the report rows for every transfer sent by an `account_id` in `accounts`."""
    return trace_report(graph, graph.sent_by(accounts), settings=settings)


def format_scenarios(scenarios: DataFrame, *extra_columns: str) -> DataFrame:
    """Format scenarios as report rows, with `extra_columns` appended.

    The `combine_num` column is the root's scenario count and is unrelated to the threshold of
    the same name.
    """
    return scenarios.selectExpr(
        "src_id",
        "dst_id",
        f"{format_utc_timestamp('deal_time')} AS deal_time",
        "deal_money",
        "scenario_count AS combine_num",
        "depth AS depth_num",
        f"{legs_text('legs')} AS result",
        *extra_columns,
    )


def parse_report(report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stored report into rows with a parseable `result`, with `legs` added, and malformed rows."""
    rows = report.select(*REPORT_COLUMNS)
    is_parseable = is_readable("result")
    parsed = rows.where(is_parseable).selectExpr(
        "*", f"explode(array({parse_legs('result')})) AS legs"
    )
    return parsed, rows.where(f"NOT {is_parseable}")


def report_leg_index(parsed: DataFrame) -> DataFrame:
    """For each onward leg, return the number of roots and report rows that use it, and its minimum level."""
    # Most rows have no onward leg. Filtering on the raw text avoids parsing them.
    traced = parsed.where(f"NOT {is_root_alone('result')}")
    return aggregate(
        traced.selectExpr(
            f"{TRANSFER_STRUCT} AS root", f"explode({onward_legs('legs')}) AS leg"
        ),
        prefixed_transfer_columns("leg", "leg"),
        root_count="count(DISTINCT root)",
        report_rows="count(*)",
        min_level="min(leg.level)",
    )
