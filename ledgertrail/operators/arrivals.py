"""Audit views that show where each tracing rule was applied.

Each view takes the output of `trace_scenarios(..., audit=True)` and returns one row per root, scenario
and arrival. An arrival that precedes a branch point is repeated in every scenario derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.functions.transfer import TRANSFER_COLUMNS

# Lets Spark skip the roots whose trace ended after one iteration, which are most of the ledger.
_HAS_MULTIPLE_TURNS = "turns > 1"


def terminal_arrivals(scenarios: DataFrame) -> DataFrame:
    """Return the arrivals with no candidates. An arrival with candidates but no combination is not terminal."""
    return _select_arrivals(scenarios, "terminal", "anchor_time", "total")


def unexplained_arrivals(scenarios: DataFrame) -> DataFrame:
    """Return the arrivals that have outflows within the window but no combination matching the amount received."""
    return _select_arrivals(
        scenarios,
        "legs_left > 0 AND NOT terminal AND NOT matched",
        "anchor_time",
        "total",
    )


def final_arrivals(scenarios: DataFrame, *columns: str) -> DataFrame:
    """Return the terminal and unexplained arrivals, which end a branch, with `total` and extra scenario `columns`."""
    return _select_arrivals(
        scenarios, "legs_left > 0 AND NOT matched", "total", *columns
    )


def carry_terminal_funds(scenarios: DataFrame) -> DataFrame:
    """Return the arrivals that include funds carried over from earlier terminal arrivals at the same account."""
    columns = ("terminal_count", "pooled AS own_total", "carried", "total")
    return _select_arrivals(
        scenarios.where(_HAS_MULTIPLE_TURNS), "terminal_count > 0", *columns
    )


def drop_replayed_legs(scenarios: DataFrame) -> DataFrame:
    """Return the arrivals that had legs removed because the scenario had already used them.

    An arrival with no remaining legs was discarded by the trace.
    """
    columns = ("leg_count - legs_left AS legs_removed", "legs_left", "total")
    return _select_arrivals(
        scenarios.where(_HAS_MULTIPLE_TURNS), "legs_left < leg_count", *columns
    )


def merge_arrivals(scenarios: DataFrame) -> DataFrame:
    """Return the arrivals that merged multiple legs (fan-in), measured before carry-over and leg deduplication."""
    columns = ("leg_count", "sender_count", "pooled", "first_leg_time")
    return _select_arrivals(
        scenarios.where(_HAS_MULTIPLE_TURNS), "leg_count > 1", *columns
    )


def _select_arrivals(scenarios: DataFrame, condition: str, *columns: str) -> DataFrame:
    return (
        scenarios.selectExpr("*", "inline(arrivals)")
        .where(condition)
        .selectExpr(*TRANSFER_COLUMNS, "scenario_no", "level", "account_id", *columns)
    )
