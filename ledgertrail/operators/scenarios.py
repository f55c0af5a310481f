"""Summaries of the output of `trace_scenarios`. Scenarios with identical legs are always counted separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrail.frames import aggregate, join_on_keys
from ledgertrail.functions.arrays import array_sum
from ledgertrail.functions.clock import utc_date
from ledgertrail.functions.scenario import onward_legs
from ledgertrail.functions.transfer import (
    TRANSFER_STRUCT,
    TRANSFER_COLUMNS,
    packed,
    prefixed_transfer_columns,
    unpack_transfer,
)
from ledgertrail.scratch import checkpoint


def scenario_legs(scenarios: DataFrame) -> DataFrame:
    """Return one row per root, scenario and leg, numbered in recorded order. Each leg reports its own amount."""
    return scenarios.selectExpr(
        *TRANSFER_COLUMNS, "scenario_no", "posexplode(legs) AS (leg_no, leg)"
    ).selectExpr(
        *TRANSFER_COLUMNS,
        "scenario_no",
        "leg_no",
        "leg.level",
        *prefixed_transfer_columns("leg", "leg"),
    )


def scenario_counts(scenarios: DataFrame) -> DataFrame:
    """Summarize each root's ambiguity: its scenario count, number of distinct leg lists, and depth range."""
    unambiguous = scenarios.where("scenario_count = 1").selectExpr(
        *TRANSFER_COLUMNS,
        "scenario_count",
        "1 AS distinct_count",
        "depth AS min_depth",
        "depth AS max_depth",
    )
    ambiguous = aggregate(
        scenarios.where("scenario_count > 1"),
        [*TRANSFER_COLUMNS, "scenario_count"],
        distinct_count="int(count(DISTINCT legs))",
        min_depth="min(depth)",
        max_depth="max(depth)",
    )
    return unambiguous.unionByName(ambiguous)


def scenario_depths(scenarios: DataFrame) -> DataFrame:
    """Per day and depth, return the scenario count and the count and total amount of roots with that maximum depth."""
    unambiguous = scenarios.where("scenario_count = 1").selectExpr(
        *TRANSFER_COLUMNS, "depth", "1L AS scenarios", "true AS deepest"
    )
    ambiguous = aggregate(
        scenarios.where("scenario_count > 1"),
        [*TRANSFER_COLUMNS, "depth"],
        scenarios="count(*)",
    ).selectExpr(
        "*",
        f"depth = max(depth) OVER (PARTITION BY {', '.join(TRANSFER_COLUMNS)}) AS deepest",
    )
    return aggregate(
        unambiguous.unionByName(ambiguous),
        [f"{utc_date('deal_time')} AS deal_date", "depth AS depth_num"],
        scenario_count="sum(scenarios)",
        root_count="count_if(deepest)",
        root_money="sum(if(deepest, deal_money, 0D))",
    )


def depth_shares(scenarios: DataFrame, max_depth: int) -> DataFrame:
    """For each `min_depth` up to `max_depth`, return the total `roots` and the `share` traced at least that deep."""
    count_exprs = ", ".join(
        f"count_if(max_depth >= {depth})" for depth in range(1, max_depth + 1)
    )
    return (
        scenario_counts(scenarios)
        .agg(F.expr("count(*) AS roots"), F.expr(f"array({count_exprs}) AS reached"))
        .selectExpr("roots", "posexplode(reached) AS (place, deep_roots)")
        .selectExpr(
            "place + 1 AS min_depth", "roots", "try_divide(deep_roots, roots) AS share"
        )
    )


def fund_destinations(scenarios: DataFrame) -> DataFrame:
    """Return each root's destination accounts, with the number of supporting scenarios and the range of amounts.

    A scenario's destinations are the accounts that receive one of its onward legs and send none.
    """
    received_amount = array_sum(
        "filter(onward, leg -> leg.dst_id = account_id).deal_money"
    )
    destinations = (
        scenarios.where("depth > 0")
        .selectExpr(
            *TRANSFER_COLUMNS, "scenario_count", f"{onward_legs('legs')} AS onward"
        )
        .selectExpr(
            "*", "explode(array_except(onward.dst_id, onward.src_id)) AS account_id"
        )
        .selectExpr("*", f"{received_amount} AS money")
    )
    return aggregate(
        destinations,
        [*TRANSFER_COLUMNS, "account_id"],
        supporting_scenarios="int(count(*))",
        scenario_count="max(scenario_count)",
        min_money="min(money)",
        max_money="max(money)",
    )


def leg_support(scenarios: DataFrame) -> DataFrame:
    """Merge each root's scenarios into one flow graph, with the fraction of scenarios that use each leg."""
    return aggregate(
        _explode_onward_legs(scenarios),
        [*TRANSFER_COLUMNS, *prefixed_transfer_columns("leg", "leg")],
        min_level="min(leg.level)",
        supporting_scenarios="int(count(*))",
        support="count(*) / max(scenario_count)",
    )


def origin_transfers(scenarios: DataFrame) -> DataFrame:
    """Return the roots that start a flow: they have onward legs and are not an onward leg of any trace."""
    origins = aggregate(
        origin_legs(scenarios),
        ["root"],
        onward_count="count(*)",
        account_count="count(DISTINCT leg.dst_id)",
        max_depth="max(depth)",
        last_time="max(leg.deal_time)",
    )
    return origins.selectExpr(*unpack_transfer("root"), "* EXCEPT (root)")


def origin_legs(scenarios: DataFrame) -> DataFrame:
    """Return each packed origin `root` with every onward `leg` and the `depth` of the deepest scenario using it."""
    root_legs = checkpoint(
        aggregate(
            _explode_onward_legs(scenarios),
            [f"{TRANSFER_STRUCT} AS root", f"{packed('leg')} AS leg"],
            depth="max(depth)",
        )
    )
    return join_on_keys(
        root_legs, root_legs.selectExpr("leg AS root").distinct(), "root", how="anti"
    )


def _explode_onward_legs(scenarios: DataFrame) -> DataFrame:
    return scenarios.where("depth > 0").selectExpr(
        *TRANSFER_COLUMNS,
        "scenario_count",
        "depth",
        f"explode({onward_legs('legs')}) AS leg",
    )
