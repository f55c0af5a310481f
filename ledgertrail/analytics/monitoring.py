"""Select accounts to monitor so that every traced flow passes through at least one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, join_on_keys, union_all
from ledgertrail.operators.running import OrderedGroups
from ledgertrail.operators.scenarios import origin_legs
from ledgertrail.operators.skew import join_evenly
from ledgertrail.scratch import checkpoint, save, save_table

# Number of per-iteration results to accumulate before compacting them into one checkpoint.
_MAX_PARTITIONS = 32


def build_monitoring_plan(scenarios: DataFrame) -> DataFrame:
    """Cover all origin transfers with the accounts that send their downstream legs. See `greedy_set_cover`."""
    return greedy_set_cover(
        origin_legs(scenarios).selectExpr("leg.src_id AS account_id", "root").distinct()
    )


def greedy_set_cover(account_roots: DataFrame) -> DataFrame:
    """Repeatedly select the account that covers the most uncovered roots, breaking ties by lowest ID.

    Accounts are selected in batches. Marginal gains never increase, so an account that ranks first
    among all accounts sharing an uncovered root with it is selected before any of them, with
    exactly its current gain. Each iteration selects all such accounts. Many iterations are needed
    only for a dependency chain in which each account is blocked by the previous one.

    Args:
        account_roots: Distinct pairs of an `account_id` and a `root` struct that it covers.

    Returns:
        One row per selected `account_id`, with its zero-based `pick_no`, its total root count (`seen_flows`),
        and the count and amount of the roots it newly covers (`new_flows` and `new_money`).
    """
    uncovered, batches = save_table(account_roots), []
    root_counts = aggregate(uncovered.frame, ["account_id"], seen_flows="count(*)")
    while uncovered.rows or not batches:
        gains = save(aggregate(uncovered.frame, ["account_id"], gain="count(*)"))
        leader_expr = "max(struct(gain, ~account_id AS earliness, account_id))"
        root_leaders = save(
            aggregate(
                join_evenly(uncovered.frame, gains, "account_id"),
                ["root"],
                leader=leader_expr,
            )
        ).frame
        coverage_aggs = {"new_flows": "count(*)", "new_money": "sum(root.deal_money)"}
        candidates = aggregate(
            root_leaders,
            ["leader.account_id AS account_id", "leader.gain AS gain"],
            **coverage_aggs,
        )
        selected = save(candidates.where("new_flows = gain").drop("gain"))
        batches = (
            [*batches, selected.frame]
            if len(batches) < _MAX_PARTITIONS
            else [checkpoint(union_all(batches)), selected.frame]
        )
        covered = join_evenly(
            root_leaders.select("root", "leader.account_id"),
            selected,
            "account_id",
            how="semi",
        )
        uncovered = save_table(
            join_on_keys(uncovered.frame, covered.select("root"), "root", how="anti")
        )
    return _sort_by_selection_order(union_all(batches).join(root_counts, "account_id"))


def _sort_by_selection_order(selected: DataFrame) -> DataFrame:
    """Assign `pick_no` by descending gain, which matches the selection order because gains never increase."""
    keyed = selected.selectExpr("*", "0 AS plan", "-new_flows AS lateness")
    ranked = (
        OrderedGroups(keyed, ["plan"], ["lateness", "account_id"])
        .running(picks=("sum", "1L"))
        .rows()
    )
    return ranked.selectExpr(
        "account_id", "picks - 1 AS pick_no", "seen_flows", "new_flows", "new_money"
    )
