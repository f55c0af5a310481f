"""Feature engineering for accounts and traced flows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, join_on_keys
from ledgertrail.functions.arrays import array_sum
from ledgertrail.functions.clock import seconds_between
from ledgertrail.functions.rules import is_above_floor, is_in_band
from ledgertrail.functions.scenario import onward_legs
from ledgertrail.functions.transfer import TRANSFER_COLUMNS, unpack_transfer
from ledgertrail.operators.graph import TransferGraph, explode_account_sides
from ledgertrail.operators.matching import find_forwarded_transfers


def transfer_features(graph: TransferGraph) -> DataFrame:
    """Return every transfer with features describing the receiver's subsequent outgoing transfers."""
    successor_stats = aggregate(
        graph.links,
        unpack_transfer("transfer"),
        followers="count(*)",
        relayed=f"bool_or({is_in_band('next.deal_money', 'transfer.deal_money', graph.limits)})",
        first_wait=f"min({seconds_between('transfer.deal_time', 'next.deal_time')})",
    )
    forwarded = find_forwarded_transfers(graph.links, graph.limits).selectExpr(
        "*", "true AS passed"
    )
    features = join_on_keys(successor_stats, forwarded, *TRANSFER_COLUMNS, how="left")
    defaults = {
        "followers": 0,
        "relayed": False,
        "passed": False,
        "first_wait": graph.limits.window_seconds,
    }
    return join_on_keys(
        graph.transfers, features, *TRANSFER_COLUMNS, how="left"
    ).fillna(defaults)


def account_features(graph: TransferGraph) -> DataFrame:
    """Compute volume, forwarding rate and forwarding speed per `account_id`, for received and sent transfers."""
    is_large = is_above_floor("deal_money", graph.limits)
    metric_templates = {
        "count": "log1p(count_if({side}))",
        "large_count": f"log1p(count_if({{side}} AND {is_large}))",
        "passed_count": "log1p(count_if({side} AND passed))",
        "relayed_count": "log1p(count_if({side} AND relayed))",
        "typical_money": "avg(log1p(abs(deal_money))) FILTER (WHERE {side})",
        "most_money": "max(log1p(abs(deal_money))) FILTER (WHERE {side})",
        "large_share": f"avg(int({is_large})) FILTER (WHERE {{side}})",
        "passed_share": f"avg(int(passed)) FILTER (WHERE {{side}} AND {is_large})",
        "followers": f"avg(log1p(followers)) FILTER (WHERE {{side}} AND {is_large})",
        "speed": f"avg(ln({graph.limits.window_seconds}L / first_wait)) FILTER (WHERE {{side}} AND passed)",
    }
    feature_exprs = {
        f"{direction}_{metric}": f"coalesce({template.format(side=predicate)}, 0D)"
        for direction, predicate in (("received", "NOT sent"), ("sent", "sent"))
        for metric, template in metric_templates.items()
    }
    return aggregate(
        explode_account_sides(transfer_features(graph)), ["account_id"], **feature_exprs
    )


def flow_features(scenarios: DataFrame) -> DataFrame:
    """Compute flow shape, timing and delivered share for each forwarded root transfer, averaged over its scenarios.

    `delivered_share` is the total amount of the terminal legs divided by the root transfer's amount.
    """
    delivered_amount = array_sum(
        "filter(onward, leg -> NOT array_contains(onward.src_id, leg.dst_id)).deal_money"
    )
    return aggregate(
        scenarios.where("depth > 0").selectExpr(
            "*", f"{onward_legs('legs')} AS onward"
        ),
        TRANSFER_COLUMNS,
        scenario_count="max(scenario_count)",
        depth="avg(depth)",
        leg_count="avg(size(onward))",
        first_wait=f"avg({seconds_between('deal_time', 'array_min(onward.deal_time)')})",
        duration=f"avg({seconds_between('deal_time', 'array_max(onward.deal_time)')})",
        delivered_share=f"round(avg({delivered_amount} / deal_money), 6)",
    )
