"""Discover fund flow typologies without predefined patterns.

The *shape* of a scenario is its legs' levels, senders and receivers, up to isomorphism (a
relabeling of the accounts). Numbering the accounts in order of appearance produces an *outline*,
which most scenarios of the same shape already share. Only the few distinct outlines are canonicalized.
"""

from __future__ import annotations

import json
import sys
from collections import Counter

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrail.frames import aggregate
from ledgertrail.functions.arrays import let
from ledgertrail.functions.transfer import TRANSFER_STRUCT, unpack_transfer
from ledgertrail.operators.skew import join_evenly
from ledgertrail.scratch import save, repartition_across_cores

# Pickle the UDF by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (level, sender, receiver)
Leg = tuple[int, int, int]


def summarize_flow_typologies(scenarios: DataFrame) -> DataFrame:
    """Return one row per shape among scenarios with at least two legs, with the first scenario as an example.

    Duplicate scenarios count separately in `scenario_count`. A root counts once for each of its shapes.
    """
    endpoint_exprs = (
        f"array_position(accounts, leg.{endpoint})" for endpoint in ("src_id", "dst_id")
    )
    outline_expr = f"to_json(sort_array(transform(legs, leg -> array(leg.level, {', '.join(endpoint_exprs)}))))"
    accounts_expr = "array_distinct(concat(legs.src_id, legs.dst_id))"
    count_fields = f"size(legs) AS leg_count, size({accounts_expr}) AS account_count"
    scenario_outlines = save(
        scenarios.where("size(legs) > 1").selectExpr(
            f"{TRANSFER_STRUCT} AS root",
            f"struct(scenario_no, {count_fields}, depth AS depth_num) AS about",
            f"{let('accounts', accounts_expr, outline_expr)} AS outline",
        )
    )
    distinct_outlines = repartition_across_cores(
        scenario_outlines.frame.select("outline").distinct(),
        scenario_outlines.rows,
        "outline",
    )
    shapes = save(
        distinct_outlines.withColumn(
            "shape", F.udf(canonicalize_shape, useArrow=True)("outline")
        )
    )
    per_root = aggregate(
        join_evenly(scenario_outlines.frame, shapes, "outline"),
        ["shape", "root"],
        about="min(about)",
        scenarios="count(*)",
    )
    agg_exprs = {
        "scenario_count": "sum(scenarios)",
        "root_count": "count(*)",
        "root_money": "sum(root.deal_money)",
    }
    per_shape = aggregate(
        per_root, ["shape"], example="min(struct(root, about))", **agg_exprs
    )
    return per_shape.selectExpr(
        *unpack_transfer("example.root"), "example.about.*", *agg_exprs
    )


def canonicalize_shape(outline: str) -> str:
    """Return the canonical form of a JSON list of legs. Two lists share it if and only if they are isomorphic."""
    legs = [tuple(leg) for leg in json.loads(outline)]
    return json.dumps(
        _relabel_legs(
            legs,
            _compute_canonical_labels(
                legs, {account: 0 for leg in legs for account in leg[1:]}
            ),
        )
    )


def _compute_canonical_labels(legs: list[Leg], colours: dict) -> dict[int, int]:
    """Label the accounts by colour refinement, individualizing an account to break ties (McKay, 1981).

    Components connected only through uniquely coloured accounts are labeled independently, so the
    cost of symmetric branches is additive. Trying their permutations would make it multiplicative.
    """
    colours = _refine_colours(legs, colours)
    colour_counts = Counter(colours.values())
    components = _find_connected_components(
        legs, [account for account in colours if colour_counts[colours[account]] > 1]
    )
    if len(components) == 1:
        target_colour = min(colours[account] for account in components[0])
        colourings = (
            {**colours, account: -1}
            for account in components[0]
            if colours[account] == target_colour
        )
        return min(
            (_compute_canonical_labels(legs, colouring) for colouring in colourings),
            key=lambda labels: _relabel_legs(legs, labels),
        )
    sort_keys = {account: (colour,) for account, colour in colours.items()}
    for component_idx, component in enumerate(components):
        incident_legs = [leg for leg in legs if not component.isdisjoint(leg[1:])]
        labels = _compute_canonical_labels(
            incident_legs,
            {
                endpoint: colours[endpoint]
                for leg in incident_legs
                for endpoint in leg[1:]
            },
        )
        canonical_form = _relabel_legs(
            incident_legs,
            {account: (colours[account], label) for account, label in labels.items()},
        )
        sort_keys |= {
            account: (colours[account], canonical_form, component_idx, labels[account])
            for account in component
        }
    return _dense_rank(sort_keys)


def _refine_colours(legs: list[Leg], colours: dict) -> dict[int, int]:
    while True:
        signatures = {account: [] for account in colours}
        for level, sender, receiver in legs:
            signatures[sender].append((level, True, colours[receiver]))
            signatures[receiver].append((level, False, colours[sender]))
        refined = _dense_rank(
            {
                account: (colours[account], *sorted(signatures[account]))
                for account in colours
            }
        )
        if len(set(refined.values())) == len(set(colours.values())):
            return refined
        colours = refined


def _find_connected_components(legs: list[Leg], accounts: list[int]) -> list[frozenset]:
    component_by_account = {account: frozenset([account]) for account in accounts}
    for _, sender, receiver in legs:
        if sender in component_by_account and receiver in component_by_account:
            merged = component_by_account[sender] | component_by_account[receiver]
            component_by_account |= dict.fromkeys(merged, merged)
    return list(set(component_by_account.values()))


def _dense_rank(sort_keys: dict) -> dict[int, int]:
    rank_by_key = {
        key: rank for rank, key in enumerate(sorted(set(sort_keys.values())))
    }
    return {account: rank_by_key[key] for account, key in sort_keys.items()}


def _relabel_legs(legs: list[Leg], labels: dict) -> tuple:
    return tuple(
        sorted(
            (level, labels[sender], labels[receiver])
            for level, sender, receiver in legs
        )
    )
