"""Unsupervised ranking of traced flows by anomaly score and by similarity to known fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.analytics.cases import get_disputed_transfers
from ledgertrail.frames import aggregate, join_on_keys
from ledgertrail.functions.transfer import TRANSFER_STRUCT, unpack_transfer
from ledgertrail.models.preparation import standardize_features
from ledgertrail.operators.neighbours import nearest_neighbours
from ledgertrail.scratch import checkpoint, save

# Compare the `flow_features` columns on a log scale, since counts, durations and amounts vary multiplicatively.
_FEATURE_EXPRS = {
    "amount": "ln(deal_money)",
    "depth": "ln(depth)",
    "leg_count": "ln(leg_count)",
    "duration": "log1p(duration)",
    "first_wait": "log1p(first_wait)",
    "scenario_count": "ln(scenario_count)",
    "delivered_share": "log1p(delivered_share)",
}
_SIMILARITY_FEATURES = ("amount", "depth", "leg_count", "duration", "first_wait")
_BINS_PER_UNIT = 100
_NEIGHBOUR_BINS = 25


def unusual_flows(flows: DataFrame) -> DataFrame:
    """Add an anomaly `score` (higher is rarer) and its top contributor, `rarest_trait`, to `flow_features` rows.

    For each feature, the density is the number of flows within about 25% of this flow's value. The
    score sums the log ratios of peak density to that density, following HBOS (Goldstein and Dengel,
    2012). Histogram size is independent of the number of flows.
    """
    flows = checkpoint(flows)
    bin_exprs = ", ".join(
        f"floor({expr} * {_BINS_PER_UNIT})" for expr in _FEATURE_EXPRS.values()
    )
    binned = flows.selectExpr(
        "*", f"posexplode(array({bin_exprs})) AS (trait_no, step)"
    )
    window_frame = f"ORDER BY step RANGE BETWEEN {_NEIGHBOUR_BINS} PRECEDING AND {_NEIGHBOUR_BINS} FOLLOWING"
    bin_scores = save(
        aggregate(binned, ["trait_no", "step"], flows="count(*)")
        .selectExpr(
            "trait_no",
            "step",
            f"sum(flows) OVER (PARTITION BY trait_no {window_frame}) AS alike",
        )
        .selectExpr(
            "trait_no",
            "step",
            "ln(max(alike) OVER (PARTITION BY trait_no) / alike) AS rarity",
        )
    )
    feature_names = ", ".join(f"'{name}'" for name in _FEATURE_EXPRS)
    return aggregate(
        binned.join(bin_scores.for_join(), ["trait_no", "step"]),
        flows.columns,
        score="round(sum(rarity), 6)",
        rarest_trait=f"array({feature_names})[max_by(trait_no, struct(rarity, -trait_no))]",
    )


def similar_flows(flows: DataFrame, disputes: DataFrame, wanted: int = 5) -> DataFrame:
    """Find the `wanted` nearest neighbours of each upheld dispute's flow, excluding the flow itself.

    `distance` is Euclidean over standardized amount, depth, leg count, duration and first wait. Each
    row has the `dispute_id`, a 1-based `rank`, and the neighbour's root transfer. A dispute with no
    neighbours gets one row of nulls with a `reason`: 'no flow' if it references no forwarded payment,
    or 'no other flow' if there is nothing to compare against.
    """
    points = standardize_features(
        flows.selectExpr("*", f"{TRANSFER_STRUCT} AS item"),
        ["item"],
        {name: _FEATURE_EXPRS[name] for name in _SIMILARITY_FEATURES},
    ).frame
    fraud_transfers = get_disputed_transfers(disputes.where("upheld")).selectExpr(
        "dispute_id", f"{TRANSFER_STRUCT} AS probe"
    )
    query_points = join_on_keys(
        points,
        fraud_transfers.selectExpr("probe AS item").distinct(),
        "item",
        how="semi",
    )
    neighbours = nearest_neighbours(points, query_points, _SIMILARITY_FEATURES, wanted)
    traced_transfers = join_on_keys(
        fraud_transfers, query_points.selectExpr("item AS probe"), "probe", how="semi"
    )
    ranked = join_on_keys(traced_transfers, neighbours, "probe", how="left")
    reason_expr = "CASE WHEN probe IS NULL THEN 'no flow' WHEN rank IS NULL THEN 'no other flow' END AS reason"
    upheld_ids = disputes.where("upheld").select("dispute_id").distinct()
    return join_on_keys(upheld_ids, ranked, "dispute_id", how="left").selectExpr(
        "dispute_id", "rank", *unpack_transfer("item"), "distance", reason_expr
    )
