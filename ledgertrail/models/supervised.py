"""Supervised risk scores trained on analyst labels.

One fifth of the accounts is held out by account ID modulo 5. Their labels are never used for
training, so their scores measure how well a model generalizes to unseen cases.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrail.analytics.cases import get_disputed_transfers, get_disputed_roots
from ledgertrail.frames import aggregate, join_on_keys
from ledgertrail.functions.rules import is_above_floor, number
from ledgertrail.functions.transfer import TRANSFER_COLUMNS
from ledgertrail.models.features import account_features, flow_features
from ledgertrail.models.preparation import order_for_training
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.skew import join_evenly
from ledgertrail.operators.tracing import trace_scenarios
from ledgertrail.scratch import save

HOLDOUT_MODULUS = 5

# Floating-point sums vary slightly between runs. Rounding keeps the scores reproducible.
_ROUNDING_DIGITS = 6


def mule_account_scores(
    graph: TransferGraph, registry: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each account's money mule `score` and its `label`, which is true if any review flags it as a mule."""
    labels = aggregate(reviews, ["account_id"], label="bool_or(is_mule)")
    features = (
        account_features(graph)
        .join(registry.select("account_id", "account_kind"), "account_id", "left")
        .selectExpr(
            "* EXCEPT (account_kind)",
            *(
                f"double(account_kind <=> '{kind}') AS is_{kind}"
                for kind in ("personal", "business", "clearing")
            ),
        )
    )
    dataset = features.join(labels, "account_id", "left").selectExpr(
        "*", _holdout_expr("account_id")
    )
    return _fit_and_score(dataset, "account_id", "label")


def dispute_scores(graph: TransferGraph, disputes: DataFrame) -> DataFrame:
    """Return each dispute's probability of being upheld as `score`, from payment, flow and receiver features."""
    receiver_features = save(account_features(graph)).renamed(account_id="dst_id")
    roots = get_disputed_roots(graph, disputes)
    flows = flow_features(trace_scenarios(graph, roots))
    log_feature_exprs = [
        f"log1p({name}) AS {name}"
        for name in flows.columns
        if name not in TRANSFER_COLUMNS
    ]
    payment_features = join_on_keys(
        roots, flows, *TRANSFER_COLUMNS, how="left"
    ).selectExpr(
        *TRANSFER_COLUMNS,
        *log_feature_exprs,
        "1D AS in_ledger",
        "double(depth IS NOT NULL) AS passed_on",
    )
    disputed_transfers = join_evenly(
        get_disputed_transfers(disputes), receiver_features, "dst_id", how="left"
    )
    features = join_on_keys(
        disputed_transfers, payment_features, *TRANSFER_COLUMNS, how="left"
    ).selectExpr(
        f"* EXCEPT ({', '.join(TRANSFER_COLUMNS)})",
        "log1p(abs(deal_money)) AS money",
        f"double({is_above_floor('deal_money', graph.limits)}) AS above_floor",
    )
    dataset = disputes.selectExpr("dispute_id", "upheld", _holdout_expr("src_id")).join(
        features, "dispute_id", "left"
    )
    return _fit_and_score(dataset, "dispute_id", "upheld")


def _holdout_expr(account_col: str) -> str:
    return f"coalesce({account_col} % {HOLDOUT_MODULUS} = 0, false) AS held_out"


def _fit_and_score(dataset: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Fit a logistic regression and score every row.

    All columns except the key, the label and `held_out` are features, with nulls imputed as 0.
    If the training set lacks either class, every row gets the Laplace-smoothed base rate instead.
    """
    non_feature_cols = [key_col, label_col, "held_out"]
    features_sql = ", ".join(
        f"round(coalesce({name}, 0D), {_ROUNDING_DIGITS})"
        for name in dataset.columns
        if name not in non_feature_cols
    )
    saved = save(
        dataset.selectExpr(*non_feature_cols, f"array({features_sql}) AS features"),
        positive=f"count_if(NOT held_out AND {label_col})",
        negative=f"count_if(NOT held_out AND NOT {label_col})",
    )
    positive_count = saved.figures["positive"]
    negative_count = saved.figures["negative"]
    if positive_count == 0 or negative_count == 0:
        return saved.frame.selectExpr(
            *non_feature_cols,
            f"{number((positive_count + 1) / (positive_count + negative_count + 2))} AS score",
        )
    train_df = order_for_training(
        saved.frame.where(f"NOT held_out AND {label_col} IS NOT NULL"),
        key_col,
        positive_count + negative_count,
    )
    model = LogisticRegression(regParam=0.01, maxIter=30).fit(
        train_df.select(
            array_to_vector("features").alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
    )
    terms = [
        f"features[{index}] * {number(weight)}"
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    margin = " + ".join([number(model.intercept), *terms])
    return saved.frame.selectExpr(
        *non_feature_cols,
        f"round(1 / (1 + exp(-({margin}))), {_ROUNDING_DIGITS}) AS score",
    )
