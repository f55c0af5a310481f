"""Preprocessing helpers for model inputs."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgertrail.functions.rules import number
from ledgertrail.scratch import SavedResult, save

# A standard deviation this small is floating-point noise in a constant feature.
_EPSILON = 1e-9
_EXAMPLES_PER_TASK = 100_000


def standardize_features(
    df: DataFrame, passthrough_columns: Sequence[str], feature_exprs: Mapping[str, str]
) -> SavedResult:
    """Return `passthrough_columns` and each SQL feature scaled to mean 0 and population standard deviation 1.

    Constant features become 0.
    """
    saved = save(
        df.selectExpr(
            *passthrough_columns,
            *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
        ),
        **{f"mean_{name}": f"round(avg({name}), 10)" for name in feature_exprs},
        **{
            f"deviation_{name}": f"round(stddev_pop({name}), 10)"
            for name in feature_exprs
        },
    )

    def z_score_expr(name: str) -> str:
        mean = saved.figures[f"mean_{name}"]
        stddev = saved.figures[f"deviation_{name}"]
        return (
            f"({name} - {number(mean)}) / {number(stddev)}"
            if (stddev or 0) > _EPSILON
            else "0D"
        )

    return SavedResult(
        saved.frame.selectExpr(
            *passthrough_columns,
            *(f"{z_score_expr(name)} AS {name}" for name in feature_exprs),
        ),
        saved.figures,
    )


def order_for_training(examples: DataFrame, key: str, num_examples: int) -> DataFrame:
    """Repartition and sort examples by `key`, so that training does not depend on input partitioning or row order."""
    return examples.repartition(
        math.ceil(num_examples / _EXAMPLES_PER_TASK), key
    ).sortWithinPartitions(key)
