"""A mergeable quantile sketch stored as DataFrame rows (DDSketch: Masson, Rim and Lee, 2019).

Values are counted in bins of equal relative width. Merging sums the counts, so a sketch is
independent of input partitioning, and a group of any size needs at most a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate

# The error of a quantile estimate is at most this fraction of its value plus `RESOLUTION`.
RELATIVE_ERROR = 0.01
RESOLUTION = 0.001

_BIN_WIDTH = f"(2 * log1p({RELATIVE_ERROR}D))"


def build_sketch(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Bin a non-negative value and return the `weight` of each `bin` per group."""
    return aggregate(
        df, [*group_cols, f"{value_to_bin(value)} AS bin"], weight="count(*)"
    )


def value_to_bin(value: str) -> str:
    """Return a SQL expression that maps a non-negative value to its bin."""
    return f"int(rint(log1p({value} / {RESOLUTION}D) / {_BIN_WIDTH}))"


def merge_sketches(sketches_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches into one per group, e.g. to roll up finer groups or combine batches."""
    return aggregate(sketches_df, [*group_cols, "bin"], weight="sum(weight)")


def estimate_quantiles(
    sketches_df: DataFrame, group_cols: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's total `weight` and its quantile at each named probability."""
    quantile_exprs = {
        name: _bin_to_value(f"percentile(bin, {prob}D, weight)")
        for name, prob in probabilities.items()
    }
    return aggregate(sketches_df, group_cols, **quantile_exprs, weight="sum(weight)")


def estimate_trimmed_range(
    sketches_df: DataFrame,
    group_cols: Sequence[str],
    trim_fraction: float,
    trim_weight: int,
) -> DataFrame:
    """Return each group's `lowest` and `highest` value after trimming both tails.

    Each tail loses `trim_fraction` of the total weight plus `trim_weight`. Both values are null if nothing remains.
    """
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    cumulative_df = sketches_df.selectExpr(
        "*",
        f"sum(weight) OVER ({partition_clause} ORDER BY bin) AS from_below",
        f"sum(weight) OVER ({partition_clause} ORDER BY bin DESC) AS from_above",
        f"{trim_fraction}D * sum(weight) OVER ({partition_clause}) + {trim_weight} AS cut",
    )
    min_bin = "min(bin) FILTER (WHERE from_below > cut)"
    max_bin = "max(bin) FILTER (WHERE from_above > cut)"
    return aggregate(
        cumulative_df,
        group_cols,
        lowest=_bin_to_value(min_bin),
        highest=_bin_to_value(max_bin),
    )


def _bin_to_value(bin_expr: str) -> str:
    return f"{RESOLUTION}D * expm1({bin_expr} * {_BIN_WIDTH})"
