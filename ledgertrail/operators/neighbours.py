"""Exact k-nearest-neighbour search for many query points in low dimensions, without a cross join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgertrail.frames import join_on_keys, union_all
from ledgertrail.functions.rules import number
from ledgertrail.operators.skew import join_evenly
from ledgertrail.scratch import save

_RADIUS_GROWTH_FACTOR = 2.0


def nearest_neighbours(
    points: DataFrame, probes: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    """Return the `k` nearest other points for each probe, as `probe`, `item`, `distance` and a 1-based `rank`.

    Args:
        points: rows with a unique `item` and finite, standardized coordinates in the `axes` columns.
        probes: the query points, a subset of `points`.

    Each iteration assigns the points to a grid and compares a probe with those in the cells that
    its search radius overlaps. A probe with enough neighbours within the radius is resolved. The rest
    are retried with a larger radius, so dense regions are searched on a fine grid and only sparse
    ones on a coarse grid. Ties are broken by the smaller `item`.
    """
    # Among points with identical coordinates, only the first k + 1 can survive the tie-break.
    duplicate_rank = (
        f"row_number() OVER (PARTITION BY {', '.join(axes)} ORDER BY item) AS copy_no"
    )
    candidates = save(
        points.selectExpr("item", *axes, duplicate_rank)
        .where(f"copy_no <= {k + 1}")
        .drop("copy_no")
    )
    effective_k = min(k, candidates.rows - 1)
    pending = save(
        probes.selectExpr(
            "item AS probe", *(f"{axis} AS probe_{axis}" for axis in axes)
        )
    )
    # The initial radius is small enough even if the coordinates are so correlated that the points lie on a surface.
    radius = 2 / math.sqrt(max(candidates.rows, 1))
    results = []
    while True:
        neighbours = _neighbours_within_radius(
            candidates.frame, pending.frame, axes, radius, k
        )
        with_counts = neighbours.selectExpr(
            "*", "max(rank) OVER (PARTITION BY probe) AS found"
        )
        resolved = save(with_counts.where(f"found >= {effective_k}"))
        results.append(resolved.frame.drop("found"))
        pending = save(
            join_on_keys(
                pending.frame, resolved.frame.select("probe"), "probe", how="anti"
            )
        )
        if pending.rows == 0 or effective_k <= 0:
            return union_all(results)
        radius *= _RADIUS_GROWTH_FACTOR


def _neighbours_within_radius(
    points: DataFrame, probes: DataFrame, axes: Sequence[str], radius: float, k: int
) -> DataFrame:
    """Return up to `k` nearest points within `radius`. Cells are `2 * radius` wide, so a search overlaps two per axis."""
    padded_radius = number(radius * (1 + 1e-9))
    cell_width = number(2 * radius)
    for axis in axes:
        cell_range = f"sequence(floor((probe_{axis} - {padded_radius}) / {cell_width}), floor((probe_{axis} + {padded_radius}) / {cell_width}))"
        probes = probes.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")
    binned_points = points.selectExpr(
        "*", *(f"floor({axis} / {cell_width}) AS cell_{axis}" for axis in axes)
    )
    squared_distance = " + ".join(
        f"({axis} - probe_{axis}) * ({axis} - probe_{axis})" for axis in axes
    )
    return (
        join_evenly(binned_points, save(probes), *(f"cell_{axis}" for axis in axes))
        .selectExpr("probe", "item", f"sqrt({squared_distance}) AS distance")
        .where(f"distance <= {number(radius)} AND item != probe")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY probe ORDER BY distance, item) AS rank",
        )
        .where(f"rank <= {k}")
    )
