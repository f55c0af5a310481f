"""Equi-joins that tolerate heavily skewed join keys.

Spark's built-in skew handling is based on input bytes and applies only when both sides come
directly from a shuffle. It misses keys with modest inputs but a huge output, and any join to an
aggregate. Skewed keys are therefore detected from a sample and salted on both sides. The sample
only affects how the work is partitioned, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, join_on_keys
from ledgertrail.scratch import SavedResult, checkpoint, save, repartition_across_cores
from ledgertrail.sieve import can_use_bloom_filter, split_by_bloom_filter

SALT_COLUMNS = ("salt_left", "salt_right")


@dataclass(frozen=True)
class SkewConfig:
    """Thresholds for detecting and salting skewed keys. None of these affects the result."""

    sample_fraction: float = 0.01
    pairs_per_key: int = 20_000_000
    rows_per_salt: int = 4_000
    most_salts: int = 10_000

    def is_crowded(self, left_rows: str, right_rows: str) -> str:
        """Return a SQL predicate for whether a key needs salting. Each side counts as at least one sampled row."""
        left, right = (
            f"greatest({row_count}, {1 / self.sample_fraction}D)"
            for row_count in (left_rows, right_rows)
        )
        return f"{left} * {right} > {self.pairs_per_key}"

    def salts(self, row_count: str) -> str:
        """Return a SQL expression for the number of salts that one side of a key needs."""
        return f"least(greatest(ceil({row_count} / {self.rows_per_salt}), 1), {self.most_salts})"


def join_evenly(
    left: DataFrame,
    right: SavedResult,
    *keys: str,
    how: str = "inner",
    where: str = "true",
    keys_like: DataFrame | None = None,
    crowding: SkewConfig = SkewConfig(),
) -> DataFrame:
    """Join like `join_on_keys`, broadcasting `right` if it is known to be small and salting skewed keys otherwise.

    Skew detection samples `left`. If it is expensive to compute twice, pass a materialized table
    with the same key distribution as `keys_like`.
    """
    if right.is_small:
        return join_on_keys(left, right.for_join(), *keys, how=how, where=where)
    skewed_keys = find_skewed_keys(
        left if keys_like is None else keys_like, right.frame, keys, crowding
    )
    if skewed_keys.rows == 0:
        return join_on_keys(left, right.frame, *keys, how=how, where=where)
    plan = skewed_keys.for_join()
    if how != "inner":
        # Each left row must see all right rows for its key in a single partition.
        plan = plan.selectExpr(*keys, "salts_left", "1L AS salts_right")
    salted_left = _add_salts(left, "left", plan, keys)
    salted_right = _add_salts(right.frame, "right", plan, keys)
    return join_on_keys(
        salted_left, salted_right, *keys, *SALT_COLUMNS, how=how, where=where
    ).drop(*SALT_COLUMNS)


def prefilter_by_keys(
    table: DataFrame, lookup_keys: SavedResult, *keys: str
) -> DataFrame:
    """Return a superset of the rows of `table` whose key is in `lookup_keys`.

    A left or anti join can't broadcast its left side. This filter broadcasts that side if it is
    small, or else a Bloom filter of its keys, so most of a large table is dropped before the shuffle.
    """
    if lookup_keys.is_small:
        return join_on_keys(
            table, lookup_keys.for_join().select(*keys), *keys, how="semi"
        )
    return (
        split_by_bloom_filter(table, lookup_keys.frame, *keys)[0]
        if can_use_bloom_filter(lookup_keys.rows)
        else table
    )


def look_up(
    table: DataFrame, lookup_keys: SavedResult, *keys: str, how: str = "inner"
) -> DataFrame:
    """Run a selective inner or semi `join_evenly`, prefiltering `table` so that few unmatched rows are shuffled."""
    candidates = (
        table if lookup_keys.is_small else prefilter_by_keys(table, lookup_keys, *keys)
    )
    return join_evenly(candidates, lookup_keys, *keys, how=how, keys_like=table)


@contextmanager
def reusable_join(
    rows: SavedResult,
    *keys: str,
    others_like: SavedResult,
    crowding: SkewConfig = SkewConfig(),
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function, for use in loops, that joins `rows` to a table with one row per key.

    That table must be no larger than `others_like`. If neither side is known to be small, `rows` is
    salted, partitioned, sorted and cached once, and each join shuffles only the other side.
    """
    if rows.is_small:
        yield lambda other: other.join(rows.for_join(), list(keys))
    elif others_like.is_small:
        yield lambda other: other.hint("broadcast").join(rows.frame, list(keys))
    else:
        plan = find_skewed_keys(
            rows.frame, others_like.frame, keys, crowding
        ).for_join()
        # Checkpoint first: Spark would miss the cache if its lineage shared `plan` with the other side.
        salted = checkpoint(_add_salts(rows.frame, "left", plan, keys))
        salted_keys = [*keys, *SALT_COLUMNS]
        cached = (
            repartition_across_cores(salted, rows.rows, *salted_keys)
            .sortWithinPartitions(salted_keys)
            .cache()
        )
        try:
            yield lambda other: _add_salts(other, "right", plan, keys).join(
                cached, salted_keys
            ).drop(*SALT_COLUMNS)
        finally:
            cached.unpersist()


def find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], crowding: SkewConfig
) -> SavedResult:
    """Return the keys with too many row pairs for one task, with their `salts_left` and `salts_right` counts.

    A key missing from one side's sample counts as one sampled row on that side.
    """
    fraction = crowding.sample_fraction
    sampled_left = left.sample(fraction, seed=0).selectExpr(*keys, "true AS is_left")
    sampled_right = right.sample(fraction, seed=1).selectExpr(*keys, "false AS is_left")
    estimated_counts = aggregate(
        sampled_left.union(sampled_right),
        keys,
        left_rows=f"greatest(count_if(is_left), 1) / {fraction}D",
        right_rows=f"greatest(count_if(NOT is_left), 1) / {fraction}D",
    )
    return save(
        estimated_counts.where(
            crowding.is_crowded("left_rows", "right_rows")
        ).selectExpr(
            *keys,
            f"{crowding.salts('left_rows')} AS salts_left",
            f"{crowding.salts('right_rows')} AS salts_right",
        )
    )


def salt_columns(side: str, hash_columns: Sequence[str]) -> list[str]:
    """Return SQL that salts a 'left' or 'right' row by hash and replicates it for every salt of the other side."""
    other_side = "right" if side == "left" else "left"
    return [
        f"pmod(xxhash64({', '.join(hash_columns)}), coalesce(salts_{side}, 1)) AS salt_{side}",
        f"explode(sequence(0L, coalesce(salts_{other_side}, 1) - 1)) AS salt_{other_side}",
    ]


def _add_salts(
    rows: DataFrame, side: str, plan: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return join_on_keys(rows, plan, *keys, how="left").selectExpr(
        *rows.columns, *salt_columns(side, rows.columns)
    )
