"""Running totals and row numbers within groups of any size.

A window function processes each group in a single task, and one account can hold a third of the
ledger. Here the rows are range-partitioned on both the group and order keys, so a large group spans
many partitions. Each partition aggregates its own rows and merges in the totals of earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrail.frames import flatten_struct_columns
from ledgertrail.functions.arrays import sorted_distinct
from ledgertrail.scratch import checkpoint

# SQL templates that merge the value carried over from earlier partitions with the partition-local value.
_MERGE_TEMPLATES = {
    "sum": "coalesce({earlier}, 0) + {here}",
    "min": "least({earlier}, {here})",
    "max": "greatest({earlier}, {here})",
}


class OrderedGroups:
    """Rows range-partitioned for running aggregates. `order_by` must be unique within a group, and keys non-null."""

    def __init__(
        self, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ):
        self._group = list(group_by)
        self._order = flatten_struct_columns(rows, order_by)
        partitioned = rows.repartitionByRange(
            *flatten_struct_columns(rows, group_by), *self._order
        )
        self._rows = checkpoint(
            partitioned.selectExpr("*", "spark_partition_id() AS range_no")
        )

    def running(self, **aggregates: tuple[str, str]) -> OrderedGroups:
        """Add a column per `name=(function, value)`: the inclusive running sum, min or max of a SQL expression."""
        group_sql = ", ".join(flatten_struct_columns(self._rows, self._group))
        partition_keys = [*self._group, "range_no"]
        carry_window = f"PARTITION BY {group_sql} ORDER BY range_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        local_window = f"PARTITION BY {group_sql}, range_no ORDER BY {', '.join(self._order)} ROWS UNBOUNDED PRECEDING"
        partial_aggs = []
        carry_exprs = []
        merged_exprs = []
        for name, (function, value) in aggregates.items():
            partial_aggs.append(F.expr(f"{function}({value}) AS {name}"))
            carry_exprs.append(
                f"{function}({name}) OVER ({carry_window}) AS earlier_{name}"
            )
            local_expr = f"{function}({value}) OVER ({local_window})"
            merged_exprs.append(
                f"{_MERGE_TEMPLATES[function].format(earlier=f'earlier_{name}', here=local_expr)} AS {name}"
            )
        carries = (
            self._rows.groupBy(*partition_keys)
            .agg(*partial_aggs)
            .selectExpr(
                *partition_keys,
                *carry_exprs,
                f"count(*) OVER ({carry_window}) > 0 AS continues",
            )
            .where("continues")
        )
        # Only a partition's first group can continue from the previous one, so this broadcasts at most one row each.
        self._rows = self._rows.join(
            F.broadcast(carries), partition_keys, "left"
        ).selectExpr(*self._rows.columns, *merged_exprs)
        return self

    def rows(self) -> DataFrame:
        """Return the rows with all columns added so far."""
        return self._rows.drop("range_no")


def number_rows(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add a zero-based row number within each group."""
    counted = (
        OrderedGroups(rows, group_by, order_by)
        .running(**{output_column: ("sum", "1L")})
        .rows()
    )
    return counted.withColumn(output_column, F.expr(f"int({output_column} - 1)"))


def collect_bounded_sets(
    rows: DataFrame,
    group_by: Sequence[str],
    item_column: str,
    output_column: str,
    most: int,
) -> DataFrame:
    """Collect each group's distinct items into a sorted array, or null if the group has more than `most` rows.

    Spark applies the rank filter both before and after the shuffle, so a huge group is never
    shuffled in full to one task. The caller must handle groups with a null result separately.
    """
    keys = {
        f"key_{index}": field
        for index, field in enumerate(flatten_struct_columns(rows, group_by))
    }
    group_window = f"PARTITION BY {', '.join(keys)}"
    return (
        rows.selectExpr(
            *group_by,
            item_column,
            *(f"{field} AS {key}" for key, field in keys.items()),
        )
        .selectExpr("*", f"row_number() OVER ({group_window} ORDER BY key_0) AS place")
        .where(f"place <= {most + 1}")
        .selectExpr(
            *group_by,
            "place",
            f"max(place) OVER ({group_window}) AS places",
            f"collect_list({item_column}) OVER ({group_window}) AS items",
        )
        .where("place = 1")
        .selectExpr(
            *group_by,
            f"CASE WHEN places <= {most} THEN {sorted_distinct('items')} END AS {output_column}",
        )
    )
