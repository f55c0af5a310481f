"""Union, aggregation and join helpers for DataFrames with transfer struct columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate(df: DataFrame, group_by: Iterable[str], **agg_exprs: str) -> DataFrame:
    """Run `groupBy(...).agg(...)` with the grouping keys and named aggregates given as SQL expressions."""
    return df.groupBy(*map(F.expr, group_by)).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def find_oversized_group(
    df: DataFrame, group_by: Iterable[str], max_rows: int
) -> dict | None:
    """Return the keys and row count (`rows`) of an arbitrary group with more than `max_rows` rows, or None."""
    group = aggregate(df, group_by, rows="count(*)").where(f"rows > {max_rows}").first()
    return None if group is None else group.asDict(recursive=True)


def flatten_struct_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return `columns` with each struct expanded into its leaf fields, which gives the same sort order.

    Spark rebuilds a struct key containing a double on every comparison and can't use prefix
    sorting on it. Using the fields as separate keys is several times faster.
    """
    return [
        leaf
        for name in columns
        for leaf in _iter_leaf_paths(name, df.schema[name].dataType)
    ]


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    *keys: str,
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join on columns of the same name, comparing structs field by field. Keeps the left side's join keys."""
    right_key_aliases = {key: f"right_{key}" for key in keys}
    condition = " AND ".join(
        [
            *(f"{leaf} = right_{leaf}" for leaf in flatten_struct_columns(left, keys)),
            f"({where})",
        ]
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), F.expr(condition), how
    ).drop(*right_key_aliases.values())


def _iter_leaf_paths(path: str, data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_paths(f"{path}.{field.name}", field.dataType)
    else:
        yield path
