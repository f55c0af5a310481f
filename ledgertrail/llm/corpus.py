"""Input conventions shared by all operators on document or page tables.

- Each row is a separate document, even if the row or its id is duplicated.
- Documents are ordered by their integer id, with nulls last. Rows that share an id keep
  their input order.
- A null text is treated as empty.
- Other columns pass through, unless an output column of the same name replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrail.frames import aggregate
from ledgertrail.llm.storage import store
from ledgertrail.scratch import SavedResult, checkpoint

KEY_COLUMNS = ["id", "twin"]
KEY_SCHEMA = "id BIGINT, twin BIGINT"
MAX_ID = 2**63 - 1

# Null ids map to `MAX_ID`, with `twin` values starting here to distinguish them from a real id of `MAX_ID`.
_NULL_ID_SEQUENCE_START = 2**62


def original_id_expr(key: str) -> str:
    """Return a SQL expression that recovers the original, nullable id from a struct of `KEY_COLUMNS`."""
    return f"if({key}.twin < {_NULL_ID_SEQUENCE_START}L, {key}.id, NULL)"


class Corpus:
    """A table uniquely keyed by `KEY_COLUMNS`: the `id`, and a `twin` sequence number that disambiguates duplicate ids.

    Input columns are nested in the `row` struct to avoid name collisions with the operators' columns.
    """

    def __init__(self, df: DataFrame, id_column: str = "doc_id"):
        self._columns = df.columns
        keyed_df = df.selectExpr(
            f"coalesce(bigint({id_column}), {MAX_ID}L) AS id",
            f"if({id_column} IS NULL, {_NULL_ID_SEQUENCE_START}L, 0L) AS twin",
            "struct(*) AS row",
        )
        if aggregate(keyed_df, ["id"], rows="count(*)").where("rows > 1").isEmpty():
            self.rows = keyed_df
        else:
            self.rows = checkpoint(
                keyed_df.selectExpr(
                    "id", "twin + monotonically_increasing_id() AS twin", "row"
                )
            )

    def texts(self, *extra_exprs: str) -> DataFrame:
        """Select the key columns, the non-null `text` and any additional SQL expressions."""
        return self.rows.selectExpr(
            *KEY_COLUMNS, "coalesce(row.text, '') AS text", *extra_exprs
        )

    def joined(self, results: SavedResult, how: str = "left") -> DataFrame:
        """Join the keyed rows to `results`, which must have at most one row per key."""
        return self.rows.join(results.for_join(), KEY_COLUMNS, how)

    def restored(self, rows: DataFrame, **columns: str) -> DataFrame:
        """Restore the input columns from keyed rows, adding or replacing columns with the given SQL expressions."""
        new_columns = {name: F.expr(sql).alias(name) for name, sql in columns.items()}
        input_columns = [
            new_columns.pop(name.lower(), F.col("row").getField(name).alias(name))
            for name in self._columns
        ]
        return rows.select(*input_columns, *new_columns.values())

    def annotated(self, results: SavedResult) -> DataFrame:
        """Return the input table with the non-key columns of `results` added."""
        return self.restored(
            self.joined(results),
            **{name: name for name in results.frame.columns if name not in KEY_COLUMNS},
        )

    def without(self, excluded_keys: DataFrame) -> DataFrame:
        """Return the input rows whose key is not in `excluded_keys`."""
        return self.restored(
            self.joined(store(excluded_keys.select(*KEY_COLUMNS)), "anti")
        )
