"""Parse and validate ledger rows as transfers.

A ledger is any table whose first four columns are sender, receiver, time and amount. The columns
can have any names and can be either strings or typed values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ledgertrail.frames import aggregate
from ledgertrail.functions.clock import ntz_to_utc
from ledgertrail.functions.parsing import (
    parse_account_id,
    parse_amount,
    parse_timestamp,
)
from ledgertrail.functions.transfer import TRANSFER_COLUMNS
from ledgertrail.scratch import checkpoint

INVALID_ROW_SCHEMA = (
    "src_id STRING, dst_id STRING, deal_time STRING, deal_money STRING, fault STRING"
)

_COLUMN_PARSERS = (parse_account_id, parse_account_id, parse_timestamp, parse_amount)


class InvalidRowError(ValueError):
    """Raised in strict mode when a ledger row is not a valid transfer."""


def read_transfers_sql(spark: SparkSession, sql: str) -> DataFrame:
    """Run a SQL query against catalog tables and return its valid transfers, deduplicated."""
    return select_valid_rows(spark.sql(sql)).distinct()


def normalize_transfers(
    ledger_df: DataFrame, keep: Sequence[str] = (), *, strict: bool = False
) -> DataFrame:
    """Parse each ledger row, returning the extra columns in `keep`, the typed transfer columns, and `fault`.

    `fault` is null for valid rows. Otherwise it names the first null or unparseable column, and all
    four transfer columns are null. With `strict`, an invalid row raises `InvalidRowError` instead.
    """
    if strict:
        require_no_invalid_rows(select_invalid_rows(ledger_df))
    value_exprs = [
        f"CASE WHEN fault IS NULL THEN {name} END AS {name}"
        for name in TRANSFER_COLUMNS
    ]
    return _with_fault_column(ledger_df, keep).selectExpr(
        *_quote_identifiers(keep), *value_exprs, "fault"
    )


def select_valid_rows(ledger_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid rows as typed transfers, with the extra columns in `keep`. Does not deduplicate."""
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL" for name in TRANSFER_COLUMNS
    )
    return (
        _parse_columns(ledger_df, keep)
        .where(not_null_condition)
        .selectExpr(*TRANSFER_COLUMNS, *_quote_identifiers(keep))
    )


def select_invalid_rows(ledger_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the invalid rows with their four raw values as strings, `fault`, and the columns in `keep`."""
    raw_exprs = [f"string(raw_{name}) AS {name}" for name in TRANSFER_COLUMNS]
    return (
        _with_fault_column(ledger_df, keep)
        .where("fault IS NOT NULL")
        .selectExpr(*raw_exprs, "fault", *_quote_identifiers(keep))
    )


def split_ledger(
    ledger_df: DataFrame, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated valid rows and all invalid rows, checkpointed from a single scan of the ledger."""
    raw_fields = ", ".join(f"string(raw_{name}) AS {name}" for name in TRANSFER_COLUMNS)
    # The unique row_no prevents distinct() from deduplicating identical invalid rows.
    rejected_expr = f"if(fault IS NULL, NULL, struct({raw_fields}, fault, monotonically_increasing_id() AS row_no))"
    flagged_df = _with_fault_column(ledger_df, keep).selectExpr(
        *TRANSFER_COLUMNS, *_quote_identifiers(keep), f"{rejected_expr} AS rejected"
    )
    checkpointed_df = checkpoint(flagged_df.distinct())
    rejected_columns = [f"rejected.{name}" for name in (*TRANSFER_COLUMNS, "fault")]
    return (
        checkpointed_df.where("rejected IS NULL").drop("rejected"),
        checkpointed_df.where("rejected IS NOT NULL").selectExpr(
            *rejected_columns, *_quote_identifiers(keep)
        ),
    )


def require_no_invalid_rows(invalid_df: DataFrame) -> None:
    """Raise `InvalidRowError`, naming the failing column, if the result of `select_invalid_rows` is not empty."""
    if (row := invalid_df.first()) is not None:
        raise InvalidRowError(
            f"{row.fault} is null or unreadable in the row {row[: len(TRANSFER_COLUMNS)]}"
        )


def distinct_transfers(ledger_df: DataFrame) -> DataFrame:
    """Deduplicate valid transfers, returning each one's row count and its earliest and latest `booked_at`."""
    return aggregate(
        select_valid_rows(ledger_df, keep=["booked_at"]),
        TRANSFER_COLUMNS,
        copies="count(*)",
        first_booked="min(booked_at)",
        last_booked="max(booked_at)",
    )


def with_utc_times(df: DataFrame) -> DataFrame:
    """Interpret all TIMESTAMP_NTZ columns as UTC. Spark would otherwise use the session time zone in comparisons."""
    ntz_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    return df.withColumns(
        {
            name: F.expr(ntz_to_utc(quoted))
            for name, quoted in zip(ntz_columns, _quote_identifiers(ntz_columns))
        }
    )


def _parse_columns(ledger_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rename the first four columns by position (`raw_src_id`, etc.) and add their parsed values."""
    num_columns = len(TRANSFER_COLUMNS)
    if len(ledger_df.columns) < num_columns:
        raise ValueError(
            f"a ledger starts with sender, receiver, time and amount, but has only {ledger_df.columns}"
        )
    raw_columns = [f"raw_{name}" for name in TRANSFER_COLUMNS]
    parsed_exprs = [
        f"{parser(f'raw_{name}', field.dataType)} AS {name}"
        for name, parser, field in zip(
            TRANSFER_COLUMNS, _COLUMN_PARSERS, ledger_df.schema
        )
    ]
    return ledger_df.toDF(*raw_columns, *ledger_df.columns[num_columns:]).selectExpr(
        *raw_columns, *parsed_exprs, *_quote_identifiers(keep)
    )


def _with_fault_column(ledger_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in TRANSFER_COLUMNS
    )
    return _parse_columns(ledger_df, keep).selectExpr(
        "*", f"CASE {when_clauses} END AS fault"
    )


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in names]
