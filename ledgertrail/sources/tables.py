"""Input tables for the built-in plans. Each is one Parquet file or folder under a common base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertrail.functions.transfer import TRANSFER_SCHEMA

# Timestamps are stored in UTC. Declaring them as TIMESTAMP reads them as UTC in any session time zone.
SCHEMAS = {
    "transfers": f"{TRANSFER_SCHEMA}, partition_dt INT, booked_at TIMESTAMP, channel STRING, memo STRING",
    "transfer_lines": "line_id BIGINT, file_name STRING, json_text STRING",
    "transfer_extracts": "payer STRING, payee STRING, paid_at STRING, amount STRING, remark STRING, extract_row BIGINT",
    "transfer_corrections": f"correction_id BIGINT, issued_at TIMESTAMP, change_kind STRING, {TRANSFER_SCHEMA}",
    "account_registry": "account_id BIGINT, holder_id BIGINT, bank_code STRING, account_kind STRING, opened_on DATE",
    "watchlist": "case_id BIGINT, account_id BIGINT, listed_at TIMESTAMP, reason STRING",
    "disputes": f"dispute_id BIGINT, {TRANSFER_SCHEMA}, reported_at TIMESTAMP, upheld BOOLEAN, complaint STRING",
    "account_reviews": "review_id BIGINT, account_id BIGINT, reviewed_at TIMESTAMP, is_mule BOOLEAN",
    "limit_profiles": (
        "profile_name STRING, min_scale FLOAT, max_scale FLOAT, min_money INT, single_scale FLOAT, "
        "combine_num INT, combine_count INT, max_depth INT, hours INT"
    ),
}


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )
