"""Queries for ledger ingestion, cleaning and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertrail.analytics import health, sketches
from ledgertrail.functions.transfer import TRANSFER_COLUMNS
from ledgertrail.incremental.ledger import StoredLedger
from ledgertrail.operators import graph
from ledgertrail.plans.inputs import load_graph, load_transfers, quarantine_rows
from ledgertrail.scratch import new_scratch_path
from ledgertrail.sources import ledger
from ledgertrail.sources.catalog import temporary_table
from ledgertrail.sources.tables import SCHEMAS, read_table, table_path


def read_transfers_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Read deduplicated transfers with a SQL query over a catalog table."""
    with temporary_table(
        spark, SCHEMAS["transfers"], location=table_path(folder, "transfers")
    ) as table:
        return ledger.read_transfers_sql(spark, f"SELECT * FROM {table}")


def normalize_transfers(
    spark: SparkSession, folder: str, rejects_folder: str | None = None
) -> DataFrame:
    """Cast the extract's first four columns by position. Invalid rows are also quarantined in their raw form."""
    extract = spark.read.parquet(table_path(folder, "transfer_extracts"))
    quarantine_rows(
        ledger.select_invalid_rows(extract, keep=["extract_row"]),
        "rejected-rows",
        rejects_folder,
    )
    return ledger.normalize_transfers(extract, keep=["extract_row"])


def distinct_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate transfers, recording how often and when each was booked."""
    return ledger.distinct_transfers(read_table(spark, folder, "transfers"))


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the activity of every sending or receiving account."""
    return graph.accounts(load_transfers(spark, folder))


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ledger, merge the voids and additions into it, and return the resulting transfers."""
    stored_ledger = StoredLedger(spark, new_scratch_path(spark, "ledger"))
    stored_ledger.add(read_table(spark, folder, "transfers"))
    stored_ledger.correct(read_table(spark, folder, "transfer_corrections"))
    return stored_ledger.read().select(*TRANSFER_COLUMNS, "correction_id")


def partition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid, duplicate, late-arriving and anomalous rows in each daily partition."""
    return health.compute_partition_quality(read_table(spark, folder, "transfers"))


def daily_cut_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the links that a per-partition run misses because of midnight boundaries and late booking."""
    return health.count_cross_partition_links(read_table(spark, folder, "transfers"))


def account_link_load(spark: SparkSession, folder: str) -> DataFrame:
    """Report the accounts where funds commingle, which makes traces ambiguous and large."""
    return health.compute_account_link_load(load_graph(spark, folder))


def hop_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily quantiles of hop delay and amount ratio, to calibrate the time window and the amount band."""
    return health.compute_hop_quantiles(load_graph(spark, folder))


def approx_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches of each account's payers and payees, then estimate both counts from the sketches alone."""
    path = new_scratch_path(spark, "counterparties")
    sketches.write_counterparty_summaries(read_table(spark, folder, "transfers"), path)
    return sketches.approx_count_counterparties(
        sketches.read_counterparty_summaries(spark, path)
    )
