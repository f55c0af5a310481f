"""Input loaders shared by most plans, and quarantining of invalid rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgertrail.limits import Limits
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.tracing import trace_scenarios
from ledgertrail.scratch import new_scratch_path
from ledgertrail.sources.ledger import select_valid_rows
from ledgertrail.sources.tables import read_table

# No minimum amount, for two hops. A collection account's refunds then share their window with all its inflows.
NO_FLOOR_THRESHOLDS = ("0.8", "1.2", "0", "0.1", "3", "3", "3", "6")


def load_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid, deduplicated transfers, for plans that read them only once."""
    return select_valid_rows(read_table(spark, folder, "transfers")).distinct()


def load_graph(
    spark: SparkSession, folder: str, thresholds: Sequence[str] = ()
) -> TransferGraph:
    """Load the transfer graph with the default thresholds, or with all eight given in `thresholds`."""
    return TransferGraph.from_ledger(
        read_table(spark, folder, "transfers"), Limits.from_arguments(thresholds)
    )


def load_scenarios(
    spark: SparkSession, folder: str, *, audit: bool = False
) -> DataFrame:
    """Load the ledger and trace the scenarios of every transfer."""
    return trace_scenarios(load_graph(spark, folder), audit=audit)


def quarantine_rows(df: DataFrame, label: str, folder: str | None) -> None:
    """Write invalid rows to a new folder. If `folder` is None, use a scratch path and log its location."""
    if folder is None:
        folder = new_scratch_path(df.sparkSession, label)
        logging.getLogger(__name__).warning(
            "no folder was given for the %s, so they are in %s", label, folder
        )
    df.write.parquet(folder)
