"""Convert an account-level ledger to a holder-level ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.functions.transfer import TRANSFER_COLUMNS
from ledgertrail.operators.skew import join_evenly
from ledgertrail.scratch import save
from ledgertrail.sources.ledger import select_valid_rows


def map_accounts_to_holders(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Replace account IDs with their `holder_id`, so transfers between a holder's own accounts don't break a trace.

    Drops rows where both accounts have the same holder or either holder is unknown.
    """
    holders = save(registry.select("account_id", "holder_id").dropna())
    mapped_rows = valid_rows = select_valid_rows(ledger)
    for account_col in ("src_id", "dst_id"):
        joined = join_evenly(
            mapped_rows,
            holders.renamed(account_id=account_col),
            account_col,
            keys_like=valid_rows,
        )
        mapped_rows = joined.drop(account_col).withColumnRenamed(
            "holder_id", account_col
        )
    return mapped_rows.where("src_id != dst_id").select(*TRANSFER_COLUMNS)
