"""Base class for materialized views of a stored ledger."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from ledgertrail.incremental.ledger import StoredLedger
from ledgertrail.sources.batch_table import BatchTable


class MaterializedView(ABC):
    """A table with one batch per ledger batch. `upstream` is an optional view that it depends on."""

    def __init__(
        self,
        ledger: StoredLedger,
        table: BatchTable,
        upstream: MaterializedView | None = None,
    ):
        self.ledger = ledger
        self.table = table
        self._upstream = upstream

    def catch_up(self) -> None:
        """Apply all unprocessed ledger batches, oldest first."""
        if self._upstream is not None:
            self._upstream.catch_up()
        for batch_no in range(self.table.next_number, self.ledger.table.next_number):
            self._update(batch_no)

    def read(self) -> DataFrame:
        """Return the current rows of the view."""
        return self.table.read().drop("deal_date", "batch_no")

    @abstractmethod
    def _update(self, batch_no: int) -> None:
        """Commit the changes caused by one ledger batch, under the same batch number."""
