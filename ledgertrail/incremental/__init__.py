"""Incrementally maintained materialized views over a changing ledger.

A `StoredLedger` ingests batches of new rows and corrections. Each view tracks which batches it has
processed and, on `catch_up`, recomputes only the rows that unprocessed batches can affect, reading
only the surrounding days. Every step is a single atomic commit, so an interrupted run can be
resumed by calling the same methods again.
"""
