"""Structured Streaming queries that ingest into a stored ledger and refresh its materialized views.

Bookings can arrive days late and must never be dropped, so Spark's state store cannot be bounded
with a watermark. State is kept in day-partitioned tables instead (see `incremental`), and each
micro-batch reads only the partitions near the dates of its rows.
"""
