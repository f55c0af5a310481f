"""Approximate distinct counts using theta sketches, for sets too large to materialize.

A sketch retains the smallest hashes of a set. It is exact up to its nominal size, has a standard
error of about 1.1% beyond that, and is unaffected by input order or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertrail.frames import aggregate
from ledgertrail.operators.graph import TransferGraph, explode_account_sides
from ledgertrail.operators.skew import look_up
from ledgertrail.operators.walk import accumulate, reverse_links
from ledgertrail.scratch import save
from ledgertrail.sources.ledger import select_valid_rows

_LG_NOM_ENTRIES = 13
_SUMMARY_SCHEMA = "account_id BIGINT, sent BOOLEAN, sketch BINARY, partition_dt INT"
_SKETCH_UNION_EXPR = f"theta_union_agg(sketch, {_LG_NOM_ENTRIES})"


def approx_account_reach(graph: TransferGraph) -> DataFrame:
    """Estimate the number of accounts reachable from each sender through transfer chains of any length.

    Receiver sketches are propagated backwards along the links, so the cost scales with the number
    of links rather than the number of account pairs.
    """
    successor_sketches = save(
        aggregate(
            graph.links, ["transfer AS leg"], value=_theta_sketch_expr("next.dst_id")
        )
    )
    non_leaf_links = look_up(
        graph.links, successor_sketches.renamed(leg="next"), "next", how="semi"
    )
    reversed_links = reverse_links(non_leaf_links).selectExpr("*", "1D AS weight")
    downstream_sketches = accumulate(
        successor_sketches.frame,
        reversed_links,
        f"theta_union_agg(value, {_LG_NOM_ENTRIES})",
    )
    # Repartition first, or partial aggregation would build a sketch for nearly every transfer.
    # Range partitioning still spreads a hub account across tasks.
    by_sender = graph.transfers.select("src_id", "dst_id").repartitionByRange(
        "src_id", "dst_id"
    )
    direct_sketches = aggregate(
        by_sender, ["src_id"], sent="count(*)", sketch=_theta_sketch_expr("dst_id")
    )
    return aggregate(
        direct_sketches.union(
            downstream_sketches.selectExpr("leg.src_id", "0L", "value")
        ),
        ["src_id AS account_id"],
        sent_count="sum(sent)",
        reached_accounts=f"theta_sketch_estimate({_SKETCH_UNION_EXPR})",
    )


def write_counterparty_summaries(ledger: DataFrame, path: str) -> None:
    """Append payer and payee sketches per account and `partition_dt`. Writing a day twice doesn't affect the counts."""
    account_sides = explode_account_sides(
        select_valid_rows(ledger, keep=["partition_dt"])
    )
    summaries = aggregate(
        account_sides,
        ["account_id", "sent", "partition_dt"],
        sketch=_theta_sketch_expr("other_id"),
    )
    summaries.hint("rebalance", "partition_dt").write.mode("append").partitionBy(
        "partition_dt"
    ).parquet(path)


def read_counterparty_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored summaries. Filters on `partition_dt` benefit from partition pruning."""
    return spark.read.schema(_SUMMARY_SCHEMA).parquet(path)


def approx_count_counterparties(summaries: DataFrame) -> DataFrame:
    """Estimate each account's distinct payer and payee counts over the days in `summaries`."""
    counts_by_side = aggregate(
        summaries,
        ["account_id", "sent"],
        others=f"theta_sketch_estimate({_SKETCH_UNION_EXPR})",
    )
    return aggregate(
        counts_by_side,
        ["account_id"],
        payer_count="sum(if(sent, 0, others))",
        payee_count="sum(if(sent, others, 0))",
    )


def _theta_sketch_expr(account_col: str) -> str:
    return f"theta_sketch_agg({account_col}, {_LG_NOM_ENTRIES})"
