"""Daily batch job that traces each `partition_dt` independently."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgertrail.limits import DEFAULT_LIMITS, Limits
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.operators.report import format_scenarios, trace_report
from ledgertrail.operators.tracing import TraceSettings, trace_scenarios
from ledgertrail.scratch import checkpoint
from ledgertrail.sources.catalog import append_log, require_table, write_report
from ledgertrail.sources.ledger import split_ledger


def _build_daily_reports(
    transfers: DataFrame, limits: Limits, settings: TraceSettings
) -> DataFrame:
    """Build an independent report per `partition_dt` from materialized transfers, with `partition_dt` as last column.

    Account IDs are scoped to their partition. This prevents links across partitions,
    so any number of days can be traced in a single pass.
    """
    scoped_transfers = transfers.selectExpr(
        "struct(src_id AS id, partition_dt) AS src_id",
        "struct(dst_id AS id, partition_dt) AS dst_id",
        "deal_time",
        "deal_money",
    )
    unscoped_leg = "struct(leg.level, leg.src_id.id AS src_id, leg.dst_id.id AS dst_id, leg.deal_time, leg.deal_money)"
    scenarios = trace_scenarios(
        TransferGraph(scoped_transfers, limits), settings=settings
    ).selectExpr(
        "src_id.partition_dt",
        "src_id.id AS src_id",
        "dst_id.id AS dst_id",
        f"transform(legs, leg -> {unscoped_leg}) AS legs",
        "* EXCEPT (src_id, dst_id, legs)",
    )
    return format_scenarios(scenarios, "partition_dt")


def run_daily_reports(
    spark: SparkSession,
    ledger_table: str,
    result_table: str,
    days: Sequence[int],
    limits: Limits = DEFAULT_LIMITS,
    *,
    rejects_table: str | None = None,
    settings: TraceSettings = TraceSettings(),
    after: Future | None = None,
) -> None:
    """Append the reports for `days`, reading only those partitions of `ledger_table`.

    `result_table` has the seven report columns followed by `partition_dt`. Invalid rows are written with
    their `partition_dt` to `rejects_table`, which defaults to `<result_table>_rejected_rows`.
    Reruns are idempotent: rows written for these days by an earlier, possibly interrupted, run are skipped.
    If `after` is given, tracing starts immediately but the write waits for that run to succeed.
    """
    require_table(spark, result_table)
    partition_filter = f"partition_dt IN ({', '.join(str(int(day)) for day in days)})"
    rejects_table = rejects_table or f"{result_table}_rejected_rows"

    def exclude_existing_rows(df: DataFrame, table: str) -> DataFrame:
        if (
            not spark.catalog.tableExists(table)
            or (existing := spark.table(table).where(partition_filter)).isEmpty()
        ):
            return df
        return checkpoint(df.exceptAll(existing))

    transfers, rejected_rows = split_ledger(
        spark.table(ledger_table).where(partition_filter), keep=["partition_dt"]
    )
    if len(days) == 1:
        partition_expr = f"CAST({int(days[0])} AS {dict(transfers.dtypes)['partition_dt']}) AS partition_dt"
        report = trace_report(
            TransferGraph(transfers, limits), settings=settings
        ).selectExpr("*", partition_expr)
    else:
        report = _build_daily_reports(transfers, limits, settings)
    if after is not None:
        after.result()
    write_report(
        exclude_existing_rows(report, result_table).hint("rebalance", "partition_dt"),
        result_table,
    )
    append_log(exclude_existing_rows(rejected_rows, rejects_table), rejects_table)


def backfill(
    spark: SparkSession,
    ledger_table: str,
    result_table: str,
    limits: Limits = DEFAULT_LIMITS,
    *,
    progress_table: str | None = None,
    rejects_table: str | None = None,
    days_per_run: int = 1,
    max_concurrent_runs: int = 4,
    settings: TraceSettings = TraceSettings(),
) -> list[int]:
    """Process every pending day of a table partitioned by `partition_dt`, and return those days.

    Completed days are recorded in `progress_table`, which defaults to `<result_table>_days_done`.
    Call this again to resume after an interruption. A higher `days_per_run` amortizes the fixed cost of a
    run over small days, but an interrupted run then repeats all of them. A single day rarely saturates
    a cluster, so up to `max_concurrent_runs` runs are traced in parallel. They write sequentially, in order.
    """
    require_table(spark, result_table)
    progress_table = progress_table or f"{result_table}_days_done"
    partitions = spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:name)", args={"name": ledger_table}
    )
    days = partitions.selectExpr(
        "try_cast(str_to_map(partition, '/', '=')['partition_dt'] AS INT) AS partition_dt"
    )
    if spark.catalog.tableExists(progress_table):
        days = days.join(spark.table(progress_table), "partition_dt", "anti")
    pending_days = sorted(
        row.partition_dt for row in days.dropna().distinct().collect()
    )

    @inheritable_thread_target(spark)
    def process_days(run_days: list[int], after: Future | None) -> None:
        options = {"rejects_table": rejects_table, "settings": settings, "after": after}
        run_daily_reports(
            spark, ledger_table, result_table, run_days, limits, **options
        )
        append_log(
            spark.sql("SELECT explode(:days) AS partition_dt", args={"days": run_days}),
            progress_table,
        )

    futures: list[Future] = []
    with ThreadPoolExecutor(max_concurrent_runs) as pool:
        for start in range(0, len(pending_days), days_per_run):
            if len(futures) >= max_concurrent_runs:
                futures[-max_concurrent_runs].result()
            futures.append(
                pool.submit(
                    process_days,
                    pending_days[start : start + days_per_run],
                    futures[-1] if futures else None,
                )
            )
        for future in futures:
            future.result()
    return pending_days
