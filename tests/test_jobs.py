"""End-to-end job tests against catalog tables."""

from __future__ import annotations

import json
import threading
import uuid
from collections import Counter

import pytest

from ledgertrail import Limits
from ledgertrail.jobs import daily
from ledgertrail.jobs.sweep import run_limit_sweep
from ledgertrail.operators.report import REPORT_SCHEMA
from ledgertrail.sources.ledger import select_invalid_rows
from ledgertrail.sources.tables import SCHEMAS, read_table
from tests.support import brute_force
from tests.support.ledgers import frame, build_transfer_graph, generate_dense_transfers
from tests.support.results import sort_nulls_first, rows

TWO_HOP_TRANSFERS_SQL = """
    SELECT * FROM VALUES
        ('1', 2, '1970-01-01 00:00:05', '300', 'extra'),
        ('2', 3, '1970-01-01 00:00:09', '290.5', 'extra'),
        ('2', 3, 'yesterday', '290.5', 'extra')
"""
NO_MIN_AMOUNT_ARGS = "0.8 1.2 0 0.1 3 3 5 6".split()
TRACED_ROW = (
    1,
    2,
    "1970-01-01 00:00:05",
    300.0,
    1,
    1,
    "List((0,1,2,5000,300.0), (1,2,3,9000,290.5))",
)
UNTRACED_ROW = (2, 3, "1970-01-01 00:00:09", 290.5, 1, 0, "List((0,2,3,9000,290.5))")


def create_table(spark, schema, partitioning=""):
    table_name = f"t_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {table_name} ({schema}) USING parquet {partitioning}")
    return table_name


@pytest.fixture
def result(spark):
    return create_table(
        spark, "a BIGINT, b BIGINT, c STRING, d DOUBLE, e INT, f INT, g STRING"
    )


@pytest.fixture
def daily_tables(spark, tangled_folder):
    ledger_table = f"t_{uuid.uuid4().hex}"
    read_table(spark, tangled_folder, "transfers").write.partitionBy(
        "partition_dt"
    ).saveAsTable(ledger_table)
    return ledger_table, create_table(
        spark, f"{REPORT_SCHEMA}, partition_dt INT", "PARTITIONED BY (partition_dt)"
    )


def test_single_day_run_reads_only_its_partition(spark, daily_tables):
    ledger_table, result_table = daily_tables
    other_partitions_df = spark.table(ledger_table).where("partition_dt != 20240310")
    for (path,) in rows(other_partitions_df.selectExpr("input_file_name()").distinct()):
        with open(path.removeprefix("file://"), "w") as partition_file:
            partition_file.write("made unreadable for the test")
    daily.run_daily_reports(spark, ledger_table, result_table, [20240310])
    assert {row[-1] for row in rows(spark.table(result_table))} == {20240310}


def test_sweep_flags_invalid_profiles_and_computes_metrics_for_valid_ones(spark):
    transfers = generate_dense_transfers(11)
    valid_profiles = {
        "default": (0.8, 1.2, 1000, 0.1, 3, 3, 5, 6),
        "stricter": (0.9, 1.1, 2000, 0.25, 2, 5, 2, 4),
    }
    valid_profiles |= {
        "copy": valid_profiles["default"],
        "unrelated": (0.7, 1.3, 0, 0.1, 3, 2, 4, 2),
    }
    invalid_profiles = {
        "reversed": (1.2, 0.8, 1000, 0.1, 3, 3, 5, 6),
        "incomplete": (0.8, 1.2, 1000, 0.1, 3, 3, 5, None),
    }
    invalid_profiles |= {f"blank {i}": () for i in range(1100)}
    expected = [(name, False, *[None] * 5) for name in invalid_profiles]
    for name, values in valid_profiles.items():
        report = brute_force.scenario_rows(transfers, Limits(*values))
        scenario_counts = Counter(row[:4] for row in report).values()
        traced_roots = {row[:4] for row in report if len(row[-1]) > 1}
        max_depth = max(legs[-1][0] for *_, legs in report)
        ambiguous_count = sum(count > 1 for count in scenario_counts)
        expected.append(
            (
                name,
                True,
                len(report),
                len(traced_roots),
                ambiguous_count,
                max(scenario_counts),
                max_depth,
            )
        )
    profiles = frame(
        spark,
        SCHEMAS["limit_profiles"],
        [
            (name, *values)
            for name, values in (valid_profiles | invalid_profiles).items()
        ],
    )
    assert rows(
        run_limit_sweep(build_transfer_graph(spark, transfers).transfers, profiles)
    ) == sort_nulls_first(expected)
