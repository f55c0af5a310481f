"""Tests for report formatting and parsing."""

from __future__ import annotations

import random
import struct
from decimal import Decimal

from ledgertrail import Limits, trace_account, trace_report, trace_scenarios
from ledgertrail.operators.report import (
    REPORT_SCHEMA,
    format_scenarios,
    parse_report,
    report_leg_index,
)
from tests.support.ledgers import frame, build_transfer_graph, generate_dense_transfers
from tests.support.results import rows

SPLIT_TRANSFERS = [
    (1, 2, 1, 300),
    (2, 3, 2, 200),
    (2, 4, 3, 100),
    (2, 5, 4, 100),
    (3, 6, 5, 200),
    (3, 7, 6, 200),
]


def format_java_double(amount):
    if amount == 0 or 1e-3 <= abs(amount) < 1e7:
        return repr(amount)
    mantissa, exponent = f"{Decimal(repr(amount)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def test_report_row_contains_root_scenario_count_depth_and_legs(spark):
    report = rows(
        trace_report(build_transfer_graph(spark, SPLIT_TRANSFERS, Limits(min_money=0)))
    )
    legs = "List((0,1,2,1000,300.0), (1,2,3,2000,200.0), (1,2,4,3000,100.0), (2,3,6,5000,200.0))"
    assert len(report) == 10
    assert report[0] == (1, 2, "1970-01-01 00:00:01", 300.0, 4, 2, legs)
    assert report[-1] == (
        3,
        7,
        "1970-01-01 00:00:06",
        200.0,
        1,
        0,
        "List((0,3,7,6000,200.0))",
    )


def test_trace_account_filters_only_roots(spark):
    graph = build_transfer_graph(spark, SPLIT_TRANSFERS, Limits(min_money=0))
    accounts_df = frame(spark, "account_id BIGINT", [(1,), (1,), (7,), (None,)])
    assert rows(trace_account(graph, accounts_df)) == [
        row for row in rows(trace_report(graph)) if row[0] == 1
    ]


def test_format_and_parse_round_trip(spark):
    scenarios = trace_scenarios(
        build_transfer_graph(spark, [*generate_dense_transfers(2), (-1, -2, -5, -1e-9)])
    )
    parsed_df, malformed_df = parse_report(format_scenarios(scenarios))
    assert rows(parsed_df.select("legs")) == rows(scenarios.select("legs"))
    assert rows(malformed_df) == []


def test_malformed_report_rows_are_quarantined(spark):
    valid_text = "List((0,1,2,1000,2.0E7), (1,2,3,2000,2.0E7), (2,2,3,2000,2.0E7))"
    # Deliberately corrupted for the test.
    malformed_texts = [None, "", "List(())", valid_text[:-1]]
    malformed_texts += [
        valid_text.replace("3", "x"),
        valid_text.replace("3", "9" * 20),
        valid_text.replace("E7", "E999"),
    ]
    report_rows = [
        (1, 2, "1970-01-01 00:00:01", 2e7, 2, 2, text)
        for text in [valid_text, valid_text, *malformed_texts]
    ]
    parsed_df, malformed_df = parse_report(frame(spark, REPORT_SCHEMA, report_rows))
    assert rows(report_leg_index(parsed_df)) == [(2, 3, 2, 2e7, 1, 2, 1)]
    assert {row[-1] for row in rows(malformed_df)} == set(malformed_texts)
