"""Tests for parsing ledgers and JSON Lines. All invalid values and malformed lines are synthetic."""

from __future__ import annotations

import pytest

from ledgertrail.plans import ledger as ledger_plans
from ledgertrail.sources.ledger import (
    InvalidRowError,
    select_invalid_rows,
    normalize_transfers,
    read_transfers_sql,
    select_valid_rows,
)
from tests.support.ledgers import frame
from tests.support.results import rows

# 02:30 on this date falls in a daylight saving time gap in the test session's time zone.
TIME, SECOND = "2024-03-10 02:30:00", 1710037800
TEXT_SCHEMA = "a STRING, b STRING, c STRING, d STRING, row_no INT"
NULL_FIELDS = (None, None, None, None)

INVALID_IDS = (None, "", " 1", "1\n", "1.0", "1e3", "١", str(2**63))
INVALID_TIMES = (
    None,
    "2023-02-29 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 00:00:60",
    "2024-01-01",
    f" {TIME}",
)
INVALID_AMOUNTS = (None, "", "1,000", "NaN", "1e999", "5d", "0x10", "\t5")
TEXT_ROW_CASES = [
    (("1", "2", f"{TIME}.987", "10000"), (1, 2, SECOND, 10000.0, None)),
    (
        ("+007", "-0009223372036854775808", f"{TIME} posted", " -1.5E3 "),
        (7, -(2**63), SECOND, -1500.0, None),
    ),
    (("5", "5", "1969-12-31 23:59:59.9", ".5"), (5, 5, -1, 0.5, None)),
    *(
        ((invalid_id, None, TIME, "1"), (*NULL_FIELDS, "src_id"))
        for invalid_id in INVALID_IDS
    ),
    (("1", "**2", None, "1"), (*NULL_FIELDS, "dst_id")),
    *(
        (("1", "2", invalid_time, "x"), (*NULL_FIELDS, "deal_time"))
        for invalid_time in INVALID_TIMES
    ),
    *(
        (("1", "2", TIME, invalid_amount), (*NULL_FIELDS, "deal_money"))
        for invalid_amount in INVALID_AMOUNTS
    ),
]

VALID_JSON_FIELDS = (
    f'"src_id": 1, "dst_id": "2", "deal_time": "{TIME}", "deal_money": 2.5e3'
)
EXPECTED_VALID_ROW = (1, 2, SECOND, 2500.0, None)
JSON_LINE_CASES = [
    ("{%s}", EXPECTED_VALID_ROW),
    (' {"fee": {"deal_money": 1}, %s, "memo": [null]}\r', EXPECTED_VALID_ROW),
    ('{"src_id": "x", %s}', EXPECTED_VALID_ROW),
    ('{%s, "deal_money": " 7 "}', (1, 2, SECOND, 7.0, None)),
    ('{%s, "src_id": null}', (*NULL_FIELDS, "src_id")),
    ('{%s, "src_id": 1e3}', (*NULL_FIELDS, "src_id")),
    ('{%s, "dst_id": 2.0}', (*NULL_FIELDS, "dst_id")),
    ('{%s, "dst_id": 9223372036854775808}', (*NULL_FIELDS, "dst_id")),
    ('{%s, "deal_time": 1710037800}', (*NULL_FIELDS, "deal_time")),
    ('{%s, "deal_money": 1e999}', (*NULL_FIELDS, "deal_money")),
    ('{%s, "deal_money": [1]}', (*NULL_FIELDS, "deal_money")),
    ('{"SRC_ID": 1, "inner": {%s}}', (*NULL_FIELDS, "src_id")),
    *(
        (line, (*NULL_FIELDS, "json"))
        for line in ("{%s", "{%s,}", '{%s, "x": NaN}', "{%s, 'x': 1}")
    ),
    *(
        (line, (*NULL_FIELDS, "json"))
        for line in ("[{%s}]", "{%s} x", "{%s}{}", "{%s}, {}", "{%s}]}", "null", "7")
    ),
]


def test_parses_string_columns_strictly_by_position(spark):
    raw_df = frame(
        spark,
        TEXT_SCHEMA,
        [(*raw_row, row_no) for row_no, (raw_row, _) in enumerate(TEXT_ROW_CASES)],
    )
    expected = [(row_no, *row) for row_no, (_, row) in enumerate(TEXT_ROW_CASES)]
    assert rows(normalize_transfers(raw_df, keep=["row_no"])) == expected


def test_invalid_rows_preserve_raw_values(spark):
    raw_df = frame(
        spark, TEXT_SCHEMA, [("1", "2", TIME, "1", 0), ("01", "2", TIME, "1,5", 1)]
    )
    assert rows(select_invalid_rows(raw_df, keep=["row_no"])) == [
        ("01", "2", TIME, "1,5", "deal_money", 1)
    ]


def test_strict_mode_raises_with_invalid_column_name(spark):
    with pytest.raises(InvalidRowError, match="deal_time"):
        normalize_transfers(
            frame(spark, TEXT_SCHEMA, [("1", "2", "2022-02-30 00:00:00", "1")]),
            strict=True,
        )


@pytest.mark.parametrize(
    "values",
    [
        f"1, 2S, TIMESTAMP_NTZ '{TIME}.75', 0.1F",
        f"1BD, 2L, TIMESTAMP '{TIME}.75Z', 0.10BD",
        f"1 AS deal_money, 2 AS deal_money, '{TIME}' AS `a.b`, 0.1D AS src_id, 9 AS dst_id",
    ],
)
def test_reads_typed_columns_regardless_of_name(spark, values):
    assert rows(read_transfers_sql(spark, f"SELECT {values} FROM range(2)")) == [
        (1, 2, SECOND, 0.1)
    ]


def test_rejects_input_with_too_few_columns(spark):
    with pytest.raises(ValueError, match="sender, receiver, time and amount"):
        select_valid_rows(spark.sql("SELECT 1, 2, 3"))


def test_reads_extract_by_position_and_writes_rejects_to_given_path(spark, tmp_path):
    raw_df = frame(
        spark, TEXT_SCHEMA, [("1", "2", TIME, "5", 0), ("1", "x", TIME, "5", 1)]
    )
    raw_df.toDF("payee", "payer", "c", "d", "extract_row").write.parquet(
        f"{tmp_path}/transfer_extracts.parquet"
    )
    normalized_df = ledger_plans.normalize_transfers(
        spark, str(tmp_path), f"{tmp_path}/rejects"
    )
    assert rows(normalized_df) == [
        (0, 1, 2, SECOND, 5.0, None),
        (1, *NULL_FIELDS, "dst_id"),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/rejects")) == [
        ("1", "x", TIME, "5", "dst_id", 1)
    ]
