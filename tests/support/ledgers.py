"""Builders for small test ledgers. All accounts, amounts and disputes are synthetic.

Each transfer is a `(sender, receiver, epoch seconds, amount)` tuple.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from ledgertrail.limits import DEFAULT_LIMITS
from ledgertrail.operators.graph import TransferGraph
from ledgertrail.sources.tables import SCHEMAS

HOUR, DAY = 3600, 86400
# 2024-03-09 00:00 UTC: the day before the DST transition in the test session's time zone.
START_EPOCH_SECONDS = 1709942400

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "FLOAT": pa.float32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
}
_AMOUNTS = (
    -2000,
    0,
    400,
    600.5,
    1000,
    1001,
    2000,
    2500,
    4000,
    5000,
    5000,
    6000,
    8000,
    10000,
    10000,
    12000,
    1.25e7,
)


def to_naive_utc(epoch_seconds):
    """Convert epoch seconds to a naive UTC datetime."""
    return (
        None
        if epoch_seconds is None
        else datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)
    )


def create_arrow_table(schema, rows, tz=None):
    types = _ARROW_TYPES | {"TIMESTAMP": pa.timestamp("us", tz)}
    fields = [
        (name, types[sql_type])
        for name, sql_type in (column.split() for column in schema.split(", "))
    ]
    return pa.Table.from_pylist(
        [dict(zip(dict(fields), row)) for row in rows], pa.schema(fields)
    )


def frame(spark, schema, rows):
    """Create a DataFrame from rows, interpreting timestamps as UTC."""
    return spark.createDataFrame(create_arrow_table(schema, rows, UTC))


def ledger(spark, transfers):
    rows = [
        (src, dst, to_naive_utc(epoch_seconds), amount)
        for src, dst, epoch_seconds, amount in transfers
    ]
    return frame(
        spark,
        "src_id BIGINT, dst_id BIGINT, deal_time TIMESTAMP, deal_money DOUBLE",
        rows,
    )


def build_transfer_graph(spark, transfers, limits=DEFAULT_LIMITS):
    return TransferGraph.from_ledger(ledger(spark, transfers), limits)


def generate_dense_transfers(seed, groups=12, per_group=34):
    """Generate distinct transfers within groups of five accounts, using whole hours and a small set of amounts."""
    rng = random.Random(seed)
    transfers = set()
    for group in range(groups):
        accounts = range(10 * group, 10 * group + 5)
        for _ in range(per_group):
            epoch_seconds = START_EPOCH_SECONDS + HOUR * (3 * group + rng.randrange(30))
            transfers.add(
                (
                    rng.choice(accounts),
                    rng.choice(accounts),
                    epoch_seconds,
                    float(rng.choice(_AMOUNTS)),
                )
            )
    return sorted(transfers)


def generate_dirty_tables(seed):
    """Generate all tables from `generate_dense_transfers`, adding duplicates, late rows, nulls and invalid values."""
    rng = random.Random(seed)
    transfers = generate_dense_transfers(seed)
    transfers += [
        (900, 901, START_EPOCH_SECONDS, 1200.0),
        (901, 902, START_EPOCH_SECONDS + 1, 600.0),
        (901, 902, START_EPOCH_SECONDS + 6 * HOUR - 1, 600.5),
    ]
    transfers += [
        (src, src + 1, START_EPOCH_SECONDS + day * DAY + src, 3000.0)
        for src in (910, 911)
        for day in (0, 1)
    ]
    carryover_transfers = [
        (0, 1, 0, 10000),
        (1, 3, 10, 4000),
        (1, 2, 20, 6000),
        (2, 3, 21000, 6000),
        (3, 4, 30000, 10000),
    ]
    transfers += [
        (920 + src, 920 + dst, START_EPOCH_SECONDS + offset, float(amount))
        for src, dst, offset, amount in carryover_transfers
    ]
    accounts = sorted({account for transfer in transfers for account in transfer[:2]})
    invalid_rows = [
        (None, 1, START_EPOCH_SECONDS, 5.0),
        (1, None, START_EPOCH_SECONDS, 5.0),
        (1, 2, None, 5.0),
        (1, 2, START_EPOCH_SECONDS, None),
    ]
    invalid_rows += [
        (1, 2, START_EPOCH_SECONDS, float("nan")),
        (1, 2, START_EPOCH_SECONDS, float("inf")),
    ]

    def build_transfer_row(src, dst, epoch_seconds, amount):
        booked_at = to_naive_utc(
            (epoch_seconds or START_EPOCH_SECONDS)
            + rng.choice((1, 1, 1, 1, HOUR, DAY, DAY + 1, 3 * DAY))
        )
        event_time = to_naive_utc(
            epoch_seconds and epoch_seconds + rng.choice((0, 0.25))
        )
        return src, dst, event_time, amount, int(f"{booked_at:%Y%m%d}"), booked_at

    def build_json_line(src, dst, epoch_seconds, amount):
        text = json.dumps(
            {
                "src_id": src,
                "dst_id": dst,
                "deal_time": str(to_naive_utc(epoch_seconds)),
                "deal_money": str(amount),
            }
        )
        return rng.choice((text,) * 20 + (text[:-1], f"[{text}]", "  "))

    rows = transfers + rng.sample(transfers, 60) + invalid_rows
    sampled_transfers = rng.choices(
        transfers[:150] + generate_dense_transfers(seed + 1, groups=1), k=120
    )
    referenced_transfers = [
        (src, dst, to_naive_utc(epoch_seconds), amount)
        for src, dst, epoch_seconds, amount in sampled_transfers + invalid_rows
    ]
    return {
        "transfers": [build_transfer_row(*row) for row in rows],
        "transfer_lines": [
            (i, f"part-{i % 4}.json", build_json_line(*row))
            for i, row in enumerate(rows)
        ],
        "transfer_extracts": [
            (*map(str, row), "", i) for i, row in enumerate(referenced_transfers)
        ],
        "transfer_corrections": 2
        * [
            (
                i,
                to_naive_utc(START_EPOCH_SECONDS + rng.randrange(3)),
                rng.choice(("add", "void", "note", "ADD")),
                *row,
            )
            for i, row in enumerate(referenced_transfers)
        ],
        "account_registry": [
            (
                account,
                rng.choice((account, account, account // 2, None)),
                rng.choice(("A", "a", "unknown", None)),
            )
            for account in accounts[3:]
        ],
        "watchlist": [
            (
                rng.randrange(8),
                rng.choice([*accounts[:20], None, 777]),
                to_naive_utc(START_EPOCH_SECONDS + HOUR * rng.randrange(30)),
            )
            for _ in range(24)
        ],
        "disputes": [
            (
                -1,
                920,
                921,
                to_naive_utc(START_EPOCH_SECONDS),
                10000.0,
                to_naive_utc(START_EPOCH_SECONDS),
                True,
            ),
            *(
                (
                    i,
                    *row,
                    to_naive_utc(START_EPOCH_SECONDS),
                    rng.choice((True, False, None)),
                )
                for i, row in enumerate(referenced_transfers)
            ),
        ],
        "account_reviews": [
            (
                i,
                rng.choice(accounts),
                to_naive_utc(START_EPOCH_SECONDS),
                rng.choice((True, False, None)),
            )
            for i in range(60)
        ],
        "limit_profiles": [
            ("standard", 0.8, 1.2, 1000, 0.1, 3, 3, 5, 6),
            ("incomplete", 0.8, 1.2),
        ],
    }


def write_tables(folder, rows_by_table):
    """Write every table as Parquet, filling missing trailing columns with nulls, and return the folder path."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)
