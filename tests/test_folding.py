"""Tests for `BatchTable` compaction over many committed batches."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from ledgertrail.sources.batch_table import BATCHES_PER_FOLD, BatchTable, DayRanges
from ledgertrail.sources.files import SharedFolder
from tests.support.ledgers import frame
from tests.support.results import rows

SCHEMA, DAYS = "key INT, value INT", 5


def open_table(spark, folder):
    return BatchTable(
        spark, str(folder), SCHEMA, "date_from_unix_date(int(key DIV 10))", ["key"]
    )


def test_reads_remain_correct_and_bounded_over_fifty_batches(
    spark, tmp_path, monkeypatch
):
    """Day 3 is written once and never updated; the only row of day 4 is deleted between two compactions."""
    rng, table, snapshots = random.Random(1), open_table(spark, tmp_path), [{}]
    for batch_no in range(50):
        upserts = dict.fromkeys(
            rng.sample(range(30), 2) if batch_no else [30, 40], batch_no
        )
        deleted_keys = [*upserts, rng.randrange(30), *([40] if batch_no == 20 else [])]
        table.commit(
            batch_no,
            frame(spark, SCHEMA, upserts.items()),
            frame(spark, SCHEMA, [(key,) for key in deleted_keys]),
        )
        snapshots.append(
            {
                key: value
                for key, value in snapshots[-1].items()
                if key not in deleted_keys
            }
            | upserts
        )

    opened_files = []
    original_read = SharedFolder.read
    monkeypatch.setattr(
        SharedFolder,
        "read",
        lambda folder, name: opened_files.append(name) or original_read(folder, name),
    )
    table = open_table(spark, tmp_path)
    input_folders = {
        str(Path(file).parent).split("/change=")[0]
        for file in table.read().inputFiles()
    }
    assert len(input_folders) <= DAYS + BATCHES_PER_FOLD
    assert len(opened_files) <= BATCHES_PER_FOLD
    for batch_no in (15, 16, 31, 32, 49):
        assert rows(table.read(through=batch_no).select("key", "value")) == sorted(
            snapshots[batch_no + 1].items()
        )
    assert rows(table.read(DayRanges.around([3, 4])).select("key", "batch_no")) == [
        (30, 0)
    ]
    assert rows(table.added_in(0).select("key")) == [(30,), (40,)]


def test_compaction_handles_empty_batches_and_interrupted_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgertrail.sources.batch_table.BATCHES_PER_FOLD", 1)
    table = open_table(spark, tmp_path)
    row_df = frame(spark, SCHEMA, [(1, 1)])
    empty_df = frame(spark, SCHEMA, [])
    for i, change in enumerate([(empty_df,), (row_df,), (empty_df, row_df), (row_df,)]):
        table.commit(2 * i, *change)
    with pytest.raises(ValueError, match="can't follow"):
        table.commit(1, row_df)
    monkeypatch.setattr(table.batches, "publish", None)
    with pytest.raises(TypeError):
        table.commit(7, empty_df, row_df)
    assert rows(open_table(spark, tmp_path).read().select("key", "batch_no")) == [
        (1, 6)
    ]
