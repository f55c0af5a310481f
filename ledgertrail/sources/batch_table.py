"""A Parquet table updated in numbered, atomic batches.

Plain Parquet has no MERGE, and rewriting a daily partition for a few changed rows is neither cheap
nor crash-safe. Batches are therefore append-only: each writes its new rows, plus tombstones for the
keys whose earlier rows it deletes. A batch becomes visible once its small commit file exists, so
readers never see an interrupted write. Only one writer at a time is supported.

Every few batches, the modified days are compacted: each day's live rows are written to one new folder.
A read opens one folder per day plus those of the batches since, regardless of the length of the history.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgertrail.frames import join_on_keys, union_all
from ledgertrail.scratch import SavedResult, observe, row_bytes
from ledgertrail.sieve import can_use_bloom_filter, split_by_bloom_filter, sieve_words
from ledgertrail.sources.files import SharedFolder

BATCHES_PER_FOLD = 16

_DAY_SECONDS = 86400
_BATCH_NO_BYTES = 8


@dataclass(frozen=True)
class DayRanges:
    """Inclusive ranges of UTC days, expressed as days since the Unix epoch."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def around(
        cls, days: Iterable[int], seconds_before: int = 0, seconds_after: int = 0
    ) -> DayRanges:
        """Return ranges covering `days`, padded by the given offsets rounded up to whole days."""
        days_before = math.ceil(seconds_before / _DAY_SECONDS)
        days_after = math.ceil(seconds_after / _DAY_SECONDS)
        ranges: list[tuple[int, int]] = []
        for day in sorted(days):
            start = (
                ranges.pop()[0]
                if ranges and day - days_before <= ranges[-1][1] + 1
                else day - days_before
            )
            ranges.append((start, day + days_after))
        return cls(tuple(ranges))

    @classmethod
    def between(cls, start_seconds: int, end_seconds: int) -> DayRanges:
        """Return the range of days spanning two Unix timestamps."""
        return cls(((start_seconds // _DAY_SECONDS, end_seconds // _DAY_SECONDS),))

    def until(self, epoch_seconds: int) -> DayRanges:
        """Clip the ranges to days on or before the day of `epoch_seconds`."""
        day = epoch_seconds // _DAY_SECONDS
        return DayRanges(
            tuple((start, min(end, day)) for start, end in self.ranges if start <= day)
        )

    def since(self, epoch_seconds: int) -> DayRanges:
        """Clip the ranges to days on or after the day of `epoch_seconds`."""
        day = epoch_seconds // _DAY_SECONDS
        return DayRanges(
            tuple((max(start, day), end) for start, end in self.ranges if end >= day)
        )

    def __contains__(self, day: int) -> bool:
        return any(start <= day <= end for start, end in self.ranges)


@dataclass(frozen=True)
class Batch:
    """Commit metadata. After a compaction, `folded` maps each day to the folder of its rows from earlier batches."""

    number: int
    folder: str
    days: list[int]
    added: int
    retired: int
    notes: dict[str, Any] = field(default_factory=dict)
    folded: dict[str, str] | None = None
    # Default to infinity so that tombstones of unrecorded size are never considered small enough to broadcast.
    retired_bytes: float = math.inf


class _CommitLog(Mapping[int, Batch]):
    """Committed batches, keyed by batch number. Commit files are loaded lazily."""

    def __init__(self, folder: SharedFolder):
        self._folder = folder
        self._known: dict[int, Batch | None] = dict.fromkeys(
            int(name.removesuffix(".json")) for name in folder.names()
        )

    def __getitem__(self, batch_number: int) -> Batch:
        if self._known[batch_number] is None:
            self._known[batch_number] = Batch(
                **json.loads(self._folder.read(f"{batch_number:012d}.json"))
            )
        return self._known[batch_number]

    def __iter__(self) -> Iterator[int]:
        return iter(self._known)

    def __len__(self) -> int:
        return len(self._known)

    def publish(self, batch: Batch) -> None:
        """Write the commit file that makes a batch visible to readers."""
        self._folder.publish(f"{batch.number:012d}.json", json.dumps(asdict(batch)))
        self._known[batch.number] = batch


class BatchTable:
    """A table stored under `path`, partitioned by `deal_date` within each batch.

    Args:
        schema: the row schema, as a DDL string.
        day_expr: the SQL expression for `deal_date`. If there is a key, it may reference only key columns.
        key: the columns that deletes match on. Keys need not be unique.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day_expr: str,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self._path = path
        self._day = day_expr
        self._key = list(key)
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = (
            f"{schema}, batch_no BIGINT, attempt STRING, change STRING, deal_date DATE"
        )
        self._folded_schema = f"{schema}, batch_no BIGINT, deal_date DATE"
        self.batches = _CommitLog(SharedFolder(spark, f"{path}/_commits"))

    @property
    def next_number(self) -> int:
        """The next batch number to commit."""
        return max(self.batches, default=-1) + 1

    def commit(
        self,
        batch_number: int,
        df: DataFrame,
        retire: DataFrame | None = None,
        *,
        regroup: bool = True,
        **notes: Any,
    ) -> None:
        """Delete all rows whose key is in `retire` and append `df`. No-op if the batch is already committed.

        `regroup` rebalances the data by day to avoid small files. This is unnecessary if the rows
        are already ordered by time or if there are very many per day.
        """
        if batch_number in self.batches:
            return
        if batch_number < self.next_number:
            raise ValueError(
                f"batch {batch_number} can't follow batch {self.next_number - 1}"
            )
        changes_df = df.selectExpr(*self._columns, "'row' AS change")
        if retire is not None:
            changes_df = changes_df.unionByName(
                retire.selectExpr(*self._key, "'retired' AS change"), True
            )
        changes_df = changes_df.selectExpr("*", f"{self._day} AS deal_date")
        observed_df, observation = observe(
            changes_df.hint("rebalance", "deal_date") if regroup else changes_df,
            days="sort_array(collect_set(unix_date(deal_date)))",
            retired="count_if(change = 'retired')",
            retired_bytes=f"coalesce(sum(if(change = 'retired', {row_bytes(changes_df.select(self._key))}, 0)), 0)",
        )
        folder = f"batch_no={batch_number}/attempt={uuid.uuid4().hex}"
        observed_df.write.partitionBy("change", "deal_date").parquet(
            f"{self._path}/{folder}"
        )
        metrics = observation.get
        added_count = metrics["rows"] - metrics["retired"]
        tombstone_count = metrics["retired"]
        compacted_folders = self._fold_if_due()
        tombstone_bytes = metrics["retired_bytes"]
        self.batches.publish(
            Batch(
                batch_number,
                folder,
                metrics["days"],
                added_count,
                tombstone_count,
                notes,
                compacted_folders,
                tombstone_bytes,
            )
        )

    def read(
        self, days: DayRanges | None = None, through: float = math.inf
    ) -> DataFrame:
        """Return the snapshot as of batch `through`, with `deal_date` and `batch_no`. Scans only files for `days`."""
        compacted_folders, batches = self._since_fold(through)
        df = self._scan(batches, "row", days)
        if paths := [
            f"{self._path}/{folder}"
            for day, folder in compacted_folders.items()
            if days is None or int(day) in days
        ]:
            df = df.unionByName(
                self.spark.read.schema(self._folded_schema).parquet(*paths)
            )
        if not any(batch.retired for batch in batches):
            return df
        tombstones = self._retired_keys(batches, days)
        is_large = (
            compacted_folders or sum(batch.added for batch in batches) > sieve_words()
        )
        unmatched_dfs = []
        # A Bloom filter costs a second scan, so use one only if the tombstones are too large to broadcast.
        if (
            is_large
            and not tombstones.is_small
            and can_use_bloom_filter(tombstones.rows)
        ):
            df, *unmatched_dfs = split_by_bloom_filter(df, tombstones.frame, *self._key)
        live_df = join_on_keys(
            df,
            tombstones.for_join(),
            *self._key,
            how="anti",
            where="retired_in > batch_no",
        )
        return union_all([live_df, *unmatched_dfs])

    def added_in(self, batch_number: int, days: DayRanges | None = None) -> DataFrame:
        """Return the rows added by a batch, optionally filtered to `days`."""
        return self._scan([self.batches[batch_number]], "row", days)

    def retired_in(self, batch_number: int, days: DayRanges | None = None) -> DataFrame:
        """Return the keys deleted by a batch, optionally filtered to `days`."""
        return self._scan([self.batches[batch_number]], "retired", days).select(
            *self._key
        )

    def last_day(self, days: DayRanges, through: float = math.inf) -> int | None:
        """Return the latest day in `days` that has files as of batch `through`, or None."""
        compacted_folders, batches = self._since_fold(through)
        stored_days = {
            *map(int, compacted_folders),
            *(day for batch in batches for day in batch.days),
        }
        return max((day for day in stored_days if day in days), default=None)

    def _retired_keys(
        self, batches: list[Batch], days: DayRanges | None
    ) -> SavedResult:
        """Return the tombstones of `batches` for `days`, with `retired_in`. The size metrics cover all days."""
        tombstones_df = self._scan(batches, "retired", days).selectExpr(
            *self._key, "batch_no AS retired_in"
        )
        row_count = sum(batch.retired for batch in batches)
        key_bytes = sum(batch.retired_bytes for batch in batches if batch.retired)
        return SavedResult(
            tombstones_df,
            {"rows": row_count, "bytes": key_bytes + _BATCH_NO_BYTES * row_count},
        )

    def _since_fold(
        self, through: float = math.inf
    ) -> tuple[dict[str, str], list[Batch]]:
        """Return the latest compaction's per-day folders and the uncompacted batches, as of batch `through`."""
        batches = []
        for batch_number in sorted(
            (number for number in self.batches if number <= through), reverse=True
        ):
            batches.append(self.batches[batch_number])
            if batches[-1].folded is not None:
                return batches[-1].folded, batches
        return {}, batches

    def _fold_if_due(self) -> dict[str, str] | None:
        compacted_folders, batches = self._since_fold()
        if len(batches) < BATCHES_PER_FOLD:
            return None
        modified_days = DayRanges.around(
            {day for batch in batches for day in batch.days}
        )
        if not modified_days.ranges:
            return compacted_folders
        live_df = (
            self.read(modified_days)
            .selectExpr("*", "unix_date(deal_date) AS day_no")
            .hint("rebalance", "day_no")
        )
        observed_df, observation = observe(live_df, days="collect_set(day_no)")
        folder = f"folded-{uuid.uuid4().hex}"
        observed_df.write.partitionBy("day_no").parquet(f"{self._path}/{folder}")
        unchanged_folders = {
            day: day_folder
            for day, day_folder in compacted_folders.items()
            if int(day) not in modified_days
        }
        return unchanged_folders | {
            str(day): f"{folder}/day_no={day}" for day in observation.get["days"]
        }

    def _scan(
        self, batches: list[Batch], change_type: str, days: DayRanges | None = None
    ) -> DataFrame:
        batches = [
            batch
            for batch in batches
            if (batch.added if change_type == "row" else batch.retired)
        ]
        selected_days = {
            day
            for batch in batches
            for day in batch.days
            if days is None or day in days
        }
        paths = [
            f"{self._path}/{batch.folder}"
            for batch in batches
            if selected_days.intersection(batch.days)
        ]
        if paths:
            changes_df = (
                self.spark.read.schema(self._stored_schema)
                .option("basePath", self._path)
                .parquet(*paths)
            )
            df = changes_df.where(
                f"change = '{change_type}' AND unix_date(deal_date) IN ({', '.join(map(str, selected_days))})"
            )
        else:
            df = self.spark.sql(
                f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{self._stored_schema}>>)) LIMIT 0"
            )
        return df.drop("attempt", "change")
