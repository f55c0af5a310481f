"""Materialize the corpus operators' intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgertrail import scratch

_STAGE_SPARK_CONF = {
    # The stored table replaces its upstream shuffle files, so a job's peak disk usage is that of its largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers need about 20x the size of a text batch for their arrays.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


class StoredTable(scratch.SavedResult):
    """A materialized table with a higher broadcast threshold, since broadcasting it avoids shuffling full texts."""

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.figures["bytes"] <= 4 * scratch.BROADCAST_BYTES


def store(df: DataFrame, **metrics: str) -> StoredTable:
    """Write `df` to shared storage, computing its size and the given SQL aggregates in the same pass."""
    with _apply_stage_conf(df.sparkSession):
        saved = scratch.save_table(df, **metrics)
    return StoredTable(saved.frame, saved.figures, saved.release)


@contextmanager
def _apply_stage_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the stage settings that the session has not set. They do not affect results."""
    unset_keys = [key for key in _STAGE_SPARK_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STAGE_SPARK_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
