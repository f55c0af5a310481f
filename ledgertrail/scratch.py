"""Materialize intermediate results in the cluster's shared checkpoint directory.

Any result that a job reads more than once, and every loop iteration, is written there. This keeps
query plans short and means that losing an executor recomputes one stage rather than the whole job.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES = 8 * 2**20

_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class SavedResult:
    """A DataFrame materialized in shared storage, with the metrics (`figures`) observed during the write.

    `release()` deletes the files of a table written by `save_table`. The table must not be read afterwards.
    """

    frame: DataFrame
    figures: dict[str, Any]
    release: Callable[[], None] = lambda: None

    @property
    def rows(self) -> int:
        """The row count."""
        return self.figures["rows"]

    @property
    def is_small(self) -> bool:
        """Whether the observed size is within the broadcast threshold."""
        return self.figures["bytes"] <= BROADCAST_BYTES

    def where(self, condition: str) -> SavedResult:
        """Filter the rows. The metrics are not recomputed, so they become upper bounds."""
        return SavedResult(self.frame.where(condition), self.figures)

    def renamed(self, **new_names: str) -> SavedResult:
        """Return the same result with columns renamed."""
        return SavedResult(self.frame.withColumnsRenamed(new_names), self.figures)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint only if it is small enough."""
        return F.broadcast(self.frame) if self.is_small else self.frame


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def save(df: DataFrame, **metrics: str) -> SavedResult:
    """Checkpoint `df`, collecting its size and the given SQL aggregates in the same pass."""
    observed, observation = _observe_metrics(df, metrics)
    return SavedResult(checkpoint(observed), observation.get)


def save_table(df: DataFrame, **metrics: str) -> SavedResult:
    """Like `save`, but write a Parquet table. Use this in loops that self-join a result.

    A checkpoint inherits the size estimate of its source plan. Self-joins square that estimate in
    every iteration until query planning stalls on the arithmetic. A table resets it to the actual size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    observed, observation = _observe_metrics(df, metrics)
    observed.write.parquet(path)

    def delete_files() -> None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    return SavedResult(
        spark.read.schema(df.schema).parquet(path), observation.get, delete_files
    )


def observe(df: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects `rows` and the given SQL aggregates on the next action."""
    observation = Observation()
    aggregates = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {"rows": "count(*)", **metrics}.items()
    ]
    return df.observe(observation, *aggregates), observation


def row_bytes(df: DataFrame) -> str:
    """Return a SQL expression for an upper bound on row size in bytes, as used by `SavedResult.is_small`."""
    return " + ".join(
        [
            "16D",
            *(
                _column_size_expr(f"`{field.name}`", field.dataType)
                for field in df.schema
            ),
        ]
    )


def repartition_across_cores(
    df: DataFrame, estimated_rows: int, *keys: str
) -> DataFrame:
    """Hash-partition into at least one partition per core, for small, compute-heavy rows that AQE would coalesce."""
    spark = df.sparkSession
    num_partitions = min(
        math.ceil(estimated_rows / _ROWS_PER_TASK),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="ledgertrail-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _observe_metrics(
    df: DataFrame, metrics: dict[str, str]
) -> tuple[DataFrame, Observation]:
    """Observe `metrics` and an upper bound on total `bytes`, which is infinite for maps or nested strings."""
    row_size_expr = " + ".join(
        [
            "16D",
            *(
                _column_size_expr(f"`{field.name}`", field.dataType)
                for field in df.schema
            ),
        ]
    )
    return observe(df, bytes=f"coalesce(sum({row_size_expr}), 0)", **metrics)


def _column_size_expr(column: str, data_type: DataType) -> str:
    if isinstance(data_type, (BinaryType, StringType)):
        return f"(16 + coalesce(octet_length({column}), 0))"
    if isinstance(data_type, ArrayType):
        element_bytes = (
            4
            if isinstance(data_type.elementType, IntegerType)
            else _type_size_bytes(data_type.elementType)
        )
        return f"(32 + greatest(size({column}), 1) * double('{element_bytes + 1 / 8}'))"
    return f"double('{_type_size_bytes(data_type)}')"


def _type_size_bytes(data_type: DataType) -> float:
    if isinstance(data_type, StructType):
        return 16 + sum(_type_size_bytes(field.dataType) for field in data_type)
    if isinstance(data_type, (ArrayType, BinaryType, MapType, StringType)):
        return float("inf")
    return 8
