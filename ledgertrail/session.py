"""SparkSession builder with the recommended settings for ledgertrail jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs repeat the same stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str = "ledgertrail") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The settings do not affect results."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
