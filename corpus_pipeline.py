"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns. See each stage's operator for how it handles
nulls, duplicate rows, long texts and empty tables. Extra columns pass through the first four stages
regardless of their names, and the last stage ignores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgertrail.llm.decontamination import drop_contaminated
from ledgertrail.llm.line_dedup import drop_duplicate_lines
from ledgertrail.llm.plans import build_packing_manifest, read_corpus_table
from ledgertrail.llm.quality import drop_low_quality
from ledgertrail.llm.simhash import SimHash, drop_near_duplicates
from ledgertrail.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source. Null text counts as short."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents with no lines left."""
    return drop_duplicate_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, radius=3))


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain an entire shorter benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in the packed 2048-token sequences."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output as Parquet to the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
