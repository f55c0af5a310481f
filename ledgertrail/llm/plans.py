"""Entry points that run each corpus operator on a full table, given a Spark session and a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html) and
`benchmark` (item_id, text).
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgertrail.llm.collocations import mine_collocations, top_collocations
from ledgertrail.llm.decontamination import find_contamination
from ledgertrail.llm.divergence import (
    find_distinctive_terms,
    profile_sources,
    compute_source_distances,
)
from ledgertrail.llm.exact_dedup import group_exact_duplicates
from ledgertrail.llm.language_model import score_documents, train_language_model
from ledgertrail.llm.line_dedup import dedup_lines
from ledgertrail.llm.packing import tokenize_and_split, pack_pieces
from ledgertrail.llm.quality import evaluate_quality
from ledgertrail.llm.sharding import SHARD_BYTES, assign_shards, write_shards
from ledgertrail.llm.simhash import group_near_duplicates
from ledgertrail.llm.substring_dedup import remove_duplicate_substrings
from ledgertrail.llm.url_filter import RULE_SCHEMA, classify_urls
from ledgertrail.llm.warc import normalise_archives, read_index, read_records
from ledgertrail.llm.warc_records import describe_captures, write_archives
from ledgertrail.scratch import new_scratch_path
from ledgertrail.sources.tables import table_path

# Naive DuckDB reference queries for some of these results, one file per query.
SQL_FOLDER = Path(__file__).parent / "sql"
TOKENIZER_FILE = "byte_bpe_50k.json"
# Each rule is (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named corpus table with all its columns."""
    return spark.read.parquet(table_path(folder, name))


def compute_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on a 90% split. Null ids are never held out."""
    documents = read_corpus_table(spark, folder, "documents")
    is_held_out = "crc32(string(doc_id)) % 10 <=> 0"
    model = train_language_model(documents.where(f"NOT ({is_held_out})"))
    return score_documents(documents, model).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.vocabulary.total_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def write_hash_shards(
    spark: SparkSession, folder: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write the documents to shards of at most `shard_bytes` and return each document's shard assignment."""
    sharded = assign_shards(read_corpus_table(spark, folder, "documents"), shard_bytes)
    output_path = new_scratch_path(spark, "shards")
    write_shards(sharded, output_path)
    written = spark.read.schema(sharded.schema).parquet(f"{output_path}/documents")
    return written.selectExpr(
        "doc_id", "n_bytes", "shard", "length(shard) - 1 AS depth", "shard_bytes"
    )


def build_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each piece's sequence and offset."""
    return build_packing_manifest(read_corpus_table(spark, folder, "documents"))


def build_packing_manifest(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return packed pieces with a checksum in place of their token ids. `tokenizer_folder` defaults to `$TOKENIZER_DIR`."""
    pieces = tokenize_and_split(
        documents,
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    return pack_pieces(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's spans of 50 bytes or more that duplicate an earlier document, and hash the remaining text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def archive_and_index_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, index them for random access, and summarise the records read back via the index."""
    streams_path = new_scratch_path(spark, "warc-streams")
    archives_path = new_scratch_path(spark, "warc")
    write_archives(
        read_corpus_table(spark, folder, "pages"), streams_path, datetime.now(UTC)
    )
    if (
        corrupt_archive := normalise_archives(spark, streams_path, archives_path)
        .where("fault IS NOT NULL")
        .first()
    ):
        raise OSError(
            f"{corrupt_archive.source} was damaged after it was written: {corrupt_archive.fault}"
        )
    return describe_captures(
        read_records(read_index(spark, archives_path), archives_path)
    )


def find_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component, linking at Hamming distance <= 3."""
    return group_near_duplicates(
        read_corpus_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def evaluate_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on `URL_RULES` or its host's trust score."""
    classified = classify_urls(
        read_corpus_table(spark, folder, "pages"),
        spark.createDataFrame(URL_RULES, RULE_SCHEMA),
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def deduplicate_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate earlier ones, returning each document's remaining text and which lines were removed."""
    documents = read_corpus_table(spark, folder, "documents")
    return dedup_lines(documents).select("doc_id", "text", "n_lines", "removed_lines")


def measure_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and hash the ids of the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def evaluate_corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and flag outliers for its language and source."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", *metric_columns, "base_failed", "kept", "outliers"
    )


def compute_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise distances between sources in each language, and each source's ten most overrepresented terms."""
    profiles = profile_sources(read_corpus_table(spark, folder, "documents"))
    distances = compute_source_distances(profiles).selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "value", "rank"
    )
    return distances.union(
        find_distinctive_terms(profiles).selectExpr(
            "lang", "source", "'term'", "term", "value", "rank"
        )
    )


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the smallest `doc_id` with the same text after whitespace normalisation."""
    grouped = group_exact_duplicates(read_corpus_table(spark, folder, "documents"))
    return grouped.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def find_top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2000 highest-scoring bigram and trigram collocations per language, with the counts used to score them."""
    return top_collocations(
        mine_collocations(read_corpus_table(spark, folder, "documents"))
    ).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "word_occurrences AS n",
        "score",
    )
