"""Remove exact and near-duplicate lines across a corpus using built-in Spark expressions.

Identical lines map to one vertex, `minhash` links similar vertices, and only the first line of each
connected component is kept. Text is shuffled only for lines that share an LSH bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.llm.corpus import KEY_COLUMNS, Corpus
from ledgertrail.llm.minhash import (
    MinHashConfig,
    build_candidate_groups,
    compute_signatures,
    find_similar_components,
)
from ledgertrail.llm.storage import store
from ledgertrail.llm.words import WHITESPACE, sql_literal
from ledgertrail.operators.skew import join_evenly
from ledgertrail.scratch import SavedResult

_NON_WHITESPACE_PATTERN = sql_literal(f"[^{WHITESPACE}]")
# 128 bits in total, enough to make collisions between lines negligible in any corpus.
_DIGEST_COLUMNS = {"digest_high": "xxhash64(text)", "digest_low": "xxhash64(1, text)"}
# More frequent lines get lower vertex ids. They make good pivots, as similar lines are likely edits of them.
_VERTEX_ID_EXPR = "monotonically_increasing_id() - shiftleft(bigint(log2(copies)), 56)"


def dedup_lines(
    documents: DataFrame, minhash_config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Remove lines from documents (`doc_id`, `text`) that are exact or near duplicates of an earlier line.

    Text is split on line feeds, and lines are compared as is, regardless of length. The first occurrence
    in the document with the lowest id is kept. Null ids sort last, and among repeated rows the first
    keeps its lines. Whitespace-only lines and null or empty texts are always preserved. Empty input
    returns no rows. Other columns pass through unless their name collides with an output column.

    Returns:
        One row per document, with the remaining lines as `text`, plus:
        - `n_lines`: the original line count;
        - `removed_lines`: the zero-based indices of the removed lines.
    """
    corpus = Corpus(documents)
    return corpus.restored(
        _rewrite_documents(corpus, minhash_config),
        text="remaining",
        n_lines="coalesce(array_size(lines), 0)",
        removed_lines="coalesce(removed, array())",
    )


def drop_duplicate_lines(
    documents: DataFrame, minhash_config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate like `dedup_lines`, returning only the input columns and dropping documents that become blank.

    If there is an `n_chars` column, it is updated to the new length of each modified text.
    """
    corpus = Corpus(documents)
    # Filter with explode, because predicate pushdown would make a regular filter evaluate the rewrite twice.
    filter_expr = f"explode(if(removed IS NULL OR remaining RLIKE {_NON_WHITESPACE_PATTERN}, array(true), NULL))"
    columns = {"text": "remaining"}
    if "n_chars" in documents.columns:
        columns["n_chars"] = "if(removed IS NULL, row.n_chars, length(remaining))"
    return corpus.restored(
        _rewrite_documents(corpus, minhash_config).selectExpr("*", filter_expr),
        **columns,
    )


def _rewrite_documents(corpus: Corpus, minhash_config: MinHashConfig) -> DataFrame:
    """Return the keyed rows with their `lines`, the `removed` line indices (null if none), and the `remaining` text."""
    removals = aggregate(
        _find_duplicate_lines(corpus, minhash_config),
        KEY_COLUMNS,
        removed="sort_array(collect_list(line_no))",
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    return (
        corpus.joined(store(removals))
        .selectExpr("*", r"split(row.text, '\n') AS lines")
        .selectExpr(
            "*",
            rf"if(removed IS NULL, row.text, array_join({remaining_lines_expr}, '\n')) AS remaining",
        )
    )


def _find_duplicate_lines(corpus: Corpus, minhash_config: MinHashConfig) -> DataFrame:
    lines = (
        corpus.rows.selectExpr(
            *KEY_COLUMNS, r"posexplode(split(row.text, '\n')) AS (line_no, text)"
        )
        .where(f"text RLIKE {_NON_WHITESPACE_PATTERN}")
        .selectExpr(
            "*",
            *(f"{sql} AS {name}" for name, sql in _DIGEST_COLUMNS.items()),
            "xxhash64(id, twin, line_no) AS lot",
        )
    )
    signatures = compute_signatures(
        lines, list(_DIGEST_COLUMNS), minhash_config, least_lot="min(lot)"
    )
    vertices = store(signatures.selectExpr("*", f"{_VERTEX_ID_EXPR} AS vertex"))
    groups = store(build_candidate_groups(vertices.frame))
    members = groups.frame.selectExpr(
        "explode(array(pivot, vertex)) AS vertex", "true AS candidate"
    )
    flagged_vertices = join_evenly(
        vertices.frame.drop("buckets"), store(members.distinct()), "vertex", how="left"
    )
    candidate_vertices = store(
        flagged_vertices.where("copies > 1 OR candidate").drop("copies")
    )
    vertices.release()
    # Keep the text for only one occurrence of each near-duplicate candidate.
    text_expr = "if(candidate AND lot = least_lot, text, NULL) AS text"
    candidate_lines = store(
        join_evenly(lines, candidate_vertices, *_DIGEST_COLUMNS).selectExpr(
            *KEY_COLUMNS, "line_no", "vertex", text_expr
        )
    )
    texts = SavedResult(
        candidate_lines.frame.where("text IS NOT NULL").select("vertex", "text"),
        candidate_lines.figures,
    )

    with_components = join_evenly(
        candidate_lines.frame.drop("text"),
        find_similar_components(groups, texts, minhash_config),
        "vertex",
        how="left",
    )
    line_components = store(
        with_components.selectExpr(
            *KEY_COLUMNS, "line_no", "coalesce(component, vertex) AS component"
        )
    ).frame
    first_occurrences = store(
        aggregate(
            line_components, ["component"], first="min(struct(id, twin, line_no))"
        )
    )
    return join_evenly(line_components, first_occurrences, "component").where(
        "first != struct(id, twin, line_no)"
    )
