"""Measure vocabulary divergence between the sources of a corpus, per language.

A single `bytes.translate` lowercases each text and replaces separators with spaces, `bytes.split`
tokenizes it, and a per-document `Counter` provides both term frequency and document frequency.
Only non-zero counts are shuffled or persisted.

Distributions are compared by triangular discrimination, the sum of (p - q)^2 / (p + q) over all
terms. Probabilities are fixed-point integers scaled by 10^9, so results are exact and deterministic.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.llm.storage import StoredTable, store
from ledgertrail.operators.skew import join_evenly

_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_GROUP_KEY = ["lang", "source"]
_TERM_KEY = [*_GROUP_KEY, "term"]
_FIXED_POINT_SCALE = 10**9
_SMOOTHING = 2
# Number of sparse counts a task buffers before flushing them.
_COUNTS_PER_TASK = 2**20


@dataclass(frozen=True)
class SourceProfiles:
    """The smoothed term distribution of each source within each language.

    Attributes:
        groups: one row per `lang` and `source`, with its `occurrences` of vocabulary terms, the language's
            vocabulary size `kept_terms` and number of `sources`, and the probability `unseen` of a
            vocabulary term that is absent from the source.
        terms: one row per `lang`, `source` and vocabulary `term` present in that source, with its `count`,
            its probability `p` in the source and its probability `q` in the whole language.
    """

    groups: StoredTable
    terms: DataFrame


def count_terms(documents: DataFrame) -> DataFrame:
    """Compute term frequency (`count`) and document frequency (`documents`) per `lang`, `source` and `term`.

    The input needs `text`, `lang` and `source` columns, where nulls are treated as empty strings. Terms are runs
    of ASCII letters and non-ASCII characters, with ASCII letters lowercased. Texts are never truncated, duplicate
    rows are counted separately, empty input returns no rows, and other columns are ignored regardless of their names.
    """
    partial_counts = documents.selectExpr(
        *_coalesced_group_columns(), "binary(coalesce(text, '')) AS text"
    ).mapInArrow(
        _count,
        "lang STRING, source STRING, term BINARY, count BIGINT, documents BIGINT",
    )
    # Counts are already pre-aggregated per task, and later sums across a term's sources reuse this shuffle.
    counts_by_term = partial_counts.selectExpr(
        "* EXCEPT (term)", "string(term) AS term"
    ).repartition("lang", "term")
    return aggregate(
        counts_by_term, _TERM_KEY, count="sum(count)", documents="sum(documents)"
    )


def profile_sources(documents: DataFrame, min_doc_freq: int = 10) -> SourceProfiles:
    """Compute each source's distribution over the terms found in at least `min_doc_freq` documents of its language.

    A term that occurs c times among N occurrences of V vocabulary terms has the probability
    1 + floor(10^9 * (c + 2) / (N + 2V)). A source with no terms gets a uniform distribution.
    Nulls, duplicates and other edge cases are handled as in `count_terms`.
    """
    term_window = "OVER (PARTITION BY lang, term)"
    counts_with_totals = count_terms(documents).selectExpr(
        *_TERM_KEY,
        "count",
        f"sum(count) {term_window} AS language_count",
        f"sum(documents) {term_window} AS documents",
    )
    frequent_terms = store(
        counts_with_totals.where(f"documents >= {min_doc_freq}").drop("documents")
    ).frame
    zero_counts = documents.selectExpr(*_coalesced_group_columns(), "0L AS count")
    source_totals = store(
        aggregate(
            zero_counts.union(frequent_terms.select(*_GROUP_KEY, "count")),
            _GROUP_KEY,
            occurrences="sum(count)",
        )
    ).frame
    terms_and_sources = (
        frequent_terms.select("lang", "term")
        .distinct()
        .unionByName(source_totals, allowMissingColumns=True)
    )
    language_aggs = {
        "kept_terms": "count(term)",
        "sources": "count(source)",
        "language_occurrences": "sum(occurrences)",
    }
    source_stats = join_evenly(
        source_totals,
        store(aggregate(terms_and_sources, ["lang"], **language_aggs)),
        "lang",
    )
    groups = store(
        source_stats.selectExpr(
            "*", f"{_smoothed_probability_expr('0', 'occurrences')} AS unseen"
        )
    )
    terms = join_evenly(frequent_terms, groups, *_GROUP_KEY).selectExpr(
        *_TERM_KEY,
        "count",
        f"{_smoothed_probability_expr('count', 'occurrences')} AS p",
        f"{_smoothed_probability_expr('language_count', 'language_occurrences')} AS q",
    )
    return SourceProfiles(groups, store(terms).frame)


def compute_source_distances(
    profiles: SourceProfiles, terms_per_tile: int = 4096, sources_per_tile: int = 64
) -> DataFrame:
    """Compute the divergence (`value`) and 1-based `rank` of each `source` against every `other` source per `lang`.

    Rows are ranked by descending divergence, with ties broken by `other`. A language with an empty
    vocabulary has all-zero values, and a language with a single source has no rows.

    To avoid materializing a row per pair and term, each language's source-by-term matrix is hash-partitioned into
    tiles of roughly the given size, and each tile emits one partial sum per pair. Tile size does not affect results.
    """
    tile_layout = profiles.groups.frame.selectExpr(
        *_GROUP_KEY,
        "unseen",
        "kept_terms",
        f"kept_terms DIV {terms_per_tile} + 1 AS stripes",
        f"ceil(sources / {sources_per_tile}) AS bands",
    )
    term_rows = join_evenly(
        profiles.terms, StoredTable(tile_layout, profiles.groups.figures), *_GROUP_KEY
    ).selectExpr(
        *_TERM_KEY,
        "p",
        "kept_terms",
        "bands",
        "pmod(xxhash64(term), stripes) AS stripe",
    )
    source_rows = tile_layout.selectExpr(
        *_GROUP_KEY,
        "NULL",
        "unseen",
        "kept_terms",
        "bands",
        "explode(sequence(0L, stripes - 1))",
    )
    tiled = (
        term_rows.union(source_rows)
        .selectExpr(
            "*",
            "pmod(xxhash64(source), bands) AS band",
            "explode(sequence(0L, bands - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (bands, partner)",
            "least(band, partner) AS first",
            "greatest(band, partner) AS second",
        )
    )
    partial_sums = tiled.groupBy("lang", "stripe", "first", "second").applyInArrow(
        _compute_tile_divergence,
        "lang STRING, source STRING, other STRING, value BIGINT",
    )
    distances = store(
        aggregate(partial_sums, [*_GROUP_KEY, "other"], value="sum(value)")
    ).frame
    symmetric_distances = distances.selectExpr(
        "lang", "stack(2, source, other, other, source) AS (source, other)", "value"
    )
    return _rank_within_source(symmetric_distances, "other")


def find_distinctive_terms(profiles: SourceProfiles, most: int = 10) -> DataFrame:
    """Return the top `most` terms per `lang` and `source` that are overrepresented relative to the language.

    Each `term` has its contribution to the divergence as `value`, and a 1-based `rank`. Ties are broken by term bytes.
    """
    overrepresented = profiles.terms.where("p > q").selectExpr(
        *_TERM_KEY, "(p - q) * (p - q) DIV (p + q) AS value"
    )
    return _rank_within_source(overrepresented, "term").where(f"rank <= {most}")


def _coalesced_group_columns() -> list[str]:
    return [f"coalesce(string({name}), '') AS {name}" for name in _GROUP_KEY]


def _smoothed_probability_expr(count: str, occurrences: str) -> str:
    numerator = f"CAST({count} + {_SMOOTHING} AS DECIMAL(20, 0)) * {_FIXED_POINT_SCALE}"
    return (
        f"1 + ({numerator}) DIV greatest({occurrences} + {_SMOOTHING} * kept_terms, 1)"
    )


def _rank_within_source(rows: DataFrame, tiebreak_column: str) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, {tiebreak_column}) AS rank",
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_counts = defaultdict(list)
    buffer_size = 0
    for batch in batches:
        entries_by_group = defaultdict(lambda: ([], []))
        for lang, source, text in zip(*batch.to_pydict().values()):
            frequencies = Counter(text.translate(_NORMALIZATION_TABLE).split())
            terms, counts = entries_by_group[lang, source]
            terms += frequencies.keys()
            counts += frequencies.values()
        for group_key, (terms, counts) in entries_by_group.items():
            columns = {
                "term": pa.array(terms, pa.binary()),
                "count": pa.array(counts, pa.int64()),
            }
            buffered_counts[group_key].append(
                _sum_term_counts(
                    pa.table(columns | {"documents": np.ones(len(terms), np.int64)})
                )
            )
            buffer_size += len(buffered_counts[group_key][-1]) + 1
        if buffer_size >= _COUNTS_PER_TASK:
            yield from _flush_term_counts(buffered_counts)
            buffer_size = 0
    yield from _flush_term_counts(buffered_counts)


def _sum_term_counts(counts: pa.Table) -> pa.Table:
    sums = counts.group_by("term", use_threads=False).aggregate(
        [("count", "sum"), ("documents", "sum")]
    )
    return pa.table(
        {
            "term": sums["term"],
            "count": sums["count_sum"],
            "documents": sums["documents_sum"],
        }
    )


def _flush_term_counts(
    buffered_counts: dict[tuple[str, str], list[pa.Table]],
) -> Iterator[pa.RecordBatch]:
    while buffered_counts:
        group_key, tables = buffered_counts.popitem()
        sums = _sum_term_counts(pa.concat_tables(tables))
        key_arrays = [pa.repeat(value, len(sums)) for value in group_key]
        yield from pa.table(
            [*key_arrays, *sums.columns], [*_GROUP_KEY, *sums.column_names]
        ).to_batches()


def _compute_tile_divergence(tile: pa.Table) -> pa.Table:
    """Compute a tile's contribution to each pair's divergence, relative to a baseline where both sources lack every term.

    Terms absent from the tile therefore contribute nothing, and the first stripe adds the baseline for all terms.
    """
    source_rows = tile.filter(tile["term"].is_null()).sort_by("source")
    term_rows = tile.filter(tile["term"].is_valid())
    source_names = source_rows["source"].combine_chunks()
    unseen_probs = source_rows["p"].to_numpy()
    bands = source_rows["band"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    matrix = np.repeat(unseen_probs[:, None], len(terms.dictionary), axis=1)
    matrix[
        pc.index_in(term_rows["source"], source_names).to_numpy(),
        terms.indices.to_numpy(),
    ] = term_rows["p"].to_numpy()
    metadata = source_rows.slice(0, 1).to_pylist()[0]
    left_idx, right_idx = np.triu_indices(len(source_names), 1)
    belongs_to_tile = (bands[left_idx] != bands[right_idx]) | (
        metadata["first"] == metadata["second"]
    )
    left_idx, right_idx = left_idx[belongs_to_tile], right_idx[belongs_to_tile]
    sums = np.array(
        [
            _triangular_discrimination(matrix[i], matrix[j]).sum()
            for i, j in zip(left_idx, right_idx)
        ],
        np.int64,
    )
    baseline_weight = (
        metadata["kept_terms"] if metadata["stripe"] == 0 else 0
    ) - matrix.shape[1]
    return pa.table(
        {
            "lang": pa.repeat(metadata["lang"], len(sums)),
            "source": source_names.take(left_idx),
            "other": source_names.take(right_idx),
            "value": sums
            + baseline_weight
            * _triangular_discrimination(
                unseen_probs[left_idx], unseen_probs[right_idx]
            ),
        }
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
