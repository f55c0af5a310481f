"""Mine collocations with the SETM algorithm (Houtsma and Swami, 1995).

Each iteration processes one phrase length, using persisted occurrence relations that the
`occurrences` module stores in sorted chunks:

1. *Group and count.* Phrases are pre-aggregated per chunk, then shuffled by hash to sum the counts.
2. *Semi-join.* The chunk-local ids of frequent phrases are sent back to their chunks, which drop all other rows.
3. *Extend.* A merge join on text segment and adjacent position produces the relation for the next length.

The set of frequent phrases grows with the corpus, so it is never broadcast. To avoid skew, even the
most common phrase emits only one partial count per chunk, and each language is spread over all tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ledgertrail.frames import aggregate, union_all
from ledgertrail.llm.batches import rows_to_record_batches, ranges, find_runs
from ledgertrail.llm.occurrences import Occurrences
from ledgertrail.llm.storage import StoredTable, store
from ledgertrail.operators.skew import join_evenly

UNKNOWN_LANGUAGE = "und"

_CHUNK_SCHEMA = pa.schema(
    {"lang": pa.string(), "rows": pa.binary(), "words": pa.binary(), "size": pa.int64()}
)
_PARTIAL_COUNT_SCHEMA = "bucket INT, lang STRING, chunk BIGINT, first_no BIGINT, phrases BINARY, counts ARRAY<INT>"
# Each row is either a frequent phrase with its count, or a chunk with the local ids of some of its frequent phrases.
_FREQUENT_PHRASE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "phrase": pa.binary(),
        "count": pa.int64(),
        "chunk": pa.int64(),
        "numbers": pa.list_(pa.int32()),
    }
)
_PHRASE_KEY = ["lang", "phrase"]


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for selecting candidate phrases.

    Attributes:
        least_count: minimum number of occurrences of a phrase in its language.
        most_words: maximum phrase length in words.
        absorbing_percent: a candidate is dropped if a longer one containing it has at least this percentage of its count.
        rows_per_task: approximate number of occurrences counted per task. Does not affect results.
    """

    least_count: int = 10
    most_words: int = 3
    absorbing_percent: int = 50
    rows_per_task: int = 2**20

    def __post_init__(self):
        if min(self.least_count, self.most_words - 1, self.rows_per_task) < 1:
            raise ValueError(
                "phrases have two words or more, and counts and sizes must be positive"
            )


@dataclass(frozen=True)
class FrequentPhrases:
    """Exact phrase and word counts used for scoring.

    Attributes:
        phrases: one row per `lang` and frequent `phrase`, including single words, with `n_words` and `count`.
        totals: total `word_occurrences` for each `lang` that has at least one word.
    """

    phrases: StoredTable
    totals: StoredTable


def frequent_phrases(
    documents: DataFrame, mining: MiningConfig = MiningConfig()
) -> FrequentPhrases:
    """Count the frequent phrases in the documents (`text`, `lang`), including overlapping occurrences.

    ASCII letters are lowercased. Texts are split into segments at `.,;:!?` and line breaks, and segments
    into words at spaces and tabs. Phrases never span segments. A null text is treated as empty and a null
    language as `UNKNOWN_LANGUAGE`. Texts are never truncated, duplicate rows are counted separately,
    empty input returns no rows, and other columns are ignored regardless of their names.
    """
    texts = documents.selectExpr(
        f"coalesce(string(lang), '{UNKNOWN_LANGUAGE}')", "binary(coalesce(text, ''))"
    )
    chunks = _persist_chunks(
        texts.toDF("lang", "text").mapInArrow(
            _build_word_chunks, from_arrow_schema(_CHUNK_SCHEMA)
        )
    )
    totals = store(aggregate(chunks.frame, ["lang"], word_occurrences="sum(size)"))
    levels = []
    while True:
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(chunks.figures["size"] / mining.rows_per_task), parallelism
        )
        is_last_level = len(levels) + 1 == mining.most_words or chunks.rows == 0
        partial_counts = chunks.frame.mapInArrow(
            partial(_count_chunk_phrases, num_partitions), _PARTIAL_COUNT_SCHEMA
        ).repartitionById(num_partitions, "bucket")
        levels.append(
            store(
                partial_counts.mapInArrow(
                    partial(_merge_partial_counts, mining, is_last_level),
                    from_arrow_schema(_FREQUENT_PHRASE_SCHEMA),
                )
            )
        )
        if is_last_level:
            break
        frequent_ids = (
            levels[-1].frame.where("chunk IS NOT NULL").select("chunk", "numbers")
        )
        chunks_with_ids = chunks.frame.unionByName(
            frequent_ids, allowMissingColumns=True
        ).repartition(num_partitions, "chunk")
        extended_chunks = _persist_chunks(
            chunks_with_ids.groupBy("chunk").applyInArrow(
                _extend_chunk, from_arrow_schema(_CHUNK_SCHEMA)
            )
        )
        chunks.release()
        chunks = extended_chunks
    phrases_by_length = (
        level.frame.where("chunk IS NULL").selectExpr(
            "lang", "string(phrase) AS phrase", f"{n_words} AS n_words", "count"
        )
        for n_words, level in enumerate(levels, start=1)
    )
    phrases = store(union_all(phrases_by_length))
    for intermediate in (chunks, *levels):
        intermediate.release()
    return FrequentPhrases(phrases, totals)


def mine_collocations(
    documents: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Score each frequent phrase of two or more words that is not subsumed by a longer one.

    A phrase's score is the minimum over its two-way splits, where each split scores
    floor(10^6 * count^2 / (left_count * right_count)). Ties go to the first split.
    Nulls, duplicates and other edge cases are handled as in `frequent_phrases`.

    Returns:
        `lang`, `phrase`, `count`, `score`, the `left_count` and `right_count` of the lowest-scoring split,
        and the language's `word_occurrences`.
    """
    frequent = frequent_phrases(documents, mining)
    candidates = frequent.phrases.frame.where("n_words > 1")
    subphrases = (
        candidates.where("n_words > 2")
        .selectExpr("*", "explode(sequence(2, n_words - 1)) AS length")
        .selectExpr("*", "explode(sequence(length, n_words)) AS stop")
        .selectExpr(
            "lang",
            "count",
            "substring_index(substring_index(phrase, ' ', stop), ' ', -length) AS phrase",
        )
    )
    superphrase_counts = store(
        aggregate(subphrases, _PHRASE_KEY, longer_count="max(count)")
    )
    splits = (
        join_evenly(candidates, superphrase_counts, *_PHRASE_KEY, how="left")
        .where(
            f"longer_count IS NULL OR 100 * longer_count < {mining.absorbing_percent} * count"
        )
        .selectExpr(
            *_PHRASE_KEY, "count", "n_words", "explode(sequence(1, n_words - 1)) AS cut"
        )
    )
    for side, word_count_expr in (("left", "cut"), ("right", "cut - n_words")):
        part_counts = frequent.phrases.frame.selectExpr(
            "lang", "phrase AS part", f"count AS {side}_count"
        )
        splits_with_part = store(
            splits.selectExpr(
                "*", f"substring_index(phrase, ' ', {word_count_expr}) AS part"
            )
        ).frame
        splits = join_evenly(
            splits_with_part,
            StoredTable(part_counts, frequent.phrases.figures),
            "lang",
            "part",
        ).drop("part")
    score_expr = "(CAST(count AS DECIMAL(38, 0)) * count * 1000000) DIV (CAST(left_count AS DECIMAL(38, 0)) * right_count)"
    min_scores = aggregate(
        splits.selectExpr("*", f"{score_expr} AS score"),
        [*_PHRASE_KEY, "count"],
        score="min(score)",
        **{
            name: f"min_by({name}, score * n_words + cut)"
            for name in ("left_count", "right_count")
        },
    )
    return join_evenly(min_scores, frequent.totals, "lang", keys_like=candidates)


def top_collocations(collocations: DataFrame, most: int = 2000) -> DataFrame:
    """Return the top `most` rows of `mine_collocations` per language, with a 1-based `rank`.

    Rows are ordered by descending score, descending count, then phrase bytes. Each language is first ranked
    within hash buckets, so no task ranks more rows than the geometric mean of `most` and the total row count.
    """
    scored = store(collocations)
    salt_expr = f"pmod(xxhash64(phrase), {math.isqrt(scored.rows // max(most, 1)) + 1})"
    top_phrases = scored.frame
    for partition_by in (f"lang, {salt_expr}", "lang"):
        rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, count DESC, phrase) AS rank"
        top_phrases = top_phrases.selectExpr(*collocations.columns, rank_expr).where(
            f"rank <= {most}"
        )
    return top_phrases


def _persist_chunks(chunks: DataFrame) -> StoredTable:
    indexed_chunks = chunks.where("size > 0").selectExpr(
        "*", "monotonically_increasing_id() AS chunk"
    )
    return store(indexed_chunks, size="coalesce(sum(size), 0)")


def _build_word_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, text in zip(*batch.to_pydict().values()):
            texts_by_lang[lang].append(text)
        chunks = (
            {"lang": lang, **Occurrences.of_words(texts).dump()}
            for lang, texts in texts_by_lang.items()
        )
        yield from rows_to_record_batches(chunks, _CHUNK_SCHEMA)


def _count_chunk_phrases(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk and hash bucket, with newline-delimited phrases, their counts and the first phrase id."""
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        occurrences = Occurrences.load(chunk["rows"], chunk["words"])
        phrase_ids, representatives, hashes = occurrences.groups()
        bucket_ids = (hashes * np.uint64(buckets) >> 32).astype(np.int32)
        starts, _ = find_runs(bucket_ids)
        offsets = np.append(starts, len(bucket_ids))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[starts],
                "lang": pa.repeat(chunk["lang"], len(starts)),
                "chunk": np.full(len(starts), chunk["chunk"]),
                "first_no": starts,
                "phrases": pc.binary_join(
                    pa.ListArray.from_arrays(
                        offsets, occurrences.phrases(representatives)
                    ),
                    b"\n",
                ),
                "counts": pa.ListArray.from_arrays(
                    offsets, np.bincount(phrase_ids).astype(np.int32)
                ),
            }
        )


def _merge_partial_counts(
    mining: MiningConfig, is_last_level: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a bucket's partial counts and yield its frequent phrases.

    Unless `is_last_level` is set, also yield the ids of each chunk's frequent phrases. As soon as a phrase
    becomes frequent, its ids are emitted and its entries are merged into one total. This keeps fewer than
    `least_count` entries pending per phrase, however many chunks contain it.
    """
    state = []
    for count_table in _iter_count_tables(batches, 2 * mining.rows_per_task):
        if state:
            state[0] = state[0].join(
                state[1].select(_PHRASE_KEY),
                _PHRASE_KEY,
                join_type="left anti",
                use_threads=False,
            )
        entries = pa.concat_tables([count_table, *state], promote_options="default")
        sums = entries.group_by(_PHRASE_KEY, use_threads=False).aggregate(
            [("count", "sum")]
        )
        frequent = sums.filter(
            pc.field("count_sum") >= mining.least_count
        ).rename_columns({"count_sum": "count"})
        state = [entries, frequent]
        if not is_last_level:
            frequent_entries = entries.join(
                frequent, _PHRASE_KEY, join_type="left semi", use_threads=False
            ).select(["chunk", "no"])
            ids_by_chunk = (
                frequent_entries.drop_null()
                .group_by("chunk", use_threads=False)
                .aggregate([("no", "list")])
            )
            yield from _to_frequent_phrase_batches(
                ids_by_chunk.rename_columns({"no_list": "numbers"})
            )
    if state:
        yield from _to_frequent_phrase_batches(state[1])


def _iter_count_tables(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Unpack partial counts into tables of about `rows` rows: `lang`, `phrase`, `count`, `chunk` and local id `no`."""
    tables = []
    for batch in batches:
        lengths = pc.list_value_length(batch["counts"]).to_numpy()
        parent_indices = np.repeat(np.arange(len(batch)), lengths)
        columns = {
            "lang": batch["lang"].take(parent_indices),
            "phrase": pc.split_pattern(batch["phrases"], b"\n").flatten(),
            "count": batch["counts"].flatten().cast(pa.int64()),
            "chunk": batch["chunk"].take(parent_indices),
            "no": ranges(batch["first_no"].to_numpy(), lengths).astype(np.int32),
        }
        tables.append(pa.table(columns))
        if sum(map(len, tables)) >= rows:
            yield pa.concat_tables(tables)
            tables = []
    if tables:
        yield pa.concat_tables(tables)


def _to_frequent_phrase_batches(rows: pa.Table) -> list[pa.RecordBatch]:
    conformed = pa.concat_tables(
        [_FREQUENT_PHRASE_SCHEMA.empty_table(), rows], promote_options="default"
    )
    return conformed.combine_chunks().to_batches()


def _extend_chunk(met: pa.Table) -> pa.Table:
    (chunk,) = met.filter(met["rows"].is_valid()).to_pylist()
    frequent_ids = pc.list_flatten(met["numbers"]).to_numpy()
    extended = (
        Occurrences.load(chunk["rows"], chunk["words"])
        .semi_join(frequent_ids)
        .extended()
    )
    return pa.Table.from_pylist(
        [{"lang": chunk["lang"], **extended.dump()}], _CHUNK_SCHEMA
    )
