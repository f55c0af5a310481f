"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words contains several shorter n-grams, and their minimum hash is the window's
fingerprint. Identical windows select the same n-gram, so joining documents to benchmark items on
fingerprint finds every shared window, even though adjacent windows usually share a fingerprint.
Each hit is then expanded in both directions to the few windows that contain its n-gram. These are
checked against the items' windows to remove false positives, and the matches are merged into spans.
A phrase common to many documents and items therefore never pairs them unless it fills a whole window.

The implementation uses only built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, union_all
from ledgertrail.llm.corpus import KEY_COLUMNS, Corpus
from ledgertrail.llm.spans import SPANS_EXPR, merge_spans
from ledgertrail.llm.storage import StoredTable, store
from ledgertrail.llm.words import ASCII_NON_ALPHANUMERIC, lower_case_words
from ledgertrail.operators.skew import join_evenly

_WORDS_EXPR = lower_case_words("coalesce(row.text, '')", ASCII_NON_ALPHANUMERIC)
_PASSAGE_EXPR = "array_join(slice(words, start + 1, needed), ' ') AS passage"


@dataclass(frozen=True)
class WinnowingConfig:
    """Window and n-gram sizes for matching passages.

    Attributes:
        window_words: number of consecutive words required for a match. Shorter items must match in full.
        gram_words: n-gram size. Smaller values give fewer fingerprints but more false positives.
            Does not affect results.
    """

    window_words: int = 10
    gram_words: int = 6

    def __post_init__(self):
        if min(self.window_words, self.gram_words) < 1:
            raise ValueError("windows and grams need at least one word")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Annotate documents (`doc_id`, `text`) with the passages they share with benchmark items (`item_id`, `text`).

    Texts are split on non-alphanumeric ASCII characters, with ASCII letters lowercased, and are never
    truncated. Null and empty texts match nothing. An empty benchmark leaves all documents clean, and
    empty input returns no rows. Duplicate documents each get a row. Duplicate item ids are listed once,
    and items with a null id produce matches but are not listed. Other columns pass through, unless an
    output column of the same name replaces them.

    Returns:
        The input columns, plus:
        - `n_words` and `n_hit`: the total word count and the number of words inside a shared window;
        - `hit_spans`: the maximal runs of matched words, as word positions `start` and `stop`;
        - `item_ids`: the sorted ids of the matching items;
        - `contaminated`: whether any word matched.
    """
    corpus = Corpus(documents)
    items = _prepare_benchmark_items(benchmark, config)
    item_windows = store(_explode_item_windows(items).distinct())
    shared_windows = store(_find_shared_windows(corpus, items, config).distinct()).frame
    item_matches = join_evenly(
        shared_windows.select(*KEY_COLUMNS, "passage").distinct(),
        item_windows,
        "passage",
        keys_like=shared_windows,
    )
    item_ids_by_doc = aggregate(
        item_matches, KEY_COLUMNS, item_ids="sort_array(collect_set(item_id))"
    )
    contamination = merge_spans(shared_windows.drop("passage")).join(
        item_ids_by_doc, KEY_COLUMNS
    )
    return corpus.restored(
        corpus.joined(store(contamination)),
        n_words=f"bigint(size({_WORDS_EXPR}))",
        n_hit="coalesce(covered, 0L)",
        hit_spans=SPANS_EXPR,
        item_ids="coalesce(item_ids, array())",
        contaminated="covered IS NOT NULL",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag, keeping the input schema."""
    corpus = Corpus(documents)
    return corpus.without(
        _find_shared_windows(
            corpus, _prepare_benchmark_items(benchmark, config), config
        )
        .select(*KEY_COLUMNS)
        .distinct()
    )


def winnow(texts: DataFrame, window_words: int, gram_words: int) -> DataFrame:
    """Winnow each `words` array into one row per `fingerprint`, with its n-gram's position as `place`.

    Ties go to the rightmost n-gram.
    """
    gram_words = min(gram_words, window_words)
    # Index 0 is the word or n-gram that has just left the sliding window.
    word_cols = [f"word_{i}" for i in range(window_words + 1)]
    gram_cols = [f"gram_{i}" for i in range(window_words - gram_words + 2)]
    gram_hash_exprs = (
        f"xxhash64({', '.join(word_cols[i : i + gram_words])}) AS {gram_col}"
        for i, gram_col in enumerate(gram_cols)
    )
    offset_cases = " ".join(
        f"WHEN {gram_col} THEN {i}"
        for i, gram_col in reversed(list(enumerate(gram_cols[1:])))
    )
    return (
        texts.selectExpr("*", f"size(words) - {window_words} AS last_window")
        .selectExpr(
            "*",
            "explode(if(last_window < 0, NULL, sequence(0, last_window))) AS window",
        )
        .selectExpr(
            "*",
            *(
                f"xxhash64(get(words, window + {i - 1})) AS {word_col}"
                for i, word_col in enumerate(word_cols)
            ),
        )
        .selectExpr("*", *gram_hash_exprs)
        .selectExpr("*", f"least(NULL, {', '.join(gram_cols[1:])}) AS fingerprint")
        .selectExpr(
            "*",
            f"window = 0 OR {gram_cols[-1]} = fingerprint OR {gram_cols[0]} < fingerprint AS is_new",
        )
        # Filter with explode, because predicate pushdown would recompute each hash many times.
        .selectExpr(
            "*",
            f"explode(if(is_new, array(window + CASE fingerprint {offset_cases} END), NULL)) AS place",
        )
        .select(*texts.columns, "fingerprint", "place")
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, config: WinnowingConfig
) -> StoredTable:
    """Persist the non-empty items with their `words`, the word count `needed` to match and the winnowing `length`."""
    window_size = config.window_words
    # Each window length costs a pass over the documents, so round short items' lengths down to a power of two.
    length_expr = f"if(size(words) >= {window_size}, {window_size}, shiftleft(1, length(bin(size(words))) - 1))"
    return store(
        benchmark.selectExpr("item_id", "struct(text) AS row")
        .selectExpr("item_id", f"{_WORDS_EXPR} AS words")
        .where("size(words) > 0")
        .selectExpr(
            "*",
            f"least(size(words), {window_size}) AS needed",
            f"{length_expr} AS length",
        ),
        lengths="collect_set(length)",
    )


def _explode_item_windows(items: StoredTable) -> DataFrame:
    """Return one row per item window, with its `item_id` and `passage` text."""
    windows = items.frame.selectExpr(
        "*", "explode(sequence(0, size(words) - needed)) AS start"
    )
    return windows.selectExpr("item_id", _PASSAGE_EXPR)


def _find_fingerprint_hits(
    corpus: Corpus, items: StoredTable, config: WinnowingConfig
) -> DataFrame:
    """Collect each document's fingerprint `hits`, with the `earliest` and `latest` start of a window around each."""
    window_sizes = sorted(items.figures["lengths"]) or [config.window_words]
    gram_size = config.gram_words
    item_fingerprints = union_all(
        winnow(items.frame.where(f"length = {n}"), n, gram_size) for n in window_sizes
    )
    # Deduplicate to one row per fingerprint and window size, however many items share it.
    fingerprint_lookup = store(
        item_fingerprints.selectExpr(
            "fingerprint", "needed", f"needed - least(length, {gram_size}) AS slack"
        ).distinct()
    )
    texts = corpus.rows.selectExpr(*KEY_COLUMNS, f"{_WORDS_EXPR} AS words")
    doc_fingerprints = union_all(
        winnow(texts, n, gram_size).drop("words") for n in window_sizes
    )
    hit_expr = "struct(greatest(place - slack, 0) AS earliest, place AS latest, needed)"
    return aggregate(
        join_evenly(doc_fingerprints, fingerprint_lookup, "fingerprint"),
        KEY_COLUMNS,
        hits=f"collect_list({hit_expr})",
    )


def _find_shared_windows(
    corpus: Corpus, items: StoredTable, config: WinnowingConfig
) -> DataFrame:
    """Return each item `passage` found in a document, with word positions `start` and `stop`. May contain duplicates."""
    candidate_windows = (
        corpus.joined(store(_find_fingerprint_hits(corpus, items, config)), "inner")
        .selectExpr(*KEY_COLUMNS, "hits", f"{_WORDS_EXPR} AS words")
        .selectExpr(*KEY_COLUMNS, "words", "inline(hits)")
        .selectExpr(
            *KEY_COLUMNS,
            "words",
            "needed",
            "explode(sequence(earliest, latest)) AS start",
        )
        .where("start + needed <= size(words)")
        .selectExpr(*KEY_COLUMNS, "start", "start + needed AS stop", _PASSAGE_EXPR)
    )
    item_passages = store(_explode_item_windows(items).select("passage").distinct())
    return join_evenly(
        store(candidate_windows).frame, item_passages, "passage", how="semi"
    )
