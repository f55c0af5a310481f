"""Test winnowing-based decontamination against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from ledgertrail.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
    winnow,
)
from ledgertrail.operators.skew import join_evenly
from tests.llm.corpora import (
    documents,
    collect_in_input_order,
    lower,
    random_text,
    build_rows_with_edge_cases,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force_contamination(texts, items, window_size=10):
    """Yield the word count, contaminated word count and matching item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window_size, 0) + 1 if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window_size])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for words in map(split_words, texts):
        matched_positions, item_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield len(words), len(matched_positions), sorted(item_ids - {None})


def assert_matches_brute_force(spark, rows, items, config):
    actual = collect_in_input_order(
        find_contamination(
            documents(spark, rows), documents(spark, items, ITEM_SCHEMA), config
        )
    )
    expected = list(
        brute_force_contamination(
            [text for _, text in rows], items, config.window_words
        )
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in actual] == expected
    assert all(row.contaminated == (row.n_hit > 0) for row in actual)
    assert all(
        sum(stop - start for start, stop in row.hit_spans) == row.n_hit
        for row in actual
    )


def test_copied_passages_and_edge_cases_match_brute_force(
    spark, either_join, no_python_tasks
):
    item_words = random_text(1, 30).split()
    texts = [
        " ".join(item_words[:10]),
        f"{random_text(2, 7)} {', '.join(item_words[5:21]).title()}! {random_text(3, 9)} {' '.join(item_words[20:])}",
        " ".join([*item_words[:9], "break", *item_words[9:18]]),
        random_text(4, 200),
    ]
    items = [(10, " ".join(item_words))] * 2 + [
        (9, " ".join(item_words[:12])),
        (None, "a " * 12),
        (2, None),
        (3, "?!"),
    ]
    assert_matches_brute_force(
        spark, build_rows_with_edge_cases(texts), items, WinnowingConfig()
    )


@pytest.mark.parametrize("winnowing", [WinnowingConfig(), WinnowingConfig(7, 2)])
def test_tied_ngrams_and_varying_item_lengths_match_brute_force(spark, winnowing):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("aaabbbc", k=i))) for i in range(90)] + [
        (90, "x"),
        (91, "y x z"),
    ]
    items = [(i, " ".join(rng.choices("aabbc", k=3 + i // 2))) for i in range(36)] + [
        (98, "x"),
        (99, "x z"),
    ]
    assert_matches_brute_force(spark, rows, items, winnowing)


def test_winnowing_selects_about_a_third_of_ngrams_and_covers_every_window(spark):
    words_df = spark.createDataFrame(
        [(random_text(5, 3000).split(),)], "words ARRAY<STRING>"
    )
    positions = [row.place for row in winnow(words_df, 10, 6).select("place").collect()]
    assert 0.28 < len(positions) / 3000 < 0.38
    assert all(
        0 < current - previous <= 5
        for previous, current in zip(positions, positions[1:])
    )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    num_rows = 20_000
    phrase = "which of the following is the best answer"
    join_row_counts = []

    def join_spy(*args, **kwargs):
        joined_df = join_evenly(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    def create_texts_df(id_column, marker):
        text_expr = f"concat_ws(' ', '{marker}', '{marker}' || id, '{phrase}', id || '{marker}', '{marker}')"
        return spark.range(num_rows).selectExpr(
            f"id AS {id_column}", f"{text_expr} AS text"
        )

    monkeypatch.setattr("ledgertrail.llm.decontamination.join_evenly", join_spy)
    items_df = create_texts_df("item_id", "item")
    documents_df = create_texts_df("doc_id", "page").union(
        items_df.where("item_id = 7").selectExpr("-1L", "text")
    )
    contaminated_df = (
        find_contamination(documents_df, items_df)
        .where("contaminated")
        .select("doc_id", "n_hit", "item_ids")
    )
    assert contaminated_df.collect() == [(-1, 12, [7])]
    assert num_rows / 2 < max(join_row_counts) < 3 * num_rows


def test_drops_contaminated_rows(spark):
    documents_df = documents(
        spark,
        [(1, "so: Two words"), (1, "two other words"), (None, "two words"), (2, None)],
    )
    clean_df = drop_contaminated(
        documents_df, documents(spark, [(1, "two words")], ITEM_SCHEMA)
    )
    assert [row.row_no for row in collect_in_input_order(clean_df)] == [1, 3]


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items, WinnowingConfig())
