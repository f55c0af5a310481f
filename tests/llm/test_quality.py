"""Tests for quality counts against a pure-Python reference, and for per-group outlier thresholds."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgertrail.frames import aggregate
from ledgertrail.llm import quantile_sketch
from ledgertrail.llm.plans import evaluate_corpus_quality, read_corpus_table
from ledgertrail.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpora import (
    documents,
    collect_in_input_order,
    random_text,
    build_rows_with_edge_cases,
    split_words,
)


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def compute_expected_outliers(rows, rules):
    """Return the outlier signals of each evaluated row, using per-group row weights instead of sketches."""
    columns = {name: np.array([row[name] for row in rows]) for name in COUNT_COLUMNS}
    n_words = columns["n_words"]
    n_lines = columns["n_lines"]
    signals = {
        "word_length": (columns["word_chars"] / n_words, 1 / n_words),
        "symbols": (columns["n_symbols"] / n_words, 1 / n_words),
        "capitals": (columns["n_capital_words"] / n_words, 1 / n_words),
        "duplicate_lines": (columns["n_dup_lines"] / n_lines, 1 / n_lines),
        "repeated_words": (columns["n_repeat_words"] / n_words, 6 / n_words),
    }

    def round_to_bins(values):
        bin_width = 2 * np.log1p(quantile_sketch.RELATIVE_ERROR)
        resolution = quantile_sketch.RESOLUTION
        return resolution * np.expm1(
            np.rint(np.log1p(np.maximum(values, 0) / resolution) / bin_width)
            * bin_width
        )

    def blend_with_parent(group_mask, parent_weights):
        return (
            np.array(group_mask)
            + max(rules.least_group - sum(group_mask), 0)
            * parent_weights
            / parent_weights.sum()
        )

    def quantile_bounds(values, weights, tail_fraction):
        return np.quantile(
            values,
            [tail_fraction, 1 - tail_fraction],
            weights=weights,
            method="inverted_cdf",
        )

    outliers_by_row = defaultdict(list)
    for lang, source in {(row.lang, row.source) for row in rows}:
        group_mask = [(row.lang, row.source) == (lang, source) for row in rows]
        weights = blend_with_parent(
            group_mask,
            blend_with_parent([row.lang == lang for row in rows], np.ones(len(rows))),
        )
        for name, (values, steps) in signals.items():
            binned = round_to_bins(values)
            q1, q3 = quantile_bounds(binned, weights, 0.25)
            trim_margin = rules.spreads * max(
                q3 - q1,
                rules.spreads * quantile_bounds(round_to_bins(steps), weights, 0.25)[1],
            )
            inlier_weights = (
                weights
                * (binned >= round_to_bins(q1 - trim_margin))
                * (binned <= round_to_bins(q3 + trim_margin))
            )
            lower_tail, upper_tail = quantile_bounds(
                binned, inlier_weights, rules.tail_share + 1 / inlier_weights.sum()
            )
            min_margin = np.maximum(
                rules.spreads * np.maximum(q3 - q1, steps), 1 / rules.least_words
            )
            is_outlier = values > q3 + np.maximum(
                min_margin, rules.spreads * (upper_tail - q3)
            )
            if name == "word_length":
                is_outlier |= values < q1 - np.maximum(
                    min_margin, rules.spreads * (q1 - lower_tail)
                )
            for row_no in np.flatnonzero(is_outlier & group_mask):
                outliers_by_row[row_no].append(name)
    return [",".join(outliers_by_row[row_no]) for row_no in range(len(rows))]


def test_counts_match_reference(spark, either_join):
    half_repeated = " ".join([random_text(1, 15)] * 2 + [random_text(2, 30)])
    texts = [
        random_text(3, 49),
        random_text(4, 50),
        half_repeated,
        "a b\n\na b\n \n \na b \na b\r\n#*$%&|<>+",
        "x y",
        "z x y z",
    ]
    rows = build_rows_with_edge_cases(texts)
    actual = collect_in_input_order(evaluate_quality(documents(spark, rows)))
    assert [{name: row[name] for name in counts("")} for row in actual] == [
        counts(text) for _, text in rows
    ]
    assert [row.base_failed for row in actual[:3]] == [True, False, False]
    assert not any(row.kept for row in actual if row.base_failed)


def test_thresholds_adapt_to_language_and_source(spark):
    def make_tabular_text(seed):
        return random_text(seed, 60).replace(" ", "| ")

    def make_long_word_text(seed):
        return " ".join(word * 3 for word in random_text(seed, 80).split())

    inlier_docs = [
        *((random_text(i, 80), "en", "news") for i in range(90)),
        *((make_tabular_text(i), "en", "tables") for i in range(20)),
        *((make_long_word_text(i), None, f"blog{i}") for i in range(20)),
    ]
    outlier_docs = [
        (make_tabular_text(-1), "en", "news"),
        (random_text(-2, 80), None, None),
        (random_text(-3, 80).upper(), "xx", "tiny"),
    ]
    docs_df = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(inlier_docs + outlier_docs)]
    ).selectExpr("*", "'mine' AS kept")
    rules = QualityRules(least_group=20)
    outliers = [
        row.outliers for row in collect_in_input_order(evaluate_quality(docs_df, rules))
    ]
    assert outliers == [""] * len(inlier_docs) + ["symbols", "word_length", "capitals"]
    assert (
        collect_in_input_order(drop_low_quality(docs_df, rules))
        == collect_in_input_order(docs_df)[: len(inlier_docs)]
    )


def test_thresholds_use_tail_quantiles_when_iqr_is_zero(spark):
    def make_repetitive_text(seed, percent):
        return " ".join(
            [random_text(seed, percent // 2)] * 2
            + [random_text(f"rest{seed}", 100 - percent)]
        )

    # The repetitive and symbol-heavy texts are synthetic test data.
    duplicate_lines_text = "\n".join(
        [random_text(f"line{i}", 20) for i in range(13)] + ["more"] * 12
    )
    inlier_docs = [
        *(
            (random_text(i, 100), source)
            for i in range(250)
            for source in ("news", "songs")
        ),
        *((make_repetitive_text(i, 30), "songs") for i in range(20)),
        (make_repetitive_text(-1, 44), "songs"),
        (f"{random_text(-2, 60)} &", "news"),
        (random_text(-3, 3000).replace(" ", "% ", 30), "news"),
    ]
    symbol_heavy_docs = [
        (random_text(i, 100).replace(" ", "# ", 30), "news") for i in range(20)
    ]
    docs = [
        *inlier_docs,
        *symbol_heavy_docs,
        (make_repetitive_text(-1, 44), "news"),
        (duplicate_lines_text, "news"),
    ]
    rows = [(doc_id, text, "en", source) for doc_id, (text, source) in enumerate(docs)]
    outliers = [
        row.outliers
        for row in collect_in_input_order(evaluate_quality(documents(spark, rows)))
    ]
    assert outliers == [""] * len(inlier_docs) + ["symbols"] * len(
        symbol_heavy_docs
    ) + ["repeated_words", "duplicate_lines"]


def test_outliers_match_weighted_quantile_reference(spark, sample_folder):
    evaluated_rows = (
        evaluate_quality(read_corpus_table(spark, sample_folder, "documents"))
        .where("NOT base_failed")
        .collect()
    )
    expected = compute_expected_outliers(evaluated_rows, QualityRules())
    assert [(row.outliers, row.kept) for row in evaluated_rows] == [
        (names, not names) for names in expected
    ]
    assert any(expected)


def test_filtering_is_consistent_just_below_and_at_min_group_size(spark):
    group_sizes = {"stray": 1, "half": 100, "below": 199, "at": 200}
    tabular_docs = [
        (random_text(i, 60).replace(" ", "| "), source)
        for source, size in group_sizes.items()
        for i in range(size)
    ]
    docs = [*tabular_docs, *((random_text(i, 60), "news") for i in range(2000))]
    docs_df = documents(
        spark,
        [(doc_id, text, "en", source) for doc_id, (text, source) in enumerate(docs)],
    )
    assert [
        row.source for row in evaluate_quality(docs_df).where("NOT kept").collect()
    ] == ["stray"]


def test_merged_sketches_match_single_sketch(spark):
    values_df = spark.range(5001).selectExpr(
        "id % 7 AS part", "'all' AS whole", "pow(id, 3) / 1e6 AS value"
    )
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketch(values_df, ["whole", "part"], "value"), ["whole"]
    )
    assert sorted(merged_df.collect()) == sorted(
        quantile_sketch.build_sketch(values_df, ["whole"], "value").collect()
    )
    quantiles = quantile_sketch.estimate_quantiles(
        merged_df, ["whole"], low=0.1, high=0.99
    ).first()
    assert [quantiles.low, quantiles.high] == pytest.approx(
        np.array([500, 4950]) ** 3 / 1e6, rel=0.0101
    )


def test_quality_filter_agrees_with_labels(spark, sample_folder):
    labelled_df = evaluate_corpus_quality(spark, sample_folder).join(
        read_corpus_table(spark, sample_folder, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        aggregate(
            labelled_df.where("n_words >= 50"), ["quality"], share="avg(int(kept))"
        ).collect()
    )
    assert keep_rate_by_label[1] > 0.99
    assert keep_rate_by_label[0] < 0.05


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
