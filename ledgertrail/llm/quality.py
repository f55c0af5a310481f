"""Quality filters with adaptive thresholds per language and source.

A fixed cutoff tuned for prose rejects source code, and one tuned for English rejects languages
with long words. Instead, this module builds a quantile sketch of each signal per language and
source, and rejects documents that fall far outside their own group's quartiles. Unlike a percentile
cutoff, this rejects nothing from a group without outliers. When the interquartile range is near zero,
as for a signal that is zero in most documents, the group's tail length sets the threshold.

Small groups have too few documents to detect outliers reliably. Their sketches are blended with a
scaled copy of the language-level sketch, whose weight shrinks with each document the group gains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.llm import quantile_sketch
from ledgertrail.llm.batches import split_words
from ledgertrail.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, Corpus
from ledgertrail.llm.storage import store
from ledgertrail.operators.skew import join_evenly

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capital_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
# Sketch weights are integers, so scale them up to represent fractional documents when blending.
_DOCUMENT_WEIGHT = 2**20


@dataclass(frozen=True)
class QualitySignal:
    """A per-document metric for which high values suggest low quality.

    Attributes:
        value: non-negative SQL expression over `COUNT_COLUMNS`.
        two_sided: whether to flag low values as well.
        step: SQL expression for how much one occurrence adds to a document's value, used as the minimum
            spread. Most prose has no symbols at all, and a single one must not make it an outlier.
    """

    name: str
    value: str
    two_sided: bool = False
    step: str = "1 / n_words"


@dataclass(frozen=True)
class QualityRules:
    """Configuration for rejecting low-quality documents.

    Attributes:
        least_words, most_repeat_percent: the base rule, applied to every group. Documents that
            fail it are excluded when computing thresholds.
        spreads: distance from a quartile to its threshold, in spreads. A spread is the larger of the
            interquartile range and the tail length on that side.
        least_group: minimum group size. A smaller group fills the missing weight from its language's
            sketch, and a smaller language from the corpus-wide sketch.
        tail_share: a tail extends from a quartile to the most extreme value left after trimming this
            fraction of the group plus one document. To stop outliers from widening their own threshold,
            values are ignored if their distance from the quartile exceeds `spreads` times the larger of
            the interquartile range and `spreads` occurrences in a short document of the group (one at
            the upper quartile of the step).
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    spreads: float = 3.0
    least_group: int = 200
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars / n_words", two_sided=True),
        QualitySignal("symbols", "n_symbols / n_words"),
        QualitySignal("capitals", "n_capital_words / n_words"),
        QualitySignal("duplicate_lines", "n_dup_lines / n_lines", step="1 / n_lines"),
        QualitySignal(
            "repeated_words",
            "n_repeat_words / n_words",
            step=f"{2 * _REPEAT_WINDOW} / n_words",
        ),
    )
    tail_share: float = 0.005


def evaluate_quality(
    documents_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text statistics and quality flags to documents (`doc_id`, `text`, `lang`, `source`).

    A null language or source forms its own group. Null or empty text has no words and fails the
    base rule. Texts are never truncated. Duplicate rows are counted and evaluated individually,
    a value equal to a threshold passes, and empty input returns no rows. Other columns pass
    through unless their names collide with an output column.

    Returns:
        The input columns plus:
        - `n_words`: number of words, split on ASCII whitespace, and `word_chars`: their total code points;
        - `n_symbols`: number of `#*$%&|<>` characters, and `n_capital_words`: number of all-uppercase words;
        - `n_lines`: number of non-blank lines, and `n_dup_lines`: how many duplicate an earlier line;
        - `n_repeat_words`: number of words covered by a trigram that occurs more than once in the text;
        - `base_failed`: whether the document failed the base rule;
        - `outliers`: names of the signals outside their thresholds, empty if the base rule failed;
        - `kept`: whether the document passed all checks.
    """
    corpus = Corpus(documents_df)
    return corpus.annotated(store(_apply_quality_rules(corpus, rules)))


def drop_low_quality(
    documents_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only the input columns."""
    corpus = Corpus(documents_df)
    return corpus.without(_apply_quality_rules(corpus, rules).where("NOT kept"))


def _apply_quality_rules(corpus: Corpus, rules: QualityRules) -> DataFrame:
    # Serialize language and source as JSON to get null-safe join keys.
    texts_df = corpus.texts(
        "to_json(struct(row.lang)) AS language",
        "to_json(struct(row.lang, row.source)) AS origin",
    )
    schema = ", ".join(
        [
            KEY_SCHEMA,
            "language STRING, origin STRING",
            *(f"{name} BIGINT" for name in COUNT_COLUMNS),
        ]
    )
    base_failed_expr = f"n_words < {rules.least_words} OR 100 * n_repeat_words > {rules.most_repeat_percent} * n_words"
    counts_df = store(
        texts_df.mapInArrow(_compute_text_counts, schema).selectExpr(
            "*", f"{base_failed_expr} AS base_failed"
        )
    ).frame
    outlier_exprs = ", ".join(
        f"if({_is_outlier(signal, rules)}, '{signal.name}', NULL)"
        for signal in rules.signals
    )
    return (
        join_evenly(
            counts_df,
            store(_compute_thresholds(counts_df.where("NOT base_failed"), rules)),
            "origin",
            how="left",
        )
        .selectExpr(
            *KEY_COLUMNS,
            *COUNT_COLUMNS,
            "base_failed",
            f"if(base_failed, '', concat_ws(',', {outlier_exprs})) AS outliers",
        )
        .selectExpr("*", "NOT base_failed AND outliers = '' AS kept")
    )


def _compute_thresholds(counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one row per `origin`, with a struct column of quartiles and tail bounds for each signal."""
    group_cols = ["origin", "signal"]
    sketches_df = store(_build_blended_sketches(counts_df, rules)).frame
    quartiles_df = aggregate(
        quantile_sketch.estimate_quantiles(
            sketches_df, [*group_cols, "is_step"], lower=0.25, upper=0.75
        ),
        group_cols,
        lower="max(lower) FILTER (WHERE NOT is_step)",
        upper="max(upper) FILTER (WHERE NOT is_step)",
        step="max(upper) FILTER (WHERE is_step)",
    )
    margin_expr = f"{rules.spreads}D * greatest(upper - lower, {rules.spreads}D * step)"
    min_bin, max_bin = map(
        quantile_sketch.value_to_bin,
        (f"greatest(lower - {margin_expr}, 0)", f"(upper + {margin_expr})"),
    )
    inliers_df = (
        sketches_df.where("NOT is_step")
        .join(quartiles_df, group_cols)
        .where(f"bin BETWEEN {min_bin} AND {max_bin}")
    )
    tails_df = quantile_sketch.estimate_trimmed_range(
        inliers_df, [*group_cols, "lower", "upper"], rules.tail_share, _DOCUMENT_WEIGHT
    )
    bounds_expr = "max(struct(lowest, lower, upper, highest))"
    signal_aggs = {
        signal.name: f"{bounds_expr} FILTER (WHERE signal = '{signal.name}')"
        for signal in rules.signals
    }
    return aggregate(tails_df, ["origin"], **signal_aggs)


def _build_blended_sketches(counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Sketch each `signal` and its step per `origin`, blended to a weight of at least `least_group` documents."""
    metric_cols = ["signal", "is_step"]
    stack_args = [
        f"'{signal.name}', {is_step}, {_zero_if_no_words(value_expr)}"
        for signal in rules.signals
        for is_step, value_expr in ((False, signal.value), (True, signal.step))
    ]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (signal, is_step, value)"
    )
    unpivoted_df = counts_df.selectExpr(
        "origin", "language", "'' AS corpus", stack_expr
    )
    sketches_df = store(
        quantile_sketch.build_sketch(
            unpivoted_df, ["origin", "language", "corpus", *metric_cols], "value"
        ).selectExpr("* EXCEPT (weight)", f"weight * {_DOCUMENT_WEIGHT} AS weight")
    ).frame
    blended_df = quantile_sketch.merge_sketches(sketches_df, ["corpus", *metric_cols])
    for parent_col, group_col in (("corpus", "language"), ("language", "origin")):
        share_expr = f"weight / sum(weight) OVER (PARTITION BY {parent_col}, signal, is_step) AS share"
        parent_shares = store(
            blended_df.selectExpr(parent_col, *metric_cols, "bin", share_expr)
        )
        missing_weight_expr = f"{rules.least_group * _DOCUMENT_WEIGHT}L - sum(weight)"
        small_groups_df = aggregate(
            sketches_df,
            [parent_col, group_col, *metric_cols],
            missing=missing_weight_expr,
        ).where("missing > 0")
        prior_df = join_evenly(
            small_groups_df, parent_shares, parent_col, *metric_cols
        ).selectExpr(group_col, *metric_cols, "bin", "ceil(missing * share) AS weight")
        blended_df = quantile_sketch.merge_sketches(
            sketches_df.select(prior_df.columns).union(prior_df),
            [group_col, *metric_cols],
        )
    return blended_df


def _zero_if_no_words(value_expr: str) -> str:
    return f"if(n_words = 0, 0D, {value_expr})"


def _is_outlier(signal: QualitySignal, rules: QualityRules) -> str:
    lowest, lower, upper, highest = (
        f"{signal.name}.{field}" for field in ("lowest", "lower", "upper", "highest")
    )
    value_expr = _zero_if_no_words(signal.value)
    step_expr = _zero_if_no_words(signal.step)
    # One occurrence in the shortest allowed text passes, so the same rate must pass in longer texts.
    min_margin = 1 / max(rules.least_words, 1)

    def margin_expr(tail_start: str, tail_end: str) -> str:
        return f"greatest({rules.spreads}D * greatest({upper} - {lower}, {tail_end} - {tail_start}, {step_expr}), {min_margin}D)"

    too_high_expr = f"{value_expr} > {upper} + {margin_expr(upper, highest)}"
    return (
        f"{too_high_expr} OR {value_expr} < {lower} - {margin_expr(lowest, lower)}"
        if signal.two_sided
        else too_high_expr
    )


def _compute_text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = _compute_word_counts(batch["text"]) | _compute_line_counts(
            batch["text"]
        )
        passthrough_cols = {
            name: batch[name] for name in (*KEY_COLUMNS, "language", "origin")
        }
        yield pa.record_batch(
            passthrough_cols
            | {name: counts[name].astype(np.int64) for name in COUNT_COLUMNS}
        )
    # Python workers are reused, so release memory that later stages need in the JVM.
    pa.default_memory_pool().release_unused()


def _compute_word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    vocabulary, word_ids, row_indices = split_words(texts)
    word_stats = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": pc.count_substring_regex(vocabulary, _SYMBOL_PATTERN),
        "n_capital_words": pc.utf8_is_upper(vocabulary).cast(pa.int8()),
    }
    weights = {name: values.to_numpy()[word_ids] for name, values in word_stats.items()}
    weights |= {
        "n_words": None,
        "n_repeat_words": _repeated_window_mask(word_ids, row_indices),
    }
    return {
        name: np.bincount(row_indices, weight, len(texts))
        for name, weight in weights.items()
    }


def _repeated_window_mask(word_ids: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        row_indices[: 1 - _REPEAT_WINDOW] == row_indices[_REPEAT_WINDOW - 1 :]
    )
    window_ids = row_indices[starts]
    for offset in range(_REPEAT_WINDOW):
        extended_keys = (
            window_ids.astype(np.int64) * len(word_ids) + word_ids[starts + offset]
        )
        window_ids = pa.array(extended_keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask


def _compute_line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {"row": pc.list_parent_indices(line_lists), "line": line_lists.flatten()}
    )
    lines = lines.filter(pc.not_equal(pc.ascii_trim_whitespace(lines["line"]), ""))
    distinct_lines = lines.group_by(["row", "line"], use_threads=False).aggregate([])
    n_lines, n_distinct = (
        np.bincount(table["row"].to_numpy(), minlength=len(texts))
        for table in (lines, distinct_lines)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
