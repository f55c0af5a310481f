"""Count a corpus's tokens exactly and map them to the unit and word IDs used by the neural models.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The most
frequent tokens each get a dedicated *unit* (output class). Every other word, in vocabulary or not, is
assigned to a shared unit by the MinHash of its byte trigrams, so similarly spelt words tend to share
a unit. A checksum of the whole word then selects its *cell* (hash bucket) within that unit.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.llm.batches import (
    sliding_uint64_words,
    flatten_to_bytes,
    ranges,
    split_words,
)
from ledgertrail.llm.storage import StoredTable, store

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""
# Additive smoothing applied to every count, including that of an out-of-vocabulary word.
SMOOTHING = 0.1

# More cells would reduce hash collisions, but each reserves probability mass for out-of-vocabulary words.
_CELLS_PER_WORD = 2
_NGRAM_BYTES = 3
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_LEXICON_TOKEN_BYTES = 64
_IS_SHORT_TOKEN = f"octet_length(token) <= {_MAX_LEXICON_TOKEN_BYTES}"
_FREQUENCY_BUCKET = "int(8 * log2(count))"


@dataclass(frozen=True)
class Lexicon:
    """The part of a vocabulary that is sent to every task.

    Attributes:
        tokens, counts: the most frequent tokens and their counts, in descending order of count.
        own_units: the number of leading tokens that have a dedicated unit.
        shared_units, unit_cells: the number of shared units that follow, and the cells per shared unit.
    """

    tokens: pa.Array
    counts: np.ndarray
    own_units: int
    shared_units: int
    unit_cells: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit ID and word ID. Word IDs for cells start after those for dedicated units."""
        ranks = (
            pc.index_in(tokens, self.tokens[: self.own_units]).fill_null(-1).to_numpy()
        )
        shared_unit_ids = _min_ngram_hashes(tokens) % self.shared_units
        checksums = np.fromiter(
            map(zlib.crc32, tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)),
            np.int64,
        )
        cell_ids = shared_unit_ids * self.unit_cells + checksums % self.unit_cells
        unit_ids = np.where(ranks < 0, self.own_units + shared_unit_ids, ranks)
        return unit_ids.astype(np.uint16), np.where(
            ranks < 0, self.own_units + cell_ids, ranks
        ).astype(np.int32)

    def listed_counts(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's count, or zero if it is not in the lexicon."""
        return np.append(self.counts, 0)[
            pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        ]


@dataclass(frozen=True)
class Vocabulary:
    """All token counts of a corpus.

    Attributes:
        rare: the `token` and `count` of every token not in the lexicon.
        cell_weights: per shared unit and cell, the total smoothed count of its words plus one
            out-of-vocabulary word.
    """

    lexicon: Lexicon
    rare: StoredTable
    cell_weights: np.ndarray
    total_tokens: int
    distinct_tokens: int

    @property
    def unit_weights(self) -> np.ndarray:
        """The smoothed counts per unit."""
        return np.append(
            self.lexicon.counts[: self.lexicon.own_units] + SMOOTHING,
            self.cell_weights.sum(axis=1),
        )


def build_vocabulary(
    texts: DataFrame, max_units: int, cells_per_unit: int, max_lexicon_size: int
) -> Vocabulary:
    """Build a vocabulary from the `text` column, with up to `max_units` units of up to `cells_per_unit` cells each.

    The driver collects up to `max_lexicon_size` of the most frequent short tokens, and one sum per cell.
    """
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token STRING, count BIGINT"
    )
    counts = store(
        aggregate(partial_counts, ["token"], count="sum(count)"),
        total="coalesce(sum(count), 0)",
    )
    histogram = aggregate(
        counts.frame, [f"{_FREQUENCY_BUCKET} AS class"], tokens="count(*)"
    ).collect()
    in_lexicon = _top_tokens_predicate(histogram, max_lexicon_size)
    top_tokens = (
        counts.frame.where(in_lexicon)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    own_units = min(max_units // 2, len(top_tokens))
    target_cells = max(_CELLS_PER_WORD * (counts.rows - own_units), 1)
    cells_per_unit = min(cells_per_unit, target_cells)
    shared_units = min(max_units - own_units, math.ceil(target_cells / cells_per_unit))
    lexicon = Lexicon(
        top_tokens["token"].combine_chunks(),
        top_tokens["count"].to_numpy(),
        own_units,
        shared_units,
        cells_per_unit,
    )
    cell_weights = _compute_cell_weights(counts.frame, lexicon)
    rare = store(counts.frame.where(f"NOT ({in_lexicon})"))
    counts.release()
    return Vocabulary(lexicon, rare, cell_weights, counts.figures["total"], counts.rows)


def tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the dictionary code of each occurrence, and the token count of each text."""
    words, codes, row_indices = split_words(pc.ascii_lower(texts))
    lengths = np.bincount(row_indices, minlength=len(texts))
    tokens = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
    return tokens, np.insert(codes, np.cumsum(lengths), len(words)), lengths + 1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, codes, _ = tokenise(batch["text"])
        yield pa.record_batch({"token": tokens, "count": np.bincount(codes)})


def _min_ngram_hashes(tokens: pa.Array) -> np.ndarray:
    """Return a 40-bit MinHash of each token's `_NGRAM_BYTES`-byte n-grams. A shorter token is a single n-gram."""
    data, offsets = flatten_to_bytes(tokens)
    widths = np.minimum(np.diff(offsets), _NGRAM_BYTES)
    ngram_counts = np.diff(offsets) - widths + 1
    masks = (256**widths - 1).astype(np.uint64)
    ngrams = sliding_uint64_words(data)[ranges(offsets[:-1], ngram_counts)] & np.repeat(
        masks, ngram_counts
    )
    return (
        np.minimum.reduceat(
            ngrams * _HASH_MULTIPLIER, np.cumsum(ngram_counts) - ngram_counts
        )
        >> 24
    ).astype(np.int64)


def _compute_cell_weights(counts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    own_unit_ids = np.arange(lexicon.own_units)
    trimmed_lexicon = replace(
        lexicon,
        tokens=lexicon.tokens.take(own_unit_ids),
        counts=lexicon.counts[own_unit_ids],
    )
    cell_counts = counts.mapInArrow(
        partial(_assign_cells, trimmed_lexicon), "cell INT, count BIGINT"
    ).where("cell >= 0")
    sums = aggregate(
        cell_counts, ["cell"], weight=f"sum(count) + {SMOOTHING}D * count(*)"
    ).toArrow()
    weights = np.full((lexicon.shared_units, lexicon.unit_cells), SMOOTHING)
    weights.flat[sums["cell"].to_numpy()] += sums["weight"].to_numpy()
    return weights


def _assign_cells(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, word_ids = lexicon.look_up(batch["token"])
        yield pa.record_batch(
            {"cell": word_ids - lexicon.own_units, "count": batch["count"]}
        )


def _top_tokens_predicate(histogram: list[tuple[int, int]], limit: int) -> str:
    """Build a SQL predicate that selects at most `limit` of the most frequent short tokens.

    This avoids a top-k query, which would fetch `limit` rows from every task.
    """
    for bucket, num_tokens in sorted(histogram, reverse=True):
        if (limit := limit - num_tokens) < 0:
            return f"{_IS_SHORT_TOKEN} AND {_FREQUENCY_BUCKET} > {bucket}"
    return _IS_SHORT_TOKEN
