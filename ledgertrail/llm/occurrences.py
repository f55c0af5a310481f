"""One chunk of an n-gram occurrence table: the positions of all phrases of one length in a few megabytes of text.

Each row is `(segment, position, word_0, word_1...)`, with words dictionary-encoded per chunk.
Rows are sorted by segment and position, and no segment spans two chunks. The self-join that builds
the (n+1)-gram table therefore needs no shuffle, and a serialized row takes only a few bytes.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgertrail.llm.batches import find_runs, split_words

_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEGMENT_DELIMITERS,
    string.ascii_lowercase.encode() + b"\n" * len(_SEGMENT_DELIMITERS),
)
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier for mixing into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Occurrences:
    """The n-gram occurrences of one chunk, in columnar form.

    Attributes:
        places: ascending keys, with the segment in the high 32 bits and the position in the low 32 bits.
        items: one array of word ids for each position in the phrase.
        words: the chunk's vocabulary as bytes, indexed by word id.
    """

    places: np.ndarray
    items: tuple[np.ndarray, ...]
    words: pa.Array

    @classmethod
    def of_words(cls, texts: list[bytes]) -> Occurrences:
        """Build the unigram occurrence table."""
        segments = pc.split_pattern(
            pa.array(
                [text.translate(_NORMALIZATION_TABLE) for text in texts], pa.binary()
            ),
            b"\n",
        ).flatten()
        words, word_ids, segment_ids = split_words(segments.view(pa.string()))
        positions = np.arange(len(segment_ids)) - np.repeat(*find_runs(segment_ids))
        return cls(
            (segment_ids.astype(np.int64) << 32) + positions,
            (word_ids,),
            words.view(pa.binary()),
        )

    @classmethod
    def load(cls, rows: bytes, words: bytes) -> Occurrences:
        """Deserialize the `rows` and `words` produced by `dump`."""
        deltas, *word_columns = (column.to_numpy() for column in _read(rows))
        return cls(np.cumsum(deltas), tuple(word_columns), _read(words)[0])

    def dump(self) -> dict:
        """Serialize to compressed `rows` and `words`, with the row count as `size`."""
        rows = _serialize_columns([np.diff(self.places, prepend=0), *self.items])
        return {
            "rows": rows,
            "words": _serialize_columns([self.words]),
            "size": len(self.places),
        }

    def groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's phrase id and, per phrase, a representative row and a hash that is stable across chunks.

        Phrase ids are assigned in ascending hash order.
        """
        codes = np.zeros(len(self.places), np.int64)
        for word_ids in self.items:
            codes = (
                pa.array(codes * len(self.words) + word_ids)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        representative_rows = np.empty(codes.max(initial=-1) + 1, np.int64)
        representative_rows[codes] = np.arange(len(codes))
        word_hashes = np.fromiter(
            map(zlib.crc32, self.words.to_numpy(zero_copy_only=False)), np.uint64
        )
        hashes = np.zeros(len(representative_rows), np.uint64)
        for word_ids in self.items:
            hashes = (
                hashes + word_hashes[word_ids[representative_rows]]
            ) * _HASH_MULTIPLIER
        # Sorting the hashes with their codes packed into the low bits is several times faster than argsort.
        sorted_keys = np.sort(
            hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        )
        order = sorted_keys.astype(np.uint32)
        phrase_ids = np.empty(len(hashes), np.int64)
        phrase_ids[order] = np.arange(len(order))
        return phrase_ids[codes], representative_rows[order], sorted_keys >> 32

    def phrases(self, row_indices: np.ndarray) -> pa.Array:
        """Return the words of each given row, joined by spaces."""
        return pc.binary_join_element_wise(
            *(self.words.take(word_ids[row_indices]) for word_ids in self.items), b" "
        )

    def semi_join(self, phrase_ids: np.ndarray) -> Occurrences:
        """Keep the rows of the given phrases and drop unused words from the vocabulary."""
        row_mask = np.isin(self.groups()[0], phrase_ids, kind="table")
        word_columns = [word_ids[row_mask] for word_ids in self.items]
        word_mask = np.zeros(len(self.words), bool)
        for word_ids in word_columns:
            word_mask[word_ids] = True
        new_ids = np.cumsum(word_mask, dtype=np.int32) - 1
        return Occurrences(
            self.places[row_mask],
            tuple(new_ids[word_ids] for word_ids in word_columns),
            self.words.filter(word_mask),
        )

    def extended(self) -> Occurrences:
        """Build the (n+1)-gram table by merge-joining this table with itself on segment and adjacent position.

        The join key is sorted and unique on both sides, so a row can only match the next row.
        """
        left_rows = np.flatnonzero(self.places[:-1] + 1 == self.places[1:])
        word_columns = (
            *(word_ids[left_rows] for word_ids in self.items),
            self.items[-1][left_rows + 1],
        )
        return Occurrences(self.places[left_rows], word_columns, self.words)


def _serialize_columns(columns: list) -> bytes:
    batch = pa.record_batch(columns, [str(i) for i in range(len(columns))])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _read(data: bytes) -> list[pa.Array]:
    return (
        pa.ipc.open_stream(data, options=pa.ipc.IpcReadOptions(use_threads=False))
        .read_next_batch()
        .columns
    )
