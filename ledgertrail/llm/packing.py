"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long.

Only the length histogram is collected to the driver. `pack_patterns` turns it into slots, and each
piece is assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.llm.batches import to_binary_array, ranges
from ledgertrail.llm.pack_patterns import TRIPLE_SIZES, PackingPlan, plan_packing
from ledgertrail.llm.storage import store
from ledgertrail.llm.token_ids import ID_TYPE, TokenEncoder
from ledgertrail.operators.running import OrderedGroups

MAX_SEQUENCE_LENGTH = 2048


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise the documents (`doc_id`, `text`), append `end_id` to each, and split those longer than `capacity`.

    Every piece except a document's first has exactly `capacity` tokens, regardless of document length.
    Null or empty text yields only `end_id`. Duplicate rows and rows with a null id each produce their
    own pieces, empty input produces no rows, and other columns are dropped. The tokenizer file is read
    on the driver and shipped with the tasks.

    Returns:
        `doc_id`, the zero-based `piece` index, its `start` offset in the document's tokens, its `length`,
        and its token `ids` as little-endian unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    ).mapInArrow(
        partial(
            _tokenize_and_split_batches,
            definition=definition,
            capacity=capacity,
            end_id=end_id,
        ),
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    max_triple_sizes: int = TRIPLE_SIZES,
) -> DataFrame:
    """Pack rows by `length`, assigning each a zero-based `sequence_id` and a contiguous `offset` within that sequence.

    Lengths are exact at any capacity. `max_triple_sizes` bounds the planner's memory use (see
    `enumerate_exact_patterns`), and pieces not covered by a pattern are packed with best-fit decreasing.

    Pieces of equal length are assigned slots in input order, and empty input produces no rows.
    Other columns pass through, unless their names collide with an output column.

    Raises:
        ValueError: a length is null or not between 1 and `capacity`.
    """
    indexed = store(
        pieces.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS row",
            "monotonically_increasing_id() AS no",
            "bigint(length) AS size",
        ),
        misfits=f"count_if(row.length IS NULL OR row.length NOT BETWEEN 1 AND {capacity})",
    )
    if indexed.figures["misfits"]:
        raise ValueError(
            f"{indexed.figures['misfits']} pieces have no length from 1 to {capacity}"
        )
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in aggregate(indexed.frame, ["size"], count="count(*)").collect():
        histogram[size] = count
    ranked = (
        OrderedGroups(indexed.frame.select("size", "no"), ["size"], ["no"])
        .running(rank=("sum", "1L"))
        .rows()
    )
    plan = plan_packing(histogram, max_triple_sizes)
    assignments = ranked.mapInArrow(
        partial(_assign_sequence_ids, plan=plan), "no BIGINT, sequence_id BIGINT"
    )
    end_offset_expr = "sum(row.length) OVER (PARTITION BY sequence_id ORDER BY size DESC, no ROWS UNBOUNDED PRECEDING)"
    packed = indexed.frame.join(assignments, "no").selectExpr(
        "row", "sequence_id", f"{end_offset_expr} - row.length AS offset"
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with the concatenated `ids` and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return aggregate(packed, ["sequence_id"], pieces=sorted_pieces_expr).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (earlier, ids) -> concat(earlier, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = TokenEncoder(definition)
    end_token = np.array([end_id], ID_TYPE)
    for batch in batches:
        encoded = encoder.encode(batch["text"])
        token_counts = np.array(list(map(len, encoded))) + 1
        piece_counts = -(-token_counts // capacity)
        row_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
        end_offsets = (
            token_counts[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(end_offsets, capacity)
        token_ids = np.concatenate(
            [part for doc_tokens in encoded for part in (doc_tokens, end_token)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": end_offsets - lengths,
                "length": lengths,
                "ids": to_binary_array(
                    token_ids, np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize
                ),
            }
        )


def _assign_sequence_ids(
    batches: Iterator[pa.RecordBatch], plan: PackingPlan
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sequence_ids = plan.sequence_of(
            batch["size"].to_numpy(), batch["rank"].to_numpy() - 1
        )
        yield pa.record_batch({"no": batch["no"], "sequence_id": sequence_ids})
