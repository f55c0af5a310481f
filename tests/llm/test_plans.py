"""Tests for the predefined queries on the full sample tables against pure-Python reference implementations."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from functools import partial
from itertools import combinations

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgertrail.llm import plans
from tests.llm.corpora import find_connected_components, split_words
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_language_model import compute_unigram_scores
from tests.llm.test_line_dedup import find_similar_pairs_indexed
from tests.llm.test_packing import sequence_lengths
from tests.llm.test_simhash import fingerprint
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tests.llm.test_warc import compute_expected_captures


def table(folder, name, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_folder):
    return dict(table(sample_folder, "documents", "doc_id", "text"))


@pytest.fixture
def result(spark, sample_folder):
    return lambda plan: sorted(plan(spark, sample_folder).collect())


def test_language_model_scores(result, texts):
    actual = result(plans.compute_language_model_scores)
    assert [row.held_out for row in actual] == [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts
    ]
    expected = compute_unigram_scores(
        [texts[row.doc_id] for row in actual if not row.held_out], texts.values()
    )
    assert [(row.n_tokens, row.n_known, row.base_score) for row in actual] == list(
        expected
    )
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.9


def test_hash_shards(result, texts):
    assert [row[:2] for row in result(plans.write_hash_shards)] == [
        (doc_id, len(text.encode())) for doc_id, text in texts.items()
    ]


def test_hash_shards_split_only_when_over_size_limit(result, texts):
    max_bytes = 100_000
    actual = result(partial(plans.write_hash_shards, shard_bytes=max_bytes))
    bytes_by_prefix = Counter()
    docs_per_shard = Counter(row.shard for row in actual)
    for row in actual:
        bytes_by_prefix.update(
            {
                row.shard[: depth + 1]: len(texts[row.doc_id].encode())
                for depth in range(row.depth + 1)
            }
        )
    assert [row.doc_id for row in actual] == list(texts)
    assert len({row.depth for row in actual}) > 1
    for row in actual:
        assert row.shard_bytes == bytes_by_prefix[row.shard]
        assert row.shard_bytes <= max_bytes or docs_per_shard[row.shard] == 1
        assert bytes_by_prefix[row.shard[:-1]] > max_bytes


def test_packed_sequences(result, texts, tokenizer_file):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = result(plans.build_packed_sequences)
    total_tokens = sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    lengths = sequence_lengths(pieces)
    assert (sum(lengths), max(lengths)) == (total_tokens, 2048)
    assert len(lengths) <= math.ceil(total_tokens / 2048) + 2


def test_repeated_passages(result, texts):
    assert result(plans.find_repeated_passages) == [
        (doc_id, size, removed, len(spans), sha256(remaining))
        for doc_id, (size, removed, spans, remaining) in zip(
            texts, brute_force_substring_dedup(texts.items())
        )
    ]


def test_archived_pages(result, sample_folder):
    expected = compute_expected_captures(
        table(sample_folder, "pages", "page_id", "html")
    )
    assert [row[:5] for row in result(plans.archive_and_index_pages)] == list(expected)


def test_near_duplicate_groups(result, texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    component_by_doc = find_connected_components(
        texts,
        [
            (a, b)
            for a, b in combinations(texts, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    assert result(plans.find_near_duplicate_groups) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_by_doc[doc_id])
        for doc_id in texts
    ]


def test_url_verdicts(result, sample_folder):
    actual = result(plans.evaluate_url_rules)
    verdicts = {host + path: verdict for host, path, verdict in plans.URL_RULES}
    for row, (_, url) in zip(
        actual, table(sample_folder, "pages", "page_id", "url"), strict=True
    ):
        assert row.rule == max(
            (rule for rule in verdicts if f".{rule}" in url), key=len, default=None
        )
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.distrust > max(2 * row.trust, 0.05) else "allow"
        )


def test_deduplicated_lines(result, texts):
    actual = result(plans.deduplicate_corpus_lines)
    for row, text in zip(actual, texts.values(), strict=True):
        assert row.text == "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in row.removed_lines
        )
    kept_lines = [
        line for row in actual for line in row.text.split("\n") if line.strip()
    ]
    assert (
        len(kept_lines)
        == len(set(kept_lines))
        < len({line for text in texts.values() for line in text.split("\n")})
    )


def test_line_dedup_precision_and_recall_against_exact_search(
    result, texts, record_property
):
    numbered_lines = (
        ((doc_id, line_no), line)
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    )
    lines = {position: line for position, line in numbered_lines if split_words(line)}
    first_position = {}
    exact_duplicates = {
        position
        for position, line in lines.items()
        if first_position.setdefault(line, position) != position
    }
    canonical_line = find_connected_components(
        first_position, find_similar_pairs_indexed(first_position)
    )
    all_duplicates = {
        position
        for position, line in lines.items()
        if first_position[canonical_line[line]] != position
    }
    removed = {
        (row.doc_id, line_no)
        for row in result(plans.deduplicate_corpus_lines)
        for line_no in row.removed_lines
    }
    record_property(
        "near copies removed",
        f"{len(removed - exact_duplicates)} of {len(all_duplicates - exact_duplicates)}",
    )
    assert exact_duplicates < removed <= all_duplicates
    assert len(removed - exact_duplicates) >= 0.98 * len(
        all_duplicates - exact_duplicates
    )


def test_benchmark_contamination(result, texts, sample_folder):
    expected = brute_force_contamination(
        texts.values(), table(sample_folder, "benchmark", "item_id", "text")
    )
    assert result(plans.measure_benchmark_contamination) == [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()),
            n_matched > 0,
        )
        for doc_id, (n_words, n_matched, item_ids) in zip(texts, expected)
    ]


@pytest.mark.parametrize(
    "name", sorted(file.stem for file in plans.SQL_FOLDER.glob("*.sql"))
)
def test_plan_matches_reference_sql(spark, sample_folder, name):
    actual = getattr(plans, name)(spark, sample_folder).toArrow()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql((plans.SQL_FOLDER / f"{name}.sql").read_text())
        assert (actual.column_names, connection.from_arrow(actual).types) == (
            expected.columns,
            expected.types,
        )
        assert (
            sorted(zip(*actual.to_pydict().values()))
            == sorted(expected.fetchall())
            != []
        )
