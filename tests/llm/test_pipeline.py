"""End-to-end tests that every pipeline stage is reflected in the final output."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
)

CONTAMINATED_TEXT = random_text("leak", 20)


def write_tables(spark, folder, rows):
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        [(1, CONTAMINATED_TEXT)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return docs_df


def test_every_stage_takes_effect(spark, tmp_path):
    clean_texts = [random_text(i, 200) for i in range(6)]
    footer = random_text("footer", 40)
    rows = [
        (0, f"{clean_texts[0]}\n{footer}"),
        (1, f"{clean_texts[1]}\n{replace_random_words(footer, 1)}"),
        (2, clean_texts[2]),
        (2, clean_texts[2]),
        (3, clean_texts[3].replace(" ", "### ")),
        (
            4,
            "\n".join(
                " ".join(clean_texts[2].split()[start : start + 40])
                for start in range(0, 200, 40)
            ),
        ),
        (5, f"{clean_texts[4]} {CONTAMINATED_TEXT}"),
        (6, random_text("long", 30_000)),
        (None, clean_texts[5]),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    input_df = docs_df = write_tables(spark, tmp_path, rows)
    kept_rows_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(spark, docs_df, str(tmp_path)).checkpoint()
        assert docs_df.dtypes == input_df.dtypes
        kept_rows_by_stage.append(sorted(row.row_no for row in docs_df.collect()))
    assert kept_rows_by_stage == [
        [0, 1, 2, 3, 5, 6, 7, 8],
        [0, 1, 2, 5, 6, 7, 8],
        [0, 1, 2, 6, 7, 8],
        [0, 1, 2, 7, 8],
    ]
    assert docs_df.where("doc_id = 1").select("text", "n_chars").collect() == [
        (clean_texts[1], len(clean_texts[1]))
    ]
    first_pieces_df = corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0")
    assert sorted((row.doc_id for row in first_pieces_df.collect()), key=str) == [
        0,
        1,
        2,
        6,
        None,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
