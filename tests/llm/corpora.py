"""Small synthetic corpora, including edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = {
    "id": "x",
    "twin": "y",
    "row": "z",
    "words": "w",
    "spans": "s",
    "bucket": "b",
    "size": "n",
    "odd.name": "o",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "One  two",
    "ÉCOLE İi\u00a0ß 字字 😀\x00 x\u2003y\x1cz",
    "a " * 70,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed, num_words):
    """Generate a text of random words, each two to eight letters long."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéü", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits=1):
    """Return `text` with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


def build_rows_with_edge_cases(texts, long_text_words=60_000):
    """Build (id, text) rows, appending edge-case texts, a long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                f"{random_text('long', long_text_words)} {texts[0]}",
            ]
        )
    )
    return [
        *rows,
        rows[0],
        (1, random_text("reused", 80)),
        (None, texts[1]),
        (None, None),
        (-5, texts[-1]),
    ]


def documents(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame from null-padded rows, adding `row_no` and `CONFLICTING_COLUMNS`."""
    num_columns = schema.count(",") + 1
    padded_rows = [
        (
            *row,
            *[None] * (num_columns - len(row)),
            row_no,
            *CONFLICTING_COLUMNS.values(),
        )
        for row_no, row in enumerate(rows)
    ]
    full_schema = ", ".join(
        [schema, "row_no INT", *(f"`{name}` STRING" for name in CONFLICTING_COLUMNS)]
    )
    return spark.createDataFrame(padded_rows, full_schema).coalesce(3).checkpoint()


def collect_in_input_order(df):
    """Collect rows sorted by `row_no`, asserting that `CONFLICTING_COLUMNS` passed through unchanged."""
    rows = sorted(df.collect(), key=lambda row: row.row_no)
    assert all(
        row[name] == value
        for row in rows
        for name, value in CONFLICTING_COLUMNS.items()
    )
    return rows


def sort_row_numbers_by_id(rows):
    """Return the row numbers sorted by document ID, nulls last."""
    return sorted(
        range(len(rows)),
        key=lambda row_no: (rows[row_no][0] is None, rows[row_no][0] or 0, row_no),
    )


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(vertices, edges):
    """Map each vertex to the first vertex, in input order, of its connected component."""
    components = {vertex: [vertex] for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] + components[dst]
            components.update(dict.fromkeys(merged, merged))
    positions = {vertex: i for i, vertex in enumerate(components)}
    return {
        vertex: min(members, key=positions.get)
        for vertex, members in components.items()
    }
