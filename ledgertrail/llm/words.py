"""SQL expression builders for tokenising text."""

from __future__ import annotations

import string

WHITESPACE = " \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def lower_case_words(text_expr: str, separators: str = WHITESPACE) -> str:
    """Build SQL that splits text on `separators` into an array of non-empty, ASCII-lowercased words.

    A single `translate` handles both case and separators, at a third of the cost of a regular expression.
    """
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return f"array_remove(split(translate({text_expr}, {sql_literal(from_chars)}, {sql_literal(to_chars)}), ' '), '')"


def sql_literal(value: str) -> str:
    """Return a hex-encoded SQL string literal, which can safely contain quotes and control characters."""
    return f"string(X'{value.encode().hex()}')"
