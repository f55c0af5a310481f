"""Helpers for building Spark SQL array expressions."""

from __future__ import annotations

import math


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`.

    Spark doesn't eliminate common subexpressions inside lambdas. Aggregating over an empty array
    passes the initial value directly to the finish function without copying it.
    """
    return f"aggregate(array(), {value}, (bound, unused) -> bound, {name} -> {body})"


def array_sum(amounts: str, start: str = "0D") -> str:
    """Sum an array of doubles from left to right, so that the result is deterministic."""
    return f"aggregate({amounts}, {start}, (subtotal, amount) -> subtotal + amount)"


def sorted_distinct(items: str) -> str:
    """Sort an array ascending and deduplicate it. Avoids `array_distinct`, which is quadratic for structs."""
    return let(
        "sorted",
        f"sort_array({items})",
        "filter(sorted, (item, at) -> at = 0 OR item != sorted[at - 1])",
    )


def repeat_while(
    name: str, start: str, condition: str, step: str, most_steps: int
) -> str:
    """Build a bounded while loop that initializes `name` to `start` and updates it to `step` while `condition` holds.

    The iteration limit is approximately `most_steps`. A fold can't exit early and copies its
    accumulator at every element, even if unchanged. Nesting three short folds skips whole blocks
    of iterations once the condition is false.
    """
    iterations = f"sequence(1, {math.ceil(most_steps ** (1 / 3))})"
    for initial in (name, name, start):
        step = f"aggregate({iterations}, {initial}, ({name}, tick) -> if({condition}, {step}, {name}))"
    return step
