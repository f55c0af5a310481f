"""Prefilter a large table with a Bloom filter before a shuffle, when the key set is too large to broadcast.

The filter is a table of 64-bit words, and each key sets three bits in one word. The number of words
is fixed, so the filter can always be broadcast. More keys only raise the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertrail import scratch
from ledgertrail.frames import aggregate, join_on_keys, flatten_struct_columns

_BYTES_PER_WORD = 32
# Above this, the false positive rate would exceed 50%.
_MAX_KEYS_PER_WORD = 32


def sieve_words() -> int:
    """Return the number of words in the Bloom filter, which is the maximum number of rows broadcast."""
    return scratch.BROADCAST_BYTES // _BYTES_PER_WORD


def can_use_bloom_filter(num_keys: int) -> bool:
    """Return whether a Bloom filter over `num_keys` keys is still selective enough to be useful."""
    return num_keys < _MAX_KEYS_PER_WORD * sieve_words()


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows whose key may be in `keys_df` and those whose key definitely is not."""
    leaf_columns = flatten_struct_columns(df, keys)
    # Equal values of different types hash differently, so skip filtering if the key types don't match.
    if df.selectExpr(*leaf_columns).dtypes != keys_df.selectExpr(*leaf_columns).dtypes:
        return df, df.limit(0)
    bloom_filter = F.broadcast(
        aggregate(
            keys_df.selectExpr(*_marks(leaf_columns)),
            ["sieve_word"],
            sieve_bits="bit_or(sieve_mark)",
        )
    )
    hashed = df.selectExpr("*", *_marks(leaf_columns))
    bits_set = "(sieve_bits & sieve_mark) = sieve_mark"
    candidates, rejected = (
        join_on_keys(hashed, bloom_filter, "sieve_word", how=how, where=bits_set)
        for how in ("semi", "anti")
    )
    return candidates.drop("sieve_word", "sieve_mark"), rejected.drop(
        "sieve_word", "sieve_mark"
    )


def _marks(leaf_columns: Sequence[str]) -> list[str]:
    hash_expr = f"xxhash64({', '.join(leaf_columns)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    return [
        f"pmod({hash_expr}, {sieve_words()}) AS sieve_word",
        f"{bitmask} AS sieve_mark",
    ]
