"""Encode batches of text as token IDs using the `tokenizers` library."""

from __future__ import annotations

import codecs
import re
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgertrail.llm.batches import to_binary_array, flatten_to_bytes

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 2**26
_BYTES_PER_ENTRY = 100
# An optional space followed by Latin or Cyrillic letters, which the pre-tokenizer regex never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+")


class TokenEncoder:
    """Produces the same IDs as the tokenizer, without added special tokens, padding or truncation.

    Byte-level BPE pre-tokenizes text with a regex and never merges across those splits. For such
    tokenizers, texts are chunked at positions where the regex is guaranteed to split, and each
    distinct chunk is encoded only once. This is about 7x faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._splits_by_pattern = _is_plain_byte_level(tokenizer)
        self._chunk_ids = _ChunkIdCache(tokenizer)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs for each text."""
        fallback_mask = np.full(len(texts), not self._splits_by_pattern)
        for token in self._added:
            fallback_mask |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        chunked_ids = iter(self._by_chunks(texts.filter(~fallback_mask)))
        return [
            (
                np.array(_encode_text(self._tokenizer, text.as_py()), ID_TYPE)
                if use_fallback
                else next(chunked_ids)
            )
            for text, use_fallback in zip(texts, fallback_mask)
        ]

    def _by_chunks(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = flatten_to_bytes(texts)
        split_offsets = _find_safe_split_offsets(data, offsets)
        chunks = to_binary_array(data, split_offsets).dictionary_encode()
        packed_ids = map(
            self._chunk_ids.__getitem__,
            chunks.dictionary.to_numpy(zero_copy_only=False),
        )
        id_bytes, id_offsets = flatten_to_bytes(
            pa.array(list(packed_ids), pa.large_binary()).take(chunks.indices)
        )
        return [
            id_bytes[start:stop].view(ID_TYPE)
            for start, stop in pairwise(
                id_offsets[np.searchsorted(split_offsets, offsets)]
            )
        ]


class _ChunkIdCache(dict):
    """Cache of packed token IDs per chunk, populated on first access and cleared when full."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._size = 0
        # Byte-level BPE maps printable bytes to themselves and all other bytes to characters from U+0100 onward.
        alphabet = set(pre_tokenizers.ByteLevel.alphabet())
        substitute_chars = map(chr, range(256, 512))
        self._spelling = "".join(
            byte if byte in alphabet else next(substitute_chars)
            for byte in map(chr, range(256))
        )

    def __missing__(self, chunk: bytes) -> bytes:
        if self._size > _MAX_CACHE_BYTES:
            self.clear()
            self._size = 0
        if _PLAIN_WORD.fullmatch(text := chunk.decode()):
            byte_level_text, _ = codecs.charmap_decode(chunk, "strict", self._spelling)
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = _encode_text(self._tokenizer, text)
        self[chunk] = packed = struct.pack(f"<{len(ids)}I", *ids)
        self._size += _BYTES_PER_ENTRY + len(chunk) + len(packed)
        return packed


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not model.dropout
    )


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of word boundaries that are safe to split on.

    The pre-tokenizer regex always splits after an ASCII letter or digit followed by a non-alphanumeric
    ASCII character, and after a visible character followed by whitespace. Only visible ASCII and
    U+00C0 to U+07FF count as visible here.
    """
    is_alphanumeric = ((data | 32) - ord("a") < 26) | (data - ord("0") < 10)
    ends_visible_char = (data > ord(" ")) & (data <= ord("~"))
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (
        is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
        | ends_visible_char[:-1] & is_whitespace[1:]
    )
    split_mask[offsets] = True
    return np.flatnonzero(split_mask)
