"""Batch tokenisation with caching, so that encoding cost scales with the number of distinct words."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from beatledger.llm.tasks import (
    buffer_to_binary_array,
    binary_array_to_buffer,
    split_batch,
)

# Default split pattern of a byte-level pre-tokenizer, used unless the tokenizer file specifies one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Below this code point, all Unicode versions and regex engines agree on which characters are letters.
END_OF_LATIN = chr(0x250)

# Vocabularies map printable bytes to themselves, and the remaining bytes to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_UNICODE = [
    chr(byte if byte in _PRINTABLE else 0x100 + _UNPRINTABLE.index(byte))
    for byte in range(256)
]

_UNICODE_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_MAX_TIKTOKEN_CHARS = 200
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MAX_REMEMBERED_BYTES = 64 << 20
# Encoding a slice uses about 20 times its size in memory.
_SLICE_BYTES = 2 << 20


class ChunkEncoder:
    """Encodes texts chunk by chunk, with a bounded cache of token ids per chunk.

    A chunk is a word with its leading whitespace. If ``supports_chunked_encoding`` is true for a tokenizer, a
    text's token ids are the concatenation of its chunks' ids.
    """

    def __init__(self, encode_chunk: Callable[[str], list[int]]):
        self._encode_chunk = encode_chunk
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return pa.concat_arrays(
            [self._encode(part) for part in split_batch(texts, _SLICE_BYTES)]
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = binary_array_to_buffer(texts)
        chunk_offsets = _find_chunk_boundaries(data, text_offsets)
        chunks = buffer_to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(chunk_offsets, text_offsets)), ids.values
        )

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            self._chunks, self._ids = (
                self._chunks[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        hits = pc.index_in(self._chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(
            hits.is_valid().to_numpy(zero_copy_only=False)
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))

        encoded = pa.array(
            map(
                self._encode_chunk,
                misses.cast(pa.large_string()).to_numpy(zero_copy_only=False),
            ),
            _TOKEN_IDS_TYPE,
        )
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, misses]
        ), pa.concat_arrays([self._ids, encoded])
        return self._ids.take(cache_indices)


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_batch_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a batch encoder that returns the same ids as the ``tokenizers`` library, without adding special tokens.

    Plain byte-level BPE is encoded in chunks. ``tiktoken`` is several times faster per word, so it handles the
    chunks on which both libraries are guaranteed to agree. All other tokenizers encode whole texts.
    """
    tokenizer = load_tokenizer(definition)
    fast_encoder = _build_tiktoken_encoding(definition)
    added_patterns = [
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    needs_fallback = re.compile(
        "|".join([f"[{END_OF_LATIN}-\U0010ffff]", *added_patterns])
    ).search

    def encode(text: str) -> list[int]:
        if (
            fast_encoder is None
            or len(text) > _MAX_TIKTOKEN_CHARS
            or needs_fallback(text)
        ):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return fast_encoder.encode_ordinary(text)

    return (
        ChunkEncoder(encode)
        if fast_encoder
        else lambda texts: pa.array(map(encode, texts.to_pylist()), _TOKEN_IDS_TYPE)
    )


def supports_chunked_encoding(definition: str) -> bool:
    """Check that splitting before whitespace preserves the token ids, for each character class and added token."""
    tokenizer = load_tokenizer(definition)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    boundary_cases = product(
        [*"aA1.'é", *added_tokens], [" a", " .", "  a", "\na", "\n\n", " "]
    )
    all_single_word = all(len(token.split()) == 1 for token in added_tokens)
    return all_single_word and all(
        encode(left + right) == encode(left) + encode(right)
        for left, right in boundary_cases
    )


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1", "replace")


@lru_cache(maxsize=2)
def _build_tiktoken_encoding(definition: str) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer to a ``tiktoken`` encoding, or return None if it is incompatible.

    ``tiktoken`` merges the adjacent pair that forms the token with the lowest id. This is equivalent to applying the
    merge list, provided that ids follow merge order and the merges rebuild every token from its own bytes.
    """
    spec = json.loads(definition)
    model = load_tokenizer(definition).model
    is_byte_level = (
        _BYTE_LEVEL_PRE_TOKENIZER.items() <= (spec["pre_tokenizer"] or {}).items()
    )
    if (
        not is_byte_level
        or spec["normalizer"]
        or spec["model"]["type"] != "BPE"
        or not supports_chunked_encoding(definition)
    ):
        return None
    vocab = spec["model"]["vocab"]
    merged_ids = [
        vocab["".join(merge).replace(" ", "")] for merge in spec["model"]["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)) or any(
        [token.id for token in model.tokenize(text)] != [vocab[text]] for text in vocab
    ):
        return None
    ranks = {token_to_bytes(token): token_id for token, token_id in vocab.items()}
    return tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where a space or line feed follows known non-whitespace."""
    is_non_whitespace = (data > 0x20) & (data < 0x7F)
    # All two-byte whitespace starts with 0xC2. Longer characters are skipped, which only makes chunks longer.
    is_non_whitespace[1:] |= data[:-1] > 0xC2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_whitespace[:-1] & (
        (data[1:] == 0x20) | (data[1:] == 0x0A)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
