"""Byte-pair encoding using a streaming transducer with bounded lookahead, plus incremental decoding.

Unread input can only change the last few tokens of a word, and the bound can be derived from the merge list
alone (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Earlier tokens are stable and can be
emitted, so the transducer's memory usage is independent of word length.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from beatledger.llm.corpus import WORD_TOKENIZER, read_tokenizer, to_valid_text
from beatledger.llm.tasks import Columns, add_columns
from beatledger.llm.tokens import (
    BYTE_LEVEL_PATTERN,
    BYTE_TO_UNICODE,
    END_OF_LATIN,
    ChunkEncoder,
    load_tokenizer,
    token_to_bytes,
    supports_chunked_encoding,
)

_NO_MERGE = sys.maxsize
_IDS_PER_FEED = 4_096


def encode(documents: DataFrame, tokenizer: str = WORD_TOKENIZER) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without adding special tokens.

    The ids match the ``tokenizers`` library's output for the full text. Null or empty text gives an empty array.
    Rows are encoded independently, so duplicates are preserved and empty input gives empty output. Other columns
    pass through; an existing ``token_ids`` column is overwritten.
    """
    definition = _load_validated_definition(tokenizer)

    def make_batch_fn() -> Callable[[pa.Array], Columns]:
        encoder = _build_encoder(definition)
        return lambda texts: [encoder(texts)]

    return add_columns(
        documents, to_valid_text(), make_batch_fn, "token_ids array<int>"
    )


def decode(
    encoded_df: DataFrame, tokenizer: str = WORD_TOKENIZER, readable: bool = False
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, matching the ``tokenizers`` library with special tokens kept.

    If the tokenizer has no decoder, the output is the raw token strings joined by spaces. Set ``readable``
    to get plain text instead. Null arrays, null ids and unknown ids produce no text, and invalid UTF-8 becomes
    U+FFFD. Other columns pass through; an existing ``decoded`` column is overwritten.
    """
    definition = _load_validated_definition(tokenizer)

    def make_batch_fn() -> Callable[[pa.Array], Columns]:
        decoder = Decoder(load_vocabulary(definition), readable)
        return lambda id_lists: [decoder.decode_all(id_lists)]

    return add_columns(
        encoded_df,
        F.coalesce(F.col("token_ids").cast("array<int>"), F.array()),
        make_batch_fn,
        "decoded string",
    )


def round_trip(
    documents: DataFrame, tokenizer: str = WORD_TOKENIZER, readable: bool = False
) -> DataFrame:
    """Run ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    definition = _load_validated_definition(tokenizer)

    def make_batch_fn() -> Callable[[pa.Array], Columns]:
        encoder = _build_encoder(definition)
        decoder = Decoder(load_vocabulary(definition), readable)
        return lambda texts: [ids := encoder(texts), decoder.decode_all(ids)]

    return add_columns(
        documents,
        to_valid_text(),
        make_batch_fn,
        "token_ids array<int>, decoded string",
    )


def compute_required_lookahead(
    merges: Sequence[Sequence[str]], end_of_word_suffix: str = ""
) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    Unread input makes the last token in the buffer unstable. Instability propagates from the right side of a
    merge to the left, and merges apply in rank order, so it only propagates along chains of increasing rank.
    ``max_distance`` tracks the largest distance from the start of an unstable token to the end of the buffer.
    """
    max_distance = defaultdict(int)
    for left, right in merges:
        if left + right in max_distance:
            raise ValueError(
                f"the merge list uses or makes {left + right!r} before the merge that makes it"
            )
        max_distance[left] = max_distance[left + right] = max(
            max_distance[left], max_distance[right] + len(left)
        )
    # An end-of-word suffix needs one extra byte, because the last byte read may turn out to end the word.
    return max(max_distance.values(), default=0) + bool(end_of_word_suffix)


class Vocabulary:
    """Lookup tables, normalisation and pre-tokenization for a byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self._pattern = regex.compile(_word_pattern(spec))
        self._splitter = pre_tokenizers.Split(
            Regex(self._pattern.pattern), "removed", invert=True
        )
        normalizer = load_tokenizer(definition).normalizer
        self._normalise = str if normalizer is None else normalizer.normalize_str

        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.has_decoder = spec["decoder"] is not None
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.lookahead = compute_required_lookahead(merges, self.word_end)
        self.ranks = {
            (self.ids[left], self.ids[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self.merged = [self.ids[left + right] for left, right in merges]
        self.inner_ids = [self.ids[char] for char in BYTE_TO_UNICODE]
        self.final_ids = {
            self.ids[char]: self.ids[char + self.word_end] for char in BYTE_TO_UNICODE
        }

    def words(self, text: str) -> list[str]:
        """Normalise text and split it into words. Assumes special tokens have already been split out."""
        text = self._normalise(text)
        if text.isascii() or max(text) < END_OF_LATIN:
            return self._pattern.findall(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]


@lru_cache(maxsize=2)
def load_vocabulary(definition: str) -> Vocabulary:
    """Load a vocabulary from tokenizer JSON. Raises ``ValueError`` if the transducer doesn't support it."""
    return Vocabulary(definition)


class Transducer:
    """Streaming BPE encoder. Buffers at most ``2 * lookahead + 2`` bytes, regardless of word length."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._capacity = 2 * vocabulary.lookahead + 2
        self._widths = {
            token_id: len(token) for token, token_id in vocabulary.ids.items()
        }
        self.buffer: list[int] = []

    def encode(self, text: str) -> list[int]:
        """Encode text into token ids."""
        vocabulary, ids = self._vocabulary, []
        for index, part in enumerate(vocabulary.special_pattern.split(text)):
            if index % 2:
                ids.append(vocabulary.special_ids[part])
                continue
            for word in vocabulary.words(part):
                ids += self.feed(word.encode())
                ids += self.end_word()
        return ids

    def feed(self, data: bytes) -> Iterator[int]:
        """Consume more bytes of the current word and yield the tokens that have become stable."""
        offset = 0
        while offset < len(data):
            if len(self.buffer) == self._capacity:
                yield from self._release_stable()
            free_slots = self._capacity - len(self.buffer)
            self.buffer += map(
                self._vocabulary.inner_ids.__getitem__,
                data[offset : offset + free_slots],
            )
            offset += free_slots

    def end_word(self) -> list[int]:
        """Flush the buffer and return the remaining tokens of the current word."""
        symbols, self.buffer = self.buffer, []
        if symbols:
            symbols[-1] = self._vocabulary.final_ids[symbols[-1]]
        return self._merge(symbols)

    def _release_stable(self) -> Iterator[int]:
        emitted_bytes = 0
        for token in self._merge(self.buffer.copy()):
            if (
                len(self.buffer) - emitted_bytes - self._widths[token]
                < self._vocabulary.lookahead
            ):
                break
            emitted_bytes += self._widths[token]
            yield token
        del self.buffer[:emitted_bytes]

    def _merge(self, tokens: list[int]) -> list[int]:
        """Repeatedly apply the lowest-ranked merge in place, leftmost first, until none applies."""
        get_rank = self._vocabulary.ranks.get
        merged_ids = self._vocabulary.merged
        ranks = [*map(get_rank, zip(tokens, tokens[1:]), repeat(_NO_MERGE))]
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            tokens[index] = token = merged_ids[rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], token), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((token, tokens[index + 1]), _NO_MERGE)
        return tokens


class Decoder:
    """Incremental decoder from token ids to text.

    Between calls it buffers any incomplete UTF-8 sequence and any trailing word separator,
    which is only emitted if more text follows.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool):
        self._pieces, self._spaced = _token_bytes(
            vocabulary, readable or vocabulary.has_decoder
        )
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._held = b""

    def decode_all(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids in a batch."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        return [self.decode(row) for row in np.split(ids, offsets[1:-1] - offsets[0])]

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of token ids."""
        parts = [
            self.feed(ids[start : start + _IDS_PER_FEED])
            for start in range(0, len(ids), _IDS_PER_FEED)
        ]
        return "".join(parts) + self.finish()

    def feed(self, ids: np.ndarray) -> str:
        """Consume more token ids and return the newly completed characters."""
        data = self._held + b"".join(self._pieces.take(ids + 1, mode="clip").tolist())
        self._held = b" " if self._spaced and data.endswith(b" ") else b""
        return self._characters.decode(data.removesuffix(self._held))

    def finish(self) -> str:
        """Flush the decoder and reset it for the next sequence."""
        self._held = b""
        return self._characters.decode(b"", final=True)


def _load_validated_definition(tokenizer: str) -> str:
    """Read and validate the tokenizer JSON, so unsupported tokenizers fail before any task starts."""
    definition = read_tokenizer(tokenizer)
    load_vocabulary(definition)
    if not supports_chunked_encoding(definition):
        raise ValueError("the tokenizer joins white space to what precedes it")
    return definition


def _build_encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(Transducer(load_vocabulary(definition)).encode)


@lru_cache(maxsize=2)
def _token_bytes(vocabulary: Vocabulary, readable: bool) -> tuple[np.ndarray, bool]:
    """Return an id-to-bytes lookup table and whether space separators were appended.

    The table is padded with an empty entry at each end for unknown ids.
    """
    add_space = bool(vocabulary.word_end) or not readable
    id_to_bytes = {
        token_id: token.encode() + b" " * add_space
        for token, token_id in vocabulary.special_ids.items()
    }
    for token, token_id in vocabulary.ids.items():
        stem = token.removesuffix(vocabulary.word_end)
        readable_bytes = token_to_bytes(stem) + b" " * (stem != token)
        id_to_bytes.setdefault(
            token_id, readable_bytes if readable else token.encode() + b" "
        )
    return (
        np.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(-1, max(id_to_bytes) + 2)
            ],
            object,
        ),
        add_space,
    )


def _word_pattern(spec: dict) -> str:
    """Return the pre-tokenizer regex that matches words. Raises ``ValueError`` for unsupported tokenizers."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported_options += [
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if model["type"] == "BPE" and not any(unsupported_options):
        match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                return BYTE_LEVEL_PATTERN
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                return pattern
    raise ValueError("only plain byte-level BPE tokenizers are supported")
