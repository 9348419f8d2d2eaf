"""Pack chat conversations into prefix trees, so that shared leading turns are deduplicated for training.

A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Text is escaped
by inserting a backslash between ``<`` and ``|``, in addition to any already there, so it can never contain a
control token and the escaping is reversible. Roles are percent-encoded.

Sorting conversations by their turns gives the depth-first order of their combined prefix tree. The sorted data
is range-partitioned, and each task splits its partition into trees of bounded size. This handles skew: a first
turn shared by a third of all conversations is spread across many tasks and repeated once per tree.

Only conversations with a shared first turn need that sort, and they are identified by turn hashes. The others
form separate branches in any order, so their text is shuffled only once, to group turns by conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.llm.bpe import Decoder, load_vocabulary
from beatledger.llm.corpus import BYTE_TOKENIZER, read_tokenizer, to_valid_text
from beatledger.llm.staging import broadcast_if_small
from beatledger.llm.tasks import Columns, map_batches, lengths_to_offsets
from beatledger.llm.tokens import build_batch_encoder, load_tokenizer
from beatledger.operators.joins import skew_aware_join
from beatledger.session import get_cluster_parallelism
from beatledger.sources.scratch import materialise

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_MAX_CONVERSATIONS_PER_TREE = 1_024

_TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<start: int, end: int, shared_by: int, ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, last_turn: int>>
"""


class _Turn(NamedTuple):
    ids: np.ndarray
    loss: np.ndarray


@dataclass
class _Node:
    turn: _Turn
    number: int
    start: int
    ancestors: list[tuple[int, int]]
    shared_by: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.turn.ids)

    def visible(self) -> list[tuple[int, int]]:
        """Return the token spans of this turn and its ancestors, merging adjacent spans."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


@dataclass
class _Tree:
    """A prefix tree built from conversations in sorted order, so only the most recent path can be shared."""

    nodes: list[_Node] = field(default_factory=list)
    path: list[_Node] = field(default_factory=list)
    conversations: list[tuple[int | None, int]] = field(default_factory=list)
    size: int = 0

    def has_room(self, turns: list[_Turn], max_tokens: int) -> bool:
        num_new = sum(len(turn.ids) for turn in turns[self._shared(turns) :])
        return len(self.conversations) < _MAX_CONVERSATIONS_PER_TREE and (
            not num_new or self.size + num_new <= max_tokens
        )

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        del self.path[self._shared(turns) :]
        for turn in turns[len(self.path) :]:
            node = _Node(
                turn,
                len(self.nodes),
                self.size,
                self.path[-1].visible() if self.path else [],
            )
            self.nodes.append(node)
            self.path.append(node)
            self.size = node.end
        for node in self.path:
            node.shared_by += 1
        self.conversations.append((conv_id, self.path[-1].number))

    def row(self) -> tuple:
        offsets = [
            node.start - sum(end - start for start, end in node.ancestors)
            for node in self.nodes
        ]
        position_ids = np.arange(self.size) - np.repeat(
            offsets, [len(node.turn.ids) for node in self.nodes]
        )
        ids, loss_mask = map(np.concatenate, zip(*[node.turn for node in self.nodes]))
        turns = [
            (node.start, node.end, node.shared_by, node.ancestors)
            for node in self.nodes
        ]
        return ids, position_ids.astype(np.int32), loss_mask, turns, self.conversations

    def _shared(self, turns: list[_Turn]) -> int:
        matches = [
            np.array_equal(node.turn.ids, turn.ids)
            for node, turn in zip(self.path, turns)
        ]
        return [*matches, False].index(False)


def format_trees(
    turns_df: DataFrame, max_tokens: int = 8_192, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Pack conversations (rows of ``conv_id``, ``turn``, ``role``, ``text``) into prefix trees, one row per tree.

    Each tree has ``token_ids`` in depth-first order, ``position_ids`` relative to each conversation, and a
    ``loss_mask`` selecting assistant text. Each entry in ``turns`` has a ``start``, an exclusive ``end``, a
    ``shared_by`` conversation count, and the token spans of its ``ancestors``. A token attends to those spans
    and, causally, to its own turn. ``conversations`` gives the ``last_turn`` of each ``conv_id``.
    The two turn markers are assigned the next ids after the vocabulary unless the tokenizer defines both.

    Trees are limited to ``max_tokens``, but a longer conversation gets its own tree and is not truncated.
    Null roles and texts are treated as empty. Rows are ordered by ``turn`` (nulls last), then role and text, and
    duplicates are preserved. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input gives no trees. Each conversation is a single training example and must fit in task memory.
    """
    definition = read_tokenizer(tokenizer)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tree = _Tree()
        for conv_id, conversation in _tokenise(batches, definition):
            if tree.nodes and not tree.has_room(conversation, max_tokens):
                yield zip(tree.row())
                tree = _Tree()
            tree.add(conv_id, conversation)
        if tree.nodes:
            yield zip(tree.row())

    escaped_df = _sort_by_prefix(turns_df).select(
        "conv_id",
        F.transform("rows.role", lambda role: F.url_encode(role)).alias("roles"),
        F.transform(
            "rows.text", lambda text: F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")
        ).alias("texts"),
    )
    return map_batches(escaped_df, build_trees, _TREE_SCHEMA)


def read_trees(trees_df: DataFrame, tokenizer: str = BYTE_TOKENIZER) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, the parsed ``turns`` (``role`` and ``text``), and
    ``loss_text``, the unescaped text selected by the loss mask.
    """
    definition = read_tokenizer(tokenizer)

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decoder = Decoder(load_vocabulary(definition), readable=True)
        markers = dict(zip(_marker_ids(definition), (TURN_START, TURN_END)))

        def decode_conversation(ids: np.ndarray, loss_mask: np.ndarray) -> tuple:
            segments = np.split(ids, np.flatnonzero(np.isin(ids, list(markers))))[1:]
            formatted = "".join(
                markers[segment[0]] + decoder.decode(segment[1:])
                for segment in segments
            )
            parsed_turns = [
                (unquote_plus(role), _unescape(text))
                for role, text in _TURN.findall(formatted)
            ]
            loss_runs = np.split(
                ids, np.flatnonzero(np.diff(loss_mask, prepend=False))
            )[1::2]
            return (
                formatted,
                parsed_turns,
                "".join(_unescape(decoder.decode(run)) for run in loss_runs),
            )

        for batch in batches:
            for ids, mask, turns, conversations in zip(*batch.columns):
                ids, mask, turns = (
                    ids.values.to_numpy(),
                    mask.values.to_numpy(zero_copy_only=False),
                    turns.as_py(),
                )
                rows = []
                for conversation in conversations.as_py():
                    last_turn = turns[conversation["last_turn"]]
                    spans = [*last_turn["ancestors"], last_turn]
                    indices = np.concatenate(
                        [np.arange(span["start"], span["end"]) for span in spans]
                    )
                    rows.append(
                        (
                            conversation["conv_id"],
                            *decode_conversation(ids[indices], mask[indices]),
                        )
                    )
                yield zip(*rows)

    schema = "conv_id long, formatted string, turns array<struct<role: string, text: string>>, loss_text string"
    return map_batches(
        trees_df.select("token_ids", "loss_mask", "turns", "conversations"),
        decode_trees,
        schema,
    )


def _sort_by_prefix(turns_df: DataFrame) -> DataFrame:
    """Collect sorted ``rows`` per ``conv_id``, ordered so that conversations with a shared prefix are adjacent."""
    num_partitions = get_cluster_parallelism(turns_df.sparkSession)
    conv_id = F.col("conv_id").cast("long")
    row = F.struct(
        F.col("turn").isNull(),
        "turn",
        to_valid_text("role").alias("role"),
        to_valid_text().alias("text"),
    )
    # The hashed join key is never null, so the optimiser adds no filter to either branch and both reuse one shuffle.
    keyed_df = turns_df.select(F.xxhash64(conv_id), conv_id, row).toDF(
        "key", "conv_id", "row"
    )
    shared_keys = materialise(
        _find_shared_first_turns(keyed_df).withColumn("shares", F.lit(True))
    )
    flagged_df = keyed_df.repartition(num_partitions, "key").join(
        broadcast_if_small(shared_keys, shared_keys.count()), "key", "left"
    )
    unshared_df, shared_df = (
        flagged_df.filter(condition)
        .groupBy("key", "conv_id")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        for condition in ("shares IS NULL", "shares")
    )
    sort_keys = [F.transform("rows", _turn_hash), "conv_id"]
    return unshared_df.union(
        shared_df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    )


def _find_shared_first_turns(keyed_df: DataFrame) -> DataFrame:
    """Return the ``key`` of each conversation whose first turn is duplicated among first turns, including ties."""
    hashed_df = keyed_df.select(
        "key", "row.turn", _turn_hash(F.col("row")).alias("hash")
    )
    turn_rank = F.rank().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("turn"))
    )
    first_turns = materialise(
        hashed_df.withColumn("place", turn_rank)
        .filter("place = 1")
        .select("key", "hash")
    )
    return (
        skew_aware_join(
            first_turns,
            first_turns.groupBy("hash").count().filter("count > 1"),
            ["hash"],
        )
        .select("key")
        .distinct()
    )


def _turn_hash(row: Column) -> Column:
    return F.xxhash64(row["role"], row["text"])


def _tokenise(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[tuple[int | None, list[_Turn]]]:
    """Yield each conversation's id and tokenized turns.

    Each text is encoded separately, so no token crosses a loss mask boundary.
    """
    encoder = build_batch_encoder(definition)

    def encode(texts: pa.Array) -> list[np.ndarray]:
        encoded = encoder(texts)
        return np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1])

    start_id, end_id = _marker_ids(definition)
    (newline_ids,) = encode(pa.array(["\n"]))
    for batch in batches:
        roles = batch["roles"].flatten()
        turns = []
        for role, role_ids, text_ids in zip(
            roles.to_pylist(), encode(roles), encode(batch["texts"].flatten())
        ):
            parts = [[start_id], role_ids, newline_ids, text_ids, [end_id], newline_ids]
            loss_mask = np.repeat(
                [p is text_ids and role == "assistant" for p in parts],
                [len(p) for p in parts],
            )
            turns.append(_Turn(np.concatenate(parts, dtype=np.int32), loss_mask))
        offsets = lengths_to_offsets(batch["roles"].value_lengths().to_numpy())
        for conv_id, start, stop in zip(
            batch["conv_id"].to_pylist(), offsets, offsets[1:]
        ):
            yield conv_id, turns[start:stop]


def _marker_ids(definition: str) -> list[int]:
    tokenizer = load_tokenizer(definition)
    existing_ids = [tokenizer.token_to_id(marker) for marker in (TURN_START, TURN_END)]
    return (
        [tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + 1]
        if None in existing_ids
        else existing_ids
    )


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)
