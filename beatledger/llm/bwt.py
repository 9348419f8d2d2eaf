"""Merge the Burrows-Wheeler transforms (BWTs) of several shards within a single task.

Each shard's suffixes are sorted once, independently. The merge then only computes how the shards' rows
interleave (Holt and McMillan, 2014). It orders rows by first symbol and refines that order on each pass. The
pass in which two adjacent rows first differ gives their longest common prefix, or LCP (Egidi and Manzini, 2017).
Those papers advance one symbol per pass; this implementation uses pointer jumping to double the depth instead.
Consecutive passes share a sort as long as their keys fit in one 64-bit integer.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from beatledger.llm.tasks import lengths_to_offsets

_END_OF_SHARD, _END_OF_STRING, _FIRST_BYTE = range(3)
_SYMBOL_BITS = 9
# A 63-bit sort key must fit at least two ranks and a position.
_POSITION_BITS = 21


class Shard(NamedTuple):
    """A shard's BWT and suffix array: the preceding symbol and start offset of each suffix, in sorted order."""

    transform: np.ndarray
    suffixes: np.ndarray


class Merged(NamedTuple):
    """Rows from several shards, merged in suffix order.

    Attributes:
        interleave: the row at each merged position, as an index into the concatenated shards.
        common: the LCP in bytes between each position and the previous one, rounded down to the depth of a
            pass. The last pass reaches the requested depth exactly.
    """

    interleave: np.ndarray
    common: np.ndarray


class _Prefixes(NamedTuple):
    """Sort keys, ``bits`` wide, for each row's first ``depth`` symbols. ``leap`` is the row ``depth`` symbols ahead."""

    depth: int
    keys: np.ndarray
    bits: int
    leap: np.ndarray

    def followed_by(self, other: _Prefixes) -> _Prefixes:
        keys = other.keys.take(self.leap)
        keys |= self.keys << other.bits
        return _Prefixes(
            self.depth + other.depth,
            keys,
            self.bits + other.bits,
            other.leap.take(self.leap),
        )

    def ranked(self, order: np.ndarray, key_diffs: np.ndarray) -> _Prefixes:
        """Return a copy with keys compressed to dense ranks, given their sort order and adjacent differences."""
        ranks = np.cumsum((key_diffs != 0).astype(np.uint64))
        keys = np.zeros_like(self.keys)
        keys[order[1:]] = ranks
        return self._replace(keys=keys, bits=int(ranks.max(initial=1)).bit_length())


def build_shard(strings: Sequence[bytes]) -> Shard:
    """Build the BWT and suffix array of one or more strings, each followed by a one-symbol terminator."""
    symbols = (
        np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint16)
        + _FIRST_BYTE
    )
    if len(symbols) > 1 << _POSITION_BITS:
        raise ValueError(f"a shard holds at most {1 << _POSITION_BITS} symbols")
    symbols[lengths_to_offsets([len(string) + 1 for string in strings])[1:] - 1] = (
        _END_OF_STRING
    )
    symbols[-1] = _END_OF_SHARD
    suffix_array = _sort_suffixes(symbols)
    return Shard(symbols[suffix_array - 1], suffix_array)


def merge(transforms: Sequence[np.ndarray], depth: int) -> Merged:
    """Interleave BWTs by the first ``depth`` bytes of their suffixes. Matches never cross a terminator."""
    offsets = lengths_to_offsets([len(bwt) for bwt in transforms])
    # Inverse LF (last-to-first) mapping: maps each row to the row of the suffix starting one symbol later.
    inverse_lf = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    first_column = np.concatenate(transforms).take(inverse_lf).astype(np.uint64)
    # Give each terminator a unique symbol that sorts before all bytes.
    terminator_rows = np.flatnonzero(first_column < _FIRST_BYTE)
    first_column += len(terminator_rows)
    first_column[terminator_rows] = np.arange(len(terminator_rows))
    unit_prefixes = _Prefixes(
        1, first_column, int(first_column.max()).bit_length(), inverse_lf
    )
    lcp = np.zeros(len(inverse_lf), np.int32)

    def sort_and_update_lcp(
        prefixes: _Prefixes, bits_by_depth: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        # Keys are already sorted within each shard, so the stable sort only has to merge one run per shard.
        interleave = np.argsort(prefixes.keys, kind="stable")
        sorted_keys = prefixes.keys.take(interleave)
        key_diffs = sorted_keys[1:] ^ sorted_keys[:-1]
        for pass_depth, bits in bits_by_depth.items():
            np.maximum(
                lcp[1:],
                (key_diffs < 1 << (prefixes.bits - bits)) * np.int32(pass_depth),
                out=lcp[1:],
            )
        return interleave, key_diffs

    # For each pass since the last sort, map its depth to the number of leading key bits that encode that prefix.
    prefixes, bits_by_depth = unit_prefixes, {1: unit_prefixes.bits}
    for digit in f"{depth:b}"[1:]:
        for doubling in (True, False) if digit == "1" else (True,):
            if prefixes.bits + (prefixes if doubling else unit_prefixes).bits > 64:
                prefixes, bits_by_depth = (
                    prefixes.ranked(*sort_and_update_lcp(prefixes, bits_by_depth)),
                    {},
                )
            prefixes = prefixes.followed_by(prefixes if doubling else unit_prefixes)
            bits_by_depth[prefixes.depth] = prefixes.bits
    return Merged(sort_and_update_lcp(prefixes, bits_by_depth)[0], lcp)


def repeated_intervals(lcp: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each interval of suffixes sharing a ``depth``-byte prefix; size 1 means unique."""
    starts = np.flatnonzero(lcp < depth)
    return starts, np.diff(starts, append=len(lcp))


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    The prefix length grows by a larger factor when more than two ranks fit in a key.
    """
    size = len(symbols)
    bits = max(size - 1, 1 << _SYMBOL_BITS).bit_length()
    depth = (63 - bits) // _SYMBOL_BITS
    ranks_per_key = (63 - bits) // bits
    padded = np.concatenate([symbols, np.zeros(depth, np.int64)])
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    pending_rows = positions = np.arange(size)
    while len(pending_rows):
        packed = np.sort(keys << bits | positions)
        keys = packed >> bits
        positions = packed & ((1 << bits) - 1)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_starts = np.maximum.accumulate(pending_rows * is_boundary[:-1])
        ranks[positions] = group_starts
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        pending_rows = pending_rows.take(tied)
        positions = positions.take(tied)
        keys = group_starts.take(tied)
        for shift in range(depth, depth * ranks_per_key, depth):
            # Clipping out-of-range positions is safe: the rank covering the terminator already breaks the tie.
            keys = keys << bits | ranks.take(positions + shift, mode="clip")
        depth *= ranks_per_key
    suffix_array[ranks] = np.arange(size)
    return suffix_array
