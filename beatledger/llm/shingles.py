"""Word shingling and exact blocking: partition a corpus so that no similar pair crosses a region boundary.

Voronoi partitioning does not work for this step. Unrelated texts are all at a Jaccard distance of about 1 from
every pivot, so each would fall within the window of every region.

Instead, each set is hash-partitioned into parts (following Deng, Li, Wen and Feng, 2015). Similar sets differ in few
shingles, and therefore in few parts. This allows prefix filtering: with parts sorted by ascending frequency, the first
shared part lies in a short prefix of both sets. Documents with disjoint prefixes cannot match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from beatledger.llm.staging import Store
from beatledger.llm.tasks import map_rows
from beatledger.operators.components import connected_components
from beatledger.operators.joins import skew_aware_join
from beatledger.operators.stacking import union_by_name

_WORD_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)
_EXTRA_PARTS = 6
_PERCENT_PER_SHARE = 10


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's ``width``-word shingles; a shorter text is a single shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased. The hashes are even 64-bit integers.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - width + 1, 1)
    shingles = hashes[:num_shingles].copy()
    for shift in range(1, min(width, len(words))):
        shingles *= _WORD_HASH_FACTOR
        shingles += hashes[shift : shift + num_shingles]
    shingles <<= np.uint64(1)
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def part_signatures(
    shingles: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the signatures of a set's parts and how many of them can be pruned without missing a match.

    A pair is partitioned by the power of two above the larger set's size, so a set may need two partitionings.
    """
    size = len(shingles)
    max_match_size = size * 100 // percent
    for bits in range(max(size.bit_length(), 1), max_match_size.bit_length() + 1):
        max_differences = _max_differences(
            size + min(max_match_size, 1 << bits), percent
        )
        num_parts = _max_differences(2 << bits, percent) * 100 // percent + _EXTRA_PARTS
        part_ids = (
            (shingles >> _HALF_HASH_BITS) * np.uint64(num_parts)
        ) >> _HALF_HASH_BITS
        part_starts = np.concatenate([[True], part_ids[1:] != part_ids[:-1]]).nonzero()[
            0
        ]
        signatures = np.add.reduceat(shingles, part_starts).view(np.int64) ^ bits
        if len(signatures) <= max_differences:
            # Similar sets with no shared part both have this few parts, so add the size class as a fallback signature.
            signatures = np.append(signatures, bits)
        yield signatures, len(signatures) - max_differences - 1


def assign_candidate_regions(
    texts: DataFrame, width: int, percent: int, store: Store
) -> DataFrame:
    """Assign a ``region`` to each ``doc`` whose ``text`` may match another. Matching documents share a region."""
    # A lower threshold needs more parts. Count them one bucket at a time to keep the shuffle size bounded.
    num_buckets = max(math.ceil((100 - percent) / _PERCENT_PER_SHARE), 1)

    def find_shared_parts(bucket: int) -> DataFrame:
        def compute_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
            for doc_id, text in rows:
                for signatures, num_prunable in part_signatures(
                    shingle_set(text, width), percent
                ):
                    yield doc_id, num_prunable, signatures[
                        (signatures >> 32) % num_buckets == bucket
                    ]

        # The parts are computed twice because storing them would take more space than the texts.
        doc_signatures = map_rows(
            texts,
            compute_signatures,
            "doc long, spare int, parts array<long>",
            rows_per_batch=500,
        )
        parts = doc_signatures.select("doc", "spare", F.explode("parts").alias("part"))
        return store(
            skew_aware_join(
                parts, parts.groupBy("part").count().filter("count > 1"), ["part"]
            )
        )

    shared_parts = union_by_name(map(find_shared_parts, range(num_buckets)))
    # Parts unique to one document come first in frequency order and cannot produce a match.
    sorted_parts = shared_parts.groupBy("doc", "spare").agg(
        F.sort_array(F.collect_set(F.struct("count", "part"))).alias("all")
    )
    prefix_parts = store(
        sorted_parts.selectExpr(
            "doc", "explode(slice(all.part, 1, greatest(size(all) - spare, 0))) AS part"
        )
    )
    leaders = prefix_parts.groupBy("part").agg(F.min("doc").alias("leader"))
    return connected_components(
        skew_aware_join(prefix_parts, leaders, ["part"]).select("doc", "leader")
    ).toDF("doc", "region")


def _max_differences(total_size: int, percent: int) -> int:
    """Return the maximum symmetric difference of two matching sets whose sizes sum to at most ``total_size``."""
    return total_size * (100 - percent) // (100 + percent)
