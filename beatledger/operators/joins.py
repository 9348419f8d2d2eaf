"""Join helpers for key skew, predicate pushdown and Bloom filtering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.text import sql_name, quote_sql_string
from beatledger.sources.scratch import materialise

MAX_INLINED_VALUES = 10_000
MAX_FILTER_WORDS = 2_000_000

# Each of a hash's three leading 6-bit groups selects one bit of its 64-bit Bloom filter word.
_BIT_SHIFTS = (58, 52, 46)


def skew_aware_join(
    df: DataFrame, aggregated: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to one that was just aggregated by the join keys.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a shuffle.
    A plain join would run in the final aggregation stage and send the whole key to a single task.
    Null-safe equality forces a separate shuffle of the aggregated side. It also lets null keys match.
    """
    key_aliases = {name: f"_sought_{name}" for name in join_keys}
    join_condition = " AND ".join(
        f"{sql_name(name)} <=> {sql_name(alias)}" for name, alias in key_aliases.items()
    )
    return df.join(
        aggregated.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def filter_by_values(
    df: DataFrame, lookup: DataFrame, max_inlined: int = MAX_INLINED_VALUES
) -> DataFrame:
    """Keep rows whose value in a string column appears in ``lookup``, which must contain only that column.

    Up to ``max_inlined`` values are inlined as an IN predicate, which lets Spark prune partitions and Parquet
    row groups. Larger sets fall back to a semi join with the same result.
    """
    (column,) = lookup.columns
    lookup = lookup.dropna().distinct()
    values = [quote_sql_string(value) for (value,) in lookup.take(max_inlined + 1)]
    if len(values) <= max_inlined:
        return df.filter(
            f"{sql_name(column)} IN ({', '.join(values)})" if values else "false"
        )
    # Dynamic partition pruning applies if Spark knows the lookup side is small and sees a filter on it.
    return df.join(
        materialise(lookup).filter(F.length(column) >= 0), column, "left_semi"
    ).select(*df.columns)


class KeyFilter:
    """Bloom filter that splits rows into possible matches and definite non-matches without shuffling them.

    ``key_hash`` is the 64-bit hash of a row's key, and ``hashes`` is a single-column DataFrame of hashes to match.
    They are packed into at most ``max_words`` words, so the broadcast size is bounded for any number of keys.
    False positives become more likely as the filter fills, so an exact check must follow.
    Rows with the same key always get the same result.
    """

    def __init__(
        self, key_hash: Column, hashes: DataFrame, max_words: int = MAX_FILTER_WORDS
    ):
        bit_positions = [
            F.shiftrightunsigned("_hash", shift).cast("int") for shift in _BIT_SHIFTS
        ]
        bit_masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ]
        self._hashed = key_hash
        self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
        self._word = F.pmod("_hash", F.lit(max(max_words, 1)))
        words = (
            hashes.toDF("_hash")
            .groupBy(self._word.alias("_word"))
            .agg(F.bit_or(self._bits).alias("_bits"))
        )
        self._words = materialise(words)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[Column | str],
        max_words: int = MAX_FILTER_WORDS,
    ) -> KeyFilter:
        """Build a filter from the keys in ``df``. The rows to be filtered must have the same key types."""
        return cls(F.xxhash64(*keys), df.select(F.xxhash64(*keys)), max_words)

    @classmethod
    def of_repeated(cls, df: DataFrame, keys: Sequence[Column | str]) -> KeyFilter:
        """Build a filter from the duplicate keys in ``df``. Only key hashes are shuffled to find them."""
        key_hash = F.xxhash64(*keys)
        return cls(
            key_hash,
            df.groupBy(key_hash.alias("hash"))
            .count()
            .filter("count > 1")
            .select("hash"),
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, possibly with false positives."""
        return self._side(df, True)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``matching`` excludes."""
        return self._side(df, False)

    def _side(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        hashed = df.withColumn("_hash", self._hashed)
        joined = hashed.join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        is_match = F.col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return joined.filter(is_match if keep_matches else ~is_match).drop(
            "_hash", "_word", "_bits"
        )
