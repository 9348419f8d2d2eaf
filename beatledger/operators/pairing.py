"""One-to-one matching within groups, joining on row number instead of enumerating pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.operators.joins import KeyFilter, skew_aware_join
from beatledger.operators.sequences import SkewAwareWindow

# The top ten bits of the ID hash split each group into 1,024 blocks, which are row-numbered in parallel.
_BLOCK_SHIFT = 54


def match_one_to_one(
    claimants: DataFrame, items: DataFrame, group_cols: Sequence[str], priority: str
) -> DataFrame:
    """Match items to claimants one-to-one within each group, until either side is exhausted.

    The ``claimant`` and ``item`` columns must be unique row IDs, and ``group_cols`` must not contain nulls.
    Claimants are matched in ascending order of ``priority``, a low-cardinality column, with ties broken by
    ID hash. Returns all claimants with the columns of their matched item, or nulls if unmatched.
    """

    def with_row_number(df: DataFrame, id_col: str, *priority_cols: str) -> DataFrame:
        window = SkewAwareWindow(
            group_cols,
            [*priority_cols, "_lot", id_col],
            block=F.struct(*priority_cols, F.shiftright("_lot", _BLOCK_SHIFT)),
        )
        return window.with_position(
            df.withColumn("_lot", F.xxhash64(id_col)), "_turn"
        ).drop("_lot")

    key_casts = {
        name: F.col(name).try_cast(items.schema[name].dataType) for name in group_cols
    }
    key_filter = KeyFilter.of(claimants.withColumns(key_casts), group_cols)
    candidates = skew_aware_join(
        key_filter.matching(items),
        claimants.select(*group_cols).distinct(),
        group_cols,
        "left_semi",
    )
    assignments = with_row_number(claimants, "claimant", priority).join(
        with_row_number(candidates, "item"), [*group_cols, "_turn"], "left"
    )
    return assignments.drop("_turn")
