"""Test that the gold streams buffer only part of a partition in Python memory."""

import pyarrow as pa

from beatledger.gold import incremental
from tests.samples import create_df


def test_versions_are_emitted_before_large_partition_is_fully_read(spark, monkeypatch):
    incoming_df = create_df(
        spark, "record string, age long, id_rank long, category string", []
    )
    captured_funcs, consumed_batches = [], []
    monkeypatch.setattr(
        type(incoming_df),
        "mapInArrow",
        lambda df, function, schema: captured_funcs.append(function) or df,
    )
    incremental.signed_changes(incoming_df)

    def generate_one_mb_batches():
        for batch_index in range(100):
            consumed_batches.append(batch_index)
            columns = [
                ["a", "b"] * 500,
                [-batch_index] * 1_000,
                list(range(1_000)),
                ["x" * 1_000] * 1_000,
            ]
            yield pa.record_batch(columns, names=incoming_df.columns)

    output_batches = captured_funcs[0](generate_one_mb_batches())
    first_batch = next(output_batches)
    assert len(consumed_batches) < 25
    output_rows = [
        (row["age"], row["id_rank"], row["record"])
        for batch in (first_batch, *output_batches)
        for row in batch.to_pylist()
    ]
    assert (
        sorted(output_rows)[:2] == [(-99, 0, "a"), (-99, 1, "b")]
        and len(output_rows) < 20
    )
