"""Tests that a merge shuffles the batch and existing rows with matching keys once, in shards of bounded size."""

from pyspark.sql import functions as F

from beatledger.datasets import CRIMES
from beatledger.silver import store
from beatledger.silver.cleaning import clean_crimes
from beatledger.silver.current import current_crimes
from beatledger.sources import tables
from tests.comparison import collect_sorted_rows
from tests.samples import crime, create_table_df
from tests.volumes import (
    LARGE_RECORD_COUNT,
    generate_large_crime_records,
    shuffling_at_most,
)


def test_initial_load_large_merge_and_replay_shuffle_each_row_once(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(store, "MIN_COPIED_ROWS", 0)
    monkeypatch.setattr(store, "MAX_BROADCAST_KEYS", LARGE_RECORD_COUNT // 4)
    for batch_filter, expected_shuffle_ratio in (
        ("id % 2 = 0", 0.5),
        ("id % 2 = 1", 0.5),
        ("id % 2 = 0", 1),
    ):
        with shuffling_at_most(spark, times=expected_shuffle_ratio + 0.15):
            table = store.merge(
                lake, CRIMES, generate_large_crime_records(spark).filter(batch_filter)
            )
    assert collect_sorted_rows(table.read(), "id") == collect_sorted_rows(
        generate_large_crime_records(spark), "id"
    )


def test_small_shards_and_saturated_filter_do_not_change_rows_or_affected_partitions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_SHARD", 40)
    monkeypatch.setattr(store, "MIN_COPIED_ROWS", 0)
    monkeypatch.setattr(store, "MAX_BROADCAST_KEYS", 1)
    first_batch = [
        crime(crime_id, month=f"2023-0{crime_id // 150 + 1}") for crime_id in range(450)
    ]
    first_batch += [
        crime(crime_id, fetched=1, month="2023-01") for crime_id in range(0, 150, 3)
    ]
    second_batch = [
        crime(crime_id, fetched=crime_id % 3, month="2023-01", category="theft")
        for crime_id in range(100)
    ]
    second_batch += [
        crime(7, fetched=version, month="2023-01") for version in range(100)
    ]
    second_batch += [
        crime(200, fetched=-1, month="2023-01"),
        crime(120, fetched=9, month="2023-04"),
    ]
    first_batch, second_batch = (
        clean_crimes(create_table_df(spark, "crimes", rows))
        for rows in (first_batch, second_batch)
    )
    table = store.silver_table(lake, CRIMES)
    store.merge_cleaned(table, CRIMES, first_batch)

    assert (
        max(
            row_count
            for _, row_count in table.read()
            .groupBy(F.input_file_name())
            .count()
            .collect()
        )
        < 150
    )
    assert store.merge_cleaned(table, CRIMES, second_batch) == {
        f"year=2023/month_num={month}" for month in (1, 2, 4)
    }
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        current_crimes(first_batch.union(second_batch))
    )
