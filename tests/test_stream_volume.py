"""Test that the silver stream shuffles incoming rows rather than the existing table."""

from beatledger.datasets import CRIMES
from beatledger.operators.stacking import union_by_name
from beatledger.silver import store
from beatledger.silver.cleaning import clean_crimes
from beatledger.silver.current import current_crimes
from beatledger.streaming import jobs
from tests.comparison import collect_sorted_rows
from tests.volumes import generate_large_crime_records, shuffling_at_most


def test_stream_shuffles_each_crime_at_most_once(spark, lake, monkeypatch):
    monkeypatch.setattr(store, "MIN_COPIED_ROWS", 0)
    for bucket in range(2):
        lake.bronze(CRIMES).append(
            generate_large_crime_records(spark).filter(f"id % 2 = {bucket}").coalesce(1)
        )
    with shuffling_at_most(spark, times=1.3):
        jobs.start_silver_stream(
            lake, CRIMES, jobs.TriggerConfig(files_per_batch=1)
        ).awaitTermination()
    assert collect_sorted_rows(
        store.silver_table(lake, CRIMES).read(), "id"
    ) == collect_sorted_rows(generate_large_crime_records(spark), "id")


def test_stream_shuffles_only_crimes_with_multiple_versions(spark, lake, monkeypatch):
    monkeypatch.setattr(store, "MIN_COPIED_ROWS", 0)
    crimes_df = generate_large_crime_records(spark)
    revised_df = generate_large_crime_records(
        spark, fetched=1, category="theft"
    ).filter("id <= 10")
    month_changed_df = generate_large_crime_records(
        spark, fetched=1, month="2022-02"
    ).filter("id BETWEEN 11 AND 14")
    stale_df = generate_large_crime_records(spark, fetched=-1, category="theft").filter(
        "id BETWEEN 15 AND 20"
    )
    for batch_df in (
        crimes_df.filter("id % 2 = 0"),
        union_by_name(
            [crimes_df.filter("id % 2 = 1"), revised_df, month_changed_df, stale_df]
        ),
    ):
        lake.bronze(CRIMES).append(batch_df.coalesce(1))
    with shuffling_at_most(spark, times=0.3):
        jobs.start_silver_stream(
            lake, CRIMES, jobs.TriggerConfig(files_per_batch=1)
        ).awaitTermination()

    expected_df = current_crimes(clean_crimes(lake.bronze(CRIMES).read()))
    assert collect_sorted_rows(
        store.silver_table(lake, CRIMES).read()
    ) == collect_sorted_rows(expected_df)
