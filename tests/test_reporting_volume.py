"""Test that a reporting refresh shuffles full crime records only when merging them into silver."""

from pyspark.sql import functions as F

from beatledger.datasets import CRIMES
from beatledger.gold.crimes import heatmap
from beatledger.gold.store import HEATMAP, refresh
from beatledger.plans.queries import run_reporting_refresh
from beatledger.silver import store
from beatledger.sources import tables
from tests.comparison import collect_sorted_rows
from tests.samples import search, write_extract
from tests.volumes import (
    LARGE_RECORD_COUNT,
    generate_large_crime_records,
    shuffling_at_most,
)


def test_refresh_shuffles_each_crime_at_most_once_across_both_stages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MIN_COPIED_ROWS", 0)
    crimes_df = (
        generate_large_crime_records(spark)
        .filter("id % 2 = 0")
        .union(generate_large_crime_records(spark, fetched=2_000).filter("id % 2 = 1"))
    )
    write_extract(
        tmp_path, crimes=crimes_df.toArrow().to_pylist(), stop_searches=[search()]
    )
    with shuffling_at_most(spark, times=1.3):
        totals_df = run_reporting_refresh(spark, str(tmp_path)).filter(
            "table_name = 'gold_crime_trend' AND via = 'csv'"
        )
        assert collect_sorted_rows(totals_df, "stage", "total") == [
            (1, LARGE_RECORD_COUNT // 2),
            (2, LARGE_RECORD_COUNT),
        ]


def test_refresh_does_not_shuffle_single_version_crimes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MIN_COPIED_ROWS", 0)
    crimes_df = (
        generate_large_crime_records(spark)
        .filter("id % 2 = 0")
        .union(generate_large_crime_records(spark, fetched=2_000).filter("id % 2 = 1"))
    )
    write_extract(
        tmp_path, crimes=crimes_df.toArrow().to_pylist(), stop_searches=[search()]
    )
    with shuffling_at_most(spark, times=0.2):
        totals_df = run_reporting_refresh(spark, str(tmp_path)).filter(
            "table_name = 'gold_crime_heatmap' AND via = 'csv'"
        )
        assert collect_sorted_rows(totals_df, "stage", "total") == [
            (1, LARGE_RECORD_COUNT // 2),
            (2, LARGE_RECORD_COUNT),
        ]


def test_sparse_heatmap_is_built_and_refreshed_with_one_shuffle(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_SHARD", 100)
    crimes_df = generate_large_crime_records(spark).withColumn(
        "category", F.expr("if(id <= 20, category, persistent_id)")
    )
    for batch_filter, stored_fraction in (("id % 2 = 0", 0.5), ("id % 2 = 1", 1)):
        silver = store.merge(lake, CRIMES, crimes_df.filter(batch_filter))
        with shuffling_at_most(spark, times=stored_fraction + 0.15):
            refresh(lake, HEATMAP)
        assert collect_sorted_rows(
            HEATMAP.stored_in(lake).read()
        ) == collect_sorted_rows(heatmap(silver.read()))
