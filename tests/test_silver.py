"""Test merges into the silver tables."""

import pytest
from pyspark.sql import functions as F

from beatledger.datasets import CATEGORIES, CRIMES, DATASETS, FORCES, SEARCHES
from beatledger.gold import store as gold
from beatledger.silver import store
from beatledger.silver.cleaning import clean_searches
from beatledger.silver.current import current_searches
from beatledger.sources.extract import Extract
from beatledger.sources.tables import SchemaMismatch, get_changed_months
from tests.comparison import local_path, collect_sorted_rows
from tests.samples import crime, create_table_df
from tests.stops import stop_before_publishing


@pytest.fixture
def merge(spark, lake):
    return lambda *crimes: store.merge(
        lake, CRIMES, create_table_df(spark, "crimes", list(crimes))
    )


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.table)
def test_incremental_merges_match_full_rebuild(spark, lake, extracts, dataset):
    bronze_df = Extract(spark, str(extracts["odd"])).bronze(dataset)
    rules = store.RULES[dataset]
    for bucket in (0, 1):
        lake.bronze(dataset).append(bronze_df.filter(F.pmod(F.hash("*"), 2) == bucket))
        table = store.merge_new_loads(lake, dataset)

    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        rules.keep_current(rules.clean(bronze_df))
    )
    assert store.merge_new_loads(lake, dataset).current().version == 2


@pytest.mark.parametrize(
    "dataset", [CRIMES, SEARCHES], ids=lambda dataset: dataset.table
)
def test_small_batch_merge_copies_all_unaffected_rows(
    spark, lake, extracts, monkeypatch, dataset
):
    monkeypatch.setattr(store, "MIN_COPIED_ROWS", 0)
    bronze_df = Extract(spark, str(extracts["odd"])).bronze(dataset)
    rules = store.RULES[dataset]
    in_second_batch = F.pmod(F.hash("*"), 20) == 0
    store.merge(lake, dataset, bronze_df.filter(~in_second_batch))
    table = store.merge(lake, dataset, bronze_df.filter(in_second_batch))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        rules.keep_current(rules.clean(bronze_df))
    )


@pytest.mark.parametrize(
    "setting", [{}, {"MIN_COPIED_ROWS": 0}, {"MAX_BROADCAST_KEYS": 0}], ids=str
)
def test_all_merge_strategies_move_updated_crime_between_partitions(
    merge, monkeypatch, setting
):
    for name, value in setting.items():
        monkeypatch.setattr(store, name, value)
    existing_crimes = [
        crime(1, "moves", month="2023-01"),
        crime(2, "stays", fetched=5),
        crime(3),
        crime(4, month="2022-12"),
    ]
    months_before = merge(*existing_crimes, crime(6)).current().months
    table = merge(
        crime(9, "moves", fetched=1, month="bad"),
        crime(2, "stays", fetched=1, category="old"),
        crime(5),
    )

    assert collect_sorted_rows(
        table.read(), "id", "persistent_id", "month_num", "category"
    ) == [
        (2, "stays", 5, "disorder"),
        (3, "MISSING", 5, "disorder"),
        (4, "MISSING", 12, "disorder"),
        (5, "MISSING", 5, "disorder"),
        (6, "MISSING", 5, "disorder"),
        (9, "moves", None, "disorder"),
    ]
    assert [
        month for month, _ in months_before.items() & table.current().months.items()
    ] == ["year=2022/month_num=12"]


@pytest.mark.parametrize(
    "dataset", [CRIMES, SEARCHES, FORCES], ids=lambda dataset: dataset.table
)
def test_replayed_batch_writes_no_data_to_silver_or_gold(
    spark, lake, extracts, dataset
):
    def list_data_files() -> set:
        return {
            file
            for layer in ("silver", "gold")
            for file in local_path(lake.root / layer).rglob("*.parquet")
        }

    bronze_df = Extract(spark, str(extracts["odd"])).bronze(dataset)
    gold_tables = [
        table
        for table in (gold.TREND, gold.OUTCOMES, gold.SEARCH_OUTCOMES)
        if dataset in table.inputs
    ]
    store.merge(lake, dataset, bronze_df)
    for table in gold_tables:
        gold.refresh(lake, table)
    files_before = list_data_files()
    lake.bronze(dataset).append(bronze_df.filter(F.pmod(F.hash("*"), 2) == 0))

    assert store.merge_new_loads(lake, dataset).current().inputs == {"bronze": 1}
    assert not any(gold.refresh(lake, table) for table in gold_tables)
    assert list_data_files() == files_before


def test_single_update_among_stale_rows_rewrites_only_its_old_and_new_partitions(merge):
    existing_crimes = [
        crime(month, fetched=5, month=f"2023-{month:02d}") for month in range(1, 6)
    ]
    snapshot_before = merge(*existing_crimes).current()
    table = merge(
        *existing_crimes,
        crime(3, fetched=1, month="2023-04"),
        crime(1, fetched=6, month="2023-02"),
    )

    assert get_changed_months(snapshot_before, table.current()) == {
        "year=2023/month_num=1",
        "year=2023/month_num=2",
    }
    assert collect_sorted_rows(table.read(), "id", "month_num") == [
        (1, 2),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_tie_break_for_same_id_and_timestamp_ignores_arrival_order(merge):
    merge(crime(1, category="a"), crime(2, category="b"))
    table = merge(crime(1, category="b"), crime(2, category="a"))
    assert collect_sorted_rows(table.read(), "id", "category") == [(1, "a"), (2, "a")]


def test_schema_mismatch_leaves_table_unchanged(spark, lake, merge):
    table = merge(crime(1))
    with pytest.raises(SchemaMismatch, match="context"):
        store.merge(
            lake, CRIMES, create_table_df(spark, "crimes", [crime(2)]).drop("context")
        )
    assert table.current().version == 1


def test_failed_merge_preserves_existing_rows(merge):
    table = merge(crime(1), crime(2))
    with stop_before_publishing("/silver/"):
        merge(crime(2, fetched=1), crime(3))
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,)]


def test_categories_cannot_be_merged(spark, lake):
    with pytest.raises(ValueError, match="only be rebuilt"):
        store.merge(lake, CATEGORIES, create_table_df(spark, "crime_categories", []))


@pytest.mark.parametrize(
    "columns",
    [["gender"], ["self_ethnicity"], ["latitude", "outcome"], ["search_type"]],
    ids=str,
)
def test_column_pruning_does_not_affect_search_deduplication(spark, extracts, columns):
    cleaned_df = clean_searches(Extract(spark, str(extracts["odd"])).bronze(SEARCHES))
    assert collect_sorted_rows(
        current_searches(cleaned_df, *columns)
    ) == collect_sorted_rows(current_searches(cleaned_df), *columns)
