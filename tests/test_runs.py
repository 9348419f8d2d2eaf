"""Test multi-layer pipeline runs: which tables and partitions they write, and how they recover from failures."""

import pytest

from beatledger.datasets import CRIMES, SEARCHES
from beatledger.gold import store as gold
from beatledger.ingest.serving import serve_requests, served_table
from beatledger.plans import runs, upkeep
from beatledger.silver.store import merge, silver_table
from beatledger.sources.lake import Lake
from beatledger.sources.raw_zone import RawZone
from tests.comparison import local_path, collect_sorted_rows
from tests.samples import (
    make_location,
    city,
    crime,
    make_date,
    folder,
    create_table_df,
    response,
    write_extract,
)
from tests.stops import (
    stop_after_calling,
    stop_before_publishing,
    stop_before_statement,
)

CRIME = {"category": "disorder", "month": "2023-05", "location": make_location()}
SEARCH = {
    "datetime": "2023-05-04T10:00:00Z",
    "object_of_search": "Flares",
    "outcome": "Arrest",
    "location": make_location(),
}
LANDING_RECORDS = [
    *folder("crimes", [{"id": 1, **CRIME}, {"id": 2, **CRIME}, {"id": None}]),
    *folder("searches", [SEARCH, SEARCH], SEARCHES.name),
]


def versions(lake: Lake) -> dict[str, int]:
    tables = [
        *(table.stored_in(lake) for table in gold.GOLD_TABLES.values()),
        silver_table(lake, CRIMES),
    ]
    return {
        str(table.path).rpartition("/")[2]: table.current().version
        for table in tables
        if table.snapshot()
    }


def test_task_writes_only_its_own_tables(spark, lake):
    lake.bronze(CRIMES).append(create_table_df(spark, "crimes", [crime(1)]))
    runs.silver_to_gold(lake, "search_outcome")
    assert versions(lake) == {"search_outcomes": 1}


def test_unknown_task_or_dataset_is_rejected_before_any_write(lake):
    with pytest.raises(ValueError, match="unknown task"):
        runs.silver_to_gold(lake, "everything")
    with pytest.raises(ValueError, match="unknown dataset"):
        runs.raw_to_silver(lake, "crimes")
    assert not lake.root.exists()


def test_refresh_rewrites_only_changed_month_partitions(spark, lake):
    merge(
        lake,
        CRIMES,
        create_table_df(
            spark, "crimes", [crime(1, month="2023-01"), crime(2, month="2023-02")]
        ),
    )
    trend_table = gold.rebuild(lake, gold.TREND)
    locations_before = trend_table.month_locations()
    merge(
        lake,
        CRIMES,
        create_table_df(spark, "crimes", [crime(2, fetched=1, month="2023-03")]),
    )

    assert gold.refresh(lake, gold.TREND) == {
        "year=2023/month_num=2",
        "year=2023/month_num=3",
    }
    assert gold.refresh(lake, gold.TREND) == set()
    assert collect_sorted_rows(trend_table.read()) == [
        (2023, 1, "disorder", 1),
        (2023, 3, "disorder", 1),
    ]
    assert (
        trend_table.month_locations()["year=2023/month_num=1"]
        == locations_before["year=2023/month_num=1"]
    )


def test_folder_is_fully_loaded_when_later_batch_appends_to_it(spark, lake):
    cities_df = create_table_df(spark, "cities", [city("Aby"), city("Bec")])
    for index, city_name in enumerate(["Aby", "Bec"]):
        api_response = response(
            index,
            [{**SEARCH, "type": city_name}],
            city=city_name,
            data_type=SEARCHES.name,
            received_at=make_date(0),
        )
        runs.responses_to_bronze(
            lake, create_table_df(spark, "api_responses", [api_response]), cities_df
        )
    shared_folder = "Stop_and_Search_2024-01-01_12-00-00AM"
    assert collect_sorted_rows(lake.bronze(SEARCHES).read(), "file_name", "type") == [
        (shared_folder, "Aby"),
        (shared_folder, "Bec"),
    ]


def test_trend_includes_responses_logged_just_before_failure(spark, lake):
    cities_df = create_table_df(spark, "cities", [city("Aby"), city("Bec")])
    first_response = response(1, [{"id": 1, **CRIME}])
    with stop_after_calling(Lake, "log_fetches"):
        runs.responses_to_trend(
            lake, create_table_df(spark, "api_responses", [first_response]), cities_df
        )
    trend_df = runs.responses_to_trend(
        lake, create_table_df(spark, "api_responses", [first_response]), cities_df
    )
    assert collect_sorted_rows(trend_df) == [(2023, 5, "disorder", 0, 1)]

    same_folder_response = response(
        2, [{"id": 2, **CRIME}], city="Bec", received_at=first_response["received_at"]
    )
    trend_df = runs.responses_to_trend(
        lake, create_table_df(spark, "api_responses", [same_folder_response]), cities_df
    )
    assert collect_sorted_rows(trend_df) == [(2023, 5, "disorder", 1, 2)]
    assert lake.bronze(CRIMES).read().count() == 2


def test_registered_tables_reflect_subsequent_writes(spark, lake):
    def ingest_crimes(*crimes: dict) -> None:
        lake.bronze(CRIMES).append(create_table_df(spark, "crimes", list(crimes)))
        runs.silver_to_gold(lake, "crime_heatmap", changes_only=True)

    def query_catalog_totals() -> list:
        count_exprs = {
            "silver_crimes": "1",
            "gold_crime_trend": "crime_count",
            "gold_outcome_stats": "outcome_count",
        }
        return [
            spark.sql(
                f"SELECT sum({count_exprs[name]}) FROM {lake.database.table_name(name)}"
            )
            for name in count_exprs
        ]

    ingest_crimes(crime(1), crime(2, month="2023-06"))
    upkeep.register_all_tables(lake)
    assert [total_df.first()[0] for total_df in query_catalog_totals()] == [2] * 3
    ingest_crimes(crime(3))
    assert [total_df.first()[0] for total_df in query_catalog_totals()] == [3] * 3

    with stop_before_statement("ALTER VIEW"):
        ingest_crimes(crime(4))
    superseded_paths = [
        local_path(path) for path in upkeep.list_superseded_folders(lake)
    ]
    files = spark.sql(
        f"SELECT DISTINCT input_file_name() FROM {lake.database.table_name('silver_crimes')}"
    ).collect()
    assert superseded_paths and not any(
        local_path(file).is_relative_to(path)
        for (file,) in files
        for path in superseded_paths
    )


def test_withdrawal_deletes_from_silver_and_gold_idempotently_and_preserves_bronze(
    spark, lake
):
    initial_crimes = [
        crime(1),
        crime(2, month="2023-04"),
        crime(3, category="arson"),
        crime(4, file_name="unlogged"),
    ]
    lake.bronze(CRIMES).append(
        create_table_df(spark, "crimes", [*initial_crimes, crime(1, fetched=1)])
    )
    request = {"year": "2023", "month": "05", "city": "Aby", "data_type": CRIMES.name}
    lake.log_fetches(
        create_table_df(
            spark,
            "fetch_log",
            [{**request, "file_name": f"fetch-{index}"} for index in range(3)],
        )
    )
    runs.silver_to_gold(lake, "crime_heatmap")
    with stop_before_publishing("/silver/"):
        runs.withdraw_crimes(lake)
    assert silver_table(lake, CRIMES).read().count() == 4

    expected_summary = [
        (2023, 4, "disorder", 1, 0),
        (2023, 5, "arson", 1, 0),
        (2023, 5, "disorder", 0, 2),
    ]
    assert collect_sorted_rows(runs.withdraw_crimes(lake)) == expected_summary
    assert collect_sorted_rows(gold.STREETS.stored_in(lake).read()) == [
        (2023, 5, "High Street", 2)
    ]
    assert list(gold.HEATMAP.stored_in(lake).current().months) == [
        "year=2023/month_num=5"
    ]
    versions_before_rerun = versions(lake)
    assert collect_sorted_rows(runs.withdraw_crimes(lake)) == expected_summary[2:]
    assert (
        versions(lake) == versions_before_rerun
        and lake.bronze(CRIMES).read().count() == 5
    )


def test_requests_are_served_once_after_failure_and_then_reused(lake):
    request = {"year": "2025", "month": "01", "city": "Aby", "data_type": CRIMES.name}
    write_extract(
        local_path(lake.inbox.folder),
        cities=[city("Aby")],
        fetch_requests=[{"request_id": 1, **request}, {"request_id": 2, **request}],
        api_responses=[
            response(1, [{"id": 1}], received_at=make_date(0)),
            response(2, [{"id": 2}], month="02"),
        ],
    )
    served_folder = "Crimes_2024-01-01_12-00-00AM"
    with stop_after_calling(RawZone, "land"):
        serve_requests(lake)

    assert collect_sorted_rows(serve_requests(lake)) == [
        (1, "fetched", served_folder, 1),
        (2, "fetched", served_folder, 1),
    ]
    assert collect_sorted_rows(serve_requests(lake)) == [
        (1, "reused", served_folder, 0),
        (2, "reused", served_folder, 0),
    ]
    assert (
        collect_sorted_rows(lake.fetch_log(), "file_name")
        == collect_sorted_rows(served_table(lake).read(), "file_name")
        == [(served_folder,)]
    )
    runs.load_served_folders(lake)
    assert (
        lake.raw.all_lines().count(),
        collect_sorted_rows(lake.bronze(CRIMES).read(), "id"),
    ) == (1, [(1,)])
