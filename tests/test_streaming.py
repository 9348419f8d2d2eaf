"""Test streaming jobs across failures and restarts. All raw records, including the corrupt one, are synthetic."""

from datetime import date

import pytest

from beatledger.datasets import CRIMES, SEARCHES
from beatledger.gold.store import EFFECTIVENESS, TREND, refresh
from beatledger.silver.store import merge_new_loads, silver_table
from beatledger.sources.extract import Extract
from beatledger.sources.tables import Table
from beatledger.streaming import jobs
from beatledger.streaming.replay import replay_bronze
from tests.comparison import collect_sorted_rows
from tests.samples import make_location, crime, folder, create_table_df, search
from tests.stops import stop_after_calling, stop_before_publishing

ONE_FILE_PER_BATCH = jobs.TriggerConfig(files_per_batch=1)


@pytest.fixture
def arrive(spark, lake):
    """Return a function that appends rows to a bronze table as a single file."""
    return lambda dataset, *rows: lake.bronze(dataset).append(
        create_table_df(spark, dataset.table, list(rows)).coalesce(1)
    )


def test_folder_landed_in_parts_is_loaded_exactly_once(spark, lake):
    for records in ([{"id": 1}, {"id": 2}], [{"id": 2}, {"id": 3}, "{cut"]):
        lake.raw.land(
            create_table_df(spark, "landed_lines", folder("shared", records)).coalesce(
                1
            )
        )
    with stop_before_publishing("/bronze/", after=1):
        jobs.await_all([jobs.start_bronze_stream(lake, CRIMES, ONE_FILE_PER_BATCH)])
    for _ in range(2):
        jobs.await_all([jobs.start_bronze_stream(lake, CRIMES, ONE_FILE_PER_BATCH)])

    assert collect_sorted_rows(lake.bronze(CRIMES).read(), "file_name", "id") == [
        ("shared", 1),
        ("shared", 2),
        ("shared", 3),
    ]
    assert collect_sorted_rows(lake.quarantine(CRIMES).read(), "json_text") == [
        ("{cut",)
    ]
    assert len(lake.bronze(CRIMES).loads()) == 2


def test_streams_started_on_empty_lake_process_new_data(spark, lake):
    trigger = jobs.TriggerConfig(interval="200 milliseconds")
    streams = [
        jobs.start_bronze_stream(lake, CRIMES, trigger),
        jobs.start_silver_stream(lake, CRIMES, trigger),
    ]
    try:
        lake.raw.land(
            create_table_df(spark, "landed_lines", folder("007", [{"id": 1}]))
        )
        for stream in streams:
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    assert collect_sorted_rows(
        silver_table(lake, CRIMES).read(), "id", "file_name"
    ) == [(1, "007")]


def test_trend_stream_applies_revisions_after_restart(lake, arrive):
    arrive(CRIMES, crime(1, "a", fetched=5), crime(2, "b", fetched=5))
    arrive(
        CRIMES,
        crime(1, "a", fetched=9, category="theft", month="2023-06"),
        crime(2, "b", category="outdated"),
    )
    with stop_before_publishing("/gold/", after=1):
        jobs.start_crime_trend_stream(lake, ONE_FILE_PER_BATCH).awaitTermination()
    assert collect_sorted_rows(TREND.stored_in(lake).read()) == [
        (2023, 5, "disorder", 2)
    ]

    jobs.start_crime_trend_stream(lake, ONE_FILE_PER_BATCH).awaitTermination()
    assert collect_sorted_rows(TREND.stored_in(lake).read()) == [
        (2023, 5, "disorder", 1),
        (2023, 6, "theft", 1),
    ]


def test_matches_are_added_when_both_sides_arrive_and_retracted_when_superseded(
    lake, arrive
):
    def refresh_match_counts() -> list[tuple]:
        jobs.start_search_effectiveness_stream(lake).awaitTermination()
        return collect_sorted_rows(EFFECTIVENESS.stored_in(lake).read(), "match_count")

    arrive(SEARCHES, search(), search(gender="Female"))
    assert refresh_match_counts() == []
    arrive(CRIMES, crime(1), crime(2), crime(3))
    assert refresh_match_counts() == [(6,)]
    arrive(CRIMES, crime(3, fetched=1, location=make_location("Quay")))
    assert refresh_match_counts() == [(4,)]


def test_streams_run_concurrently_and_interoperate_with_batch_runs(lake, arrive):
    arrive(CRIMES, crime(1))
    jobs.await_all(
        [
            jobs.start_silver_stream(lake, CRIMES),
            jobs.start_crime_trend_stream(lake),
            jobs.start_search_effectiveness_stream(lake),
        ]
    )
    assert collect_sorted_rows(TREND.stored_in(lake).read()) == [
        (2023, 5, "disorder", 1)
    ]

    arrive(CRIMES, crime(1, fetched=1, month="2023-06"))
    merge_new_loads(lake, CRIMES)
    refresh(lake, TREND)
    assert collect_sorted_rows(TREND.stored_in(lake).read()) == [
        (2023, 6, "disorder", 1)
    ]
    jobs.start_crime_trend_stream(lake).awaitTermination()
    assert collect_sorted_rows(TREND.stored_in(lake).read()) == [
        (2023, 6, "disorder", 1)
    ]


def test_match_batch_updates_only_affected_state_and_is_idempotent(spark, lake, arrive):
    arrive(
        CRIMES,
        *[
            crime(crime_id, location=make_location(f"Street {crime_id % 50}"))
            for crime_id in range(200)
        ],
    )
    arrive(
        SEARCHES,
        search(location=make_location("Street 1")),
        search(location=make_location("Street 2")),
    )
    jobs.start_search_effectiveness_stream(lake).awaitTermination()
    arrive(
        CRIMES,
        crime(3, fetched=1, location=make_location("Street 1")),
        crime(4, fetched=1, location=make_location("Street 4")),
    )
    with stop_before_publishing("/state/"):
        jobs.start_search_effectiveness_stream(lake).awaitTermination()
    arrive(
        SEARCHES,
        search(location=make_location("Street 1"), gender="Female"),
        search(location=make_location("Street 3")),
    )
    (stream := jobs.start_search_effectiveness_stream(lake)).awaitTermination()

    assert collect_sorted_rows(EFFECTIVENESS.stored_in(lake).read(), "match_count") == [
        (2 * 5 + 4 + 3,)
    ]
    assert [
        progress["stateOperators"][0]["numRowsUpdated"]
        for progress in stream.recentProgress
    ] == [2, 2]
    changelog_df = spark.read.parquet(
        f"{lake.checkpoint(EFFECTIVENESS.name)}/street_months"
    ).filter("batch = 1")
    assert set(collect_sorted_rows(changelog_df, "street_name", "change")) == {
        ("Street 1", 1),
        ("Street 3", -1),
    }


def test_replayed_batch_does_not_double_count_searches(lake, arrive):
    arrive(
        SEARCHES,
        search("2023-05-07T10:00:00Z"),
        search("2023-05-07T10:00:00Z"),
        search("2023-05-08T10:00:00Z"),
    )
    with stop_after_calling(Table, "replace"):
        jobs.start_daily_searches_stream(lake).awaitTermination()
    jobs.start_daily_searches_stream(lake).awaitTermination()
    arrive(
        SEARCHES,
        search("2023-05-07T10:00:00Z", fetched=1),
        search("2023-05-01T10:00:00Z"),
        search("undated"),
    )
    with stop_after_calling(Table, "replace"):
        jobs.start_daily_searches_stream(lake).awaitTermination()
    arrive(SEARCHES, search("2023-05-01T10:00:00Z", fetched=2))
    jobs.start_daily_searches_stream(lake).awaitTermination()

    assert collect_sorted_rows(
        jobs.daily_searches_table(lake).read(), "date", "searches", "searches_7d"
    ) == [
        (date(2023, 5, 1), 1, 1),
        (date(2023, 5, 7), 1, 2),
        (date(2023, 5, 8), 1, 2),
    ]


def test_multi_file_extract_is_streamed_in_place(spark, tmp_path):
    crimes_df = create_table_df(
        spark, "crimes", [crime(crime_id) for crime_id in range(6)]
    ).coalesce(1)
    crimes_df.write.option("maxRecordsPerFile", 2).parquet(
        str(tmp_path / "crimes.parquet")
    )
    lake, trigger = replay_bronze(Extract(spark, str(tmp_path)), [CRIMES], batches=2)
    jobs.start_silver_stream(lake, CRIMES, trigger).awaitTermination()

    assert lake.bronze(CRIMES).loads() == [str(tmp_path / "crimes.parquet")]
    assert silver_table(lake, CRIMES).current().version == 2
    assert silver_table(lake, CRIMES).read().count() == 6
