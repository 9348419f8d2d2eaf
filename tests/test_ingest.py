"""Tests for landing and logging API responses. All responses, including the malformed ones, are synthetic."""

import json
from datetime import datetime

import pytest

from beatledger.ingest import queries
from beatledger.ingest.fetch_log import coverage_gaps
from beatledger.ingest.responses import land
from beatledger.sources.lake import Lake
from beatledger.sources.raw_zone import LINE_COLUMNS, RawZone
from tests.comparison import local_path, collect_sorted_rows
from tests.samples import city, create_table_df, response, write_extract
from tests.stops import stop_after_calling

RECEIVED_AT = datetime(2025, 5, 3, 13, 7, 9)
FOLDER = "Crimes_2025-05-03_01-07-09PM"
RESPONSES = [
    response(
        1,
        '[{"id": 1, "category": 52.10}, {"id": 2}, {"id": 2}]',
        received_at=RECEIVED_AT,
    ),
    response(2, [{"id": 3}]),
    response(3, [], month="02"),
    response(4, '[{"id": 4}', month="03"),
    response(5, [{"id": 5}], month="04", status_code=503),
    response(6, [{"id": 6}], city="Gone"),
    response(7, [{"id": 7}], data_type="Weather"),
]


@pytest.fixture
def land_all(spark, lake):
    return lambda: land(
        lake,
        create_table_df(spark, "api_responses", RESPONSES),
        create_table_df(spark, "cities", [city("Aby")]),
    )


def assert_landed_once(lake):
    (partition_dir,) = local_path(lake.raw.fetches).glob("data_type=*/file_name=*")
    lines = [
        line
        for file in partition_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    metadata = {"ingestion_time": "2025-05-03T13:07:09Z"}

    assert partition_dir.parts[-2:] == ("data_type=Crimes", f"file_name={FOLDER}")
    assert list(map(json.loads, lines)) == [
        {"id": 1, "category": 52.1, **metadata},
        *[{"id": 2, **metadata}] * 2,
    ]
    assert '"category":52.10' in lines[0]
    assert collect_sorted_rows(lake.fetch_log()) == [
        ("2025", "01", "Aby", "Crimes", FOLDER, RECEIVED_AT)
    ]


def test_lands_only_first_valid_response_exactly_once(lake, land_all):
    verdicts = [
        "landed",
        "repeat",
        "empty",
        "undecodable",
        "failed",
        "unknown_city",
        "unsupported",
    ]
    first_run_df = land_all()
    second_run_df = land_all()

    assert collect_sorted_rows(first_run_df, "response_id", "verdict") == list(
        enumerate(verdicts, start=1)
    )
    assert collect_sorted_rows(second_run_df, "response_id", "verdict") == list(
        enumerate(["already_fetched"] * 2 + verdicts[2:], start=1)
    )
    assert_landed_once(lake)


def test_retry_after_crash_between_landing_and_logging_is_idempotent(lake, land_all):
    with stop_after_calling(RawZone, "land"):
        land_all()
    assert lake.fetch_log().isEmpty()
    land_all()
    assert_landed_once(lake)


def test_batch_and_incremental_landing_match_for_identical_payloads_and_timestamps(
    spark, tmp_path
):
    city_names = ["Aby", "Bec", "Cay"]
    responses = [
        response(n, [{"id": 1}, {"id": 1}], city=name, received_at=RECEIVED_AT)
        for n, name in enumerate(city_names)
    ]
    batch_lake, incremental_lake = (
        Lake(spark, str(tmp_path / name)) for name in ("at_once", "apart")
    )

    def land_responses(lake: Lake, batch: list[dict]) -> None:
        land(
            lake,
            create_table_df(spark, "api_responses", batch),
            create_table_df(spark, "cities", list(map(city, city_names))),
        )

    land_responses(batch_lake, responses)
    land_responses(incremental_lake, responses[:1])
    with stop_after_calling(RawZone, "land"):
        land_responses(incremental_lake, responses[:2])
    land_responses(incremental_lake, responses)
    assert collect_sorted_rows(
        incremental_lake.raw.all_lines(), *LINE_COLUMNS
    ) == collect_sorted_rows(batch_lake.raw.all_lines(), *LINE_COLUMNS)
    assert (
        incremental_lake.raw.all_lines().count(),
        incremental_lake.fetch_log().count(),
    ) == (6, 3)


def test_response_values_are_preserved_verbatim(spark, lake, tmp_path):
    json_records = ['{"id":-0,"category":"verbatim-number:1.50","month":-0}']
    json_records += ['{"id":2,"seal_after_value":"x","month":1.50}']
    responses = [
        response(1, f"[{','.join(json_records)}]"),
        response(2, '[{}],[{"seal_after_value":true}]', month="02"),
    ]
    extract_dir = str(
        write_extract(
            tmp_path / "extract", api_responses=responses, cities=[city("Aby")]
        )
    )

    records = collect_sorted_rows(
        queries.response_crime_records(spark, extract_dir), "id", "category", "month"
    )
    assert records == [(0, "verbatim-number:1.50", "-0"), (2, None, "1.50")]
    assert collect_sorted_rows(
        queries.ingest_responses(spark, extract_dir), "verdict", "records"
    ) == [("landed", 2), ("undecodable", 0)]
    land(
        lake,
        create_table_df(spark, "api_responses", responses),
        create_table_df(spark, "cities", [city("Aby")]),
    )
    lines = collect_sorted_rows(lake.raw.all_lines(), "json_text")
    assert [
        line.split(',"ingestion_time"')[0] + "}" for (line,) in lines
    ] == json_records


def test_coverage_gaps_span_year_boundaries(spark):
    log_entries = [
        {"year": "2023", "month": month, "city": "Aby", "data_type": "Crimes"}
        for month in ("10", "10", "1")
    ]
    cities_df = create_table_df(spark, "cities", [city("Aby"), city("Bec")])
    assert collect_sorted_rows(
        coverage_gaps(
            create_table_df(spark, "fetch_log", log_entries),
            cities_df,
            ["Crimes"],
            "2023-09",
            "2024-02",
        )
    ) == [
        ("Aby", "Crimes", "2023-09", "2023-09", 1),
        ("Aby", "Crimes", "2023-11", "2024-02", 4),
        ("Bec", "Crimes", "2023-09", "2024-02", 6),
    ]
