"""Tests for loading raw lines into bronze. All test data, including the corrupt lines, is synthetic."""

import json
from datetime import datetime

import pytest

from beatledger.bronze.inferred import load_inferred
from beatledger.bronze.loading import load_new_folders
from beatledger.bronze.parsing import parse_lines
from beatledger.bronze.queries import bronze_crimes, crime_lookup_by_id
from beatledger.datasets import CRIMES
from beatledger.sources.imports import read_folder_lines, table_to_json_lines
from tests.comparison import local_path, collect_sorted_rows, run_sql
from tests.samples import (
    INGESTION_TIME,
    crime,
    make_date,
    folder,
    create_table_df,
    parametrize_extracts,
    write_extract,
)
from tests.stops import stop_before_publishing

REFORMATTED_DUPLICATE = f'{{ "category" : "\\u0061", "id": 1, "ingestion_time": "{INGESTION_TIME}", "context": null }}'
FIRST_BATCH = folder(
    "first",
    [
        {"id": 1, "category": "a"},
        REFORMATTED_DUPLICATE,
        {"id": 2, "extra": [1]},
        " ",
        "{cut",
        "{cut",
    ],
)


@pytest.fixture(params=["land", "land_bundled"])
def land(request, spark, lake):
    """Return a function that writes lines to the raw zone, parametrized over both storage layouts."""
    return lambda lines: getattr(lake.raw, request.param)(
        create_table_df(spark, "landed_lines", lines)
    )


def test_each_folder_is_loaded_once(lake, land):
    land(FIRST_BATCH + folder("junk", ["503"]))
    assert collect_sorted_rows(
        load_new_folders(lake, CRIMES), "id", "category", "location"
    ) == [(1, "a", None), (2, None, None)]
    assert load_new_folders(lake, CRIMES).isEmpty()

    land(folder("007/a=b", [{"id": 1, "category": "a"}]))
    load_new_folders(lake, CRIMES)
    bronze = lake.bronze(CRIMES)
    quarantine = lake.quarantine(CRIMES)
    assert lake.spark.read.parquet(*bronze.loads()).schema == CRIMES.bronze_schema
    assert collect_sorted_rows(bronze.read(), "file_name", "id") == [
        ("007/a=b", 1),
        ("first", 1),
        ("first", 2),
    ]
    assert collect_sorted_rows(quarantine.read(), "file_name", "json_text") == [
        *[("first", "{cut")] * 2,
        ("junk", "503"),
    ]


def test_incremental_load_skips_processed_bundles_and_existing_rows(spark, lake):
    def load_batch(lines: list[dict]) -> list[tuple]:
        lake.raw.land_bundled(create_table_df(spark, "landed_lines", lines))
        return collect_sorted_rows(load_new_folders(lake, CRIMES), "id")

    def corrupt_part_files(location) -> None:
        for file in local_path(location).rglob("part-*"):
            file.write_text("unreadable")

    load_batch(FIRST_BATCH)
    corrupt_part_files(lake.raw.bundles)
    assert load_batch(folder("second", [{"id": 3}])) == [(3,)]
    corrupt_part_files(lake.bronze(CRIMES).loads()[0])
    assert load_batch(FIRST_BATCH + folder("third", [{"id": 4}])) == [(4,)]


def test_retry_after_crash_between_quarantine_and_bronze_is_idempotent(spark, lake):
    lake.raw.land(create_table_df(spark, "landed_lines", FIRST_BATCH))
    with stop_before_publishing("/bronze/"):
        load_new_folders(lake, CRIMES)
    load_new_folders(lake, CRIMES)
    assert (
        lake.bronze(CRIMES).read().count(),
        lake.quarantine(CRIMES).read().count(),
    ) == (2, 2)


def test_invalid_lines_have_rejection_reason(spark):
    cases = [
        (
            {
                "id": 1,
                "category": True,
                "context": "{looks like JSON",
                "unknown": {"a": 1},
            },
            None,
        ),
        ({"id": "1"}, "field of the wrong type"),
        ({"id": 1.5}, "field of the wrong type"),
        ({"id": 2**63}, "field of the wrong type"),
        ({"id": 1, "category": {"a": 1}}, "field of the wrong type"),
        ({"id": 1, "location": {"street": "High Street"}}, "field of the wrong type"),
        ({"id": 1, "ingestion_time": "soon"}, "no valid ingestion_time"),
        ({"id": None}, "no id"),
        (REFORMATTED_DUPLICATE + " trailing", "not one JSON object"),
        (f"[{REFORMATTED_DUPLICATE}]", "not one JSON object"),
    ]
    lines_df = create_table_df(
        spark, "landed_lines", folder("f", [line for line, _ in cases])
    )
    parsed_df = parse_lines(
        lines_df.withColumnRenamed("line_no", "source_file"), CRIMES
    )
    assert collect_sorted_rows(parsed_df, "source_file", "reason") == list(
        enumerate([reason for _, reason in cases], start=1)
    )


def test_inferred_schema_evolves_without_data_loss(spark, lake):
    first_batch = [{"n": 1, "place": {"x": 1.5}}, {"n": 2}]
    second_batch = [{"place": {"y": "up"}, "tags": ["a"]}, {"n": "many"}]
    for name, lines in (
        ("first", [*map(json.dumps, first_batch), "{cut"]),
        ("second", list(map(json.dumps, second_batch))),
    ):
        lake.raw.land(
            create_table_df(
                spark, "landed_lines", folder(name, lines, "Weather / wind")
            )
        )
        load_inferred(lake, "Weather / wind")
    stored_df = (
        load_inferred(lake, "Weather / wind")
        .read()
        .selectExpr("to_json(record) AS record", "unparsed_line")
    )

    parsed_records = [
        json.loads(row.record)
        for row in stored_df.filter("unparsed_line IS NULL").collect()
    ]
    assert sorted(parsed_records, key=str) == sorted(
        [*first_batch, second_batch[0]], key=str
    )
    assert collect_sorted_rows(stored_df.select("unparsed_line").dropna()) == [
        ('{"n": "many"}',),
        ("{cut",),
    ]


def test_inferred_load_handles_edge_case_field_names_and_types(spark, lake):
    case_conflict_line = '{"Name": "b", "deep": [{"Key": 2}]}'
    edge_case_line = (
        '{"mixed": {"a": 1}, "OBJECT<`a.b`>": true, "never": null, "hollow": {}}'
    )
    lines = folder(
        "f",
        [
            '{"name": "a", "mixed": 1, "deep": [{"key": 1}]}',
            case_conflict_line,
            edge_case_line,
            "[1]",
        ],
    )
    lake.raw.land_bundled(create_table_df(spark, "landed_lines", lines))
    table = load_inferred(lake, "Crimes")

    assert table.schema["record"].dataType.names == [
        "OBJECT<`a.b`>",
        "deep",
        "mixed",
        "name",
    ]
    assert collect_sorted_rows(
        table.read(), "unparsed_line", "record.mixed", "record.name"
    ) == [
        (None, "1", "a"),
        (None, '{"a":1}', None),
        ("[1]", None, None),
        (case_conflict_line, None, None),
    ]


@parametrize_extracts("bronze_inferred_schema")
def test_inferred_tables_contain_all_non_blank_lines(result, extracts, name, extract):
    line_counts_sql = "SELECT data_type, count(*) FROM landed_lines WHERE trim(json_text, ' ') <> '' GROUP BY ALL"
    assert {(row.data_type, row.row_count) for row in result.rows} == set(
        run_sql(extracts[extract], line_counts_sql).rows
    )


def test_crime_lookup_returns_all_stored_versions(spark, tmp_path):
    write_extract(tmp_path, crimes=[crime(7), crime(7), crime(7, fetched=1), crime(8)])
    assert collect_sorted_rows(
        crime_lookup_by_id(spark, str(tmp_path), 7), "ingestion_time"
    ) == [(make_date(0),), (make_date(0),), (make_date(1),)]


def test_json_folder_import_preserves_folder_names(spark, tmp_path):
    source_dir = tmp_path / "Crimes" / "a b+c%20"
    source_dir.mkdir(parents=True)
    (source_dir / "part-0.json").write_text('{"id": 1}\n')
    (source_dir / "notes.txt").write_text("not data")
    assert collect_sorted_rows(read_folder_lines(spark, str(tmp_path))) == [
        ("Crimes", "a b+c%20", '{"id": 1}')
    ]


def test_imported_table_round_trips_through_bronze(spark, lake):
    crimes_df = create_table_df(
        spark,
        "crimes",
        [
            crime(1, "p", ingestion_time=datetime(2024, 3, 10, 2, 30, 0, 123_456)),
            crime(2),
        ],
    )
    inferred_df = spark.sql(
        f"SELECT 3L AS id, '{INGESTION_TIME}' AS ingestion_time, 'x' AS undeclared"
    )
    for df in (crimes_df, inferred_df):
        lake.raw.land_bundled(table_to_json_lines(df, CRIMES, "old"))
    loaded_df = load_new_folders(lake, CRIMES)

    assert collect_sorted_rows(loaded_df.filter("id < 3")) == collect_sorted_rows(
        crimes_df
    )
    assert collect_sorted_rows(loaded_df.filter("id = 3"), "file_name", "month") == [
        ("old", None)
    ]
