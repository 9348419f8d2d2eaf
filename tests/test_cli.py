"""End-to-end CLI tests against a lake populated through a typical workflow."""

import json
import re

import pytest

from beatledger.cli import main
from tests.comparison import local_path, collect_sorted_rows
from tests.samples import (
    INGESTION_TIME,
    make_location,
    city,
    crime,
    make_date,
    create_table_df,
    response,
    write_extract,
)

REQUEST = {
    "year": "2025",
    "city": "Aby",
    "data_type": "Crimes",
    "requested_at": make_date(0),
}
CRIME = {"category": "disorder", "month": "2025-01", "location": make_location()}


@pytest.fixture
def table_from(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads its Parquet output."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_pipeline_runs_end_to_end(table_from, tmp_path, capsys):
    root = tmp_path / "lake"
    backfill_dir = tmp_path / "backlog" / "Crimes" / "older"
    write_extract(
        root / "inbox",
        cities=[city("Aby")],
        fetch_requests=[
            {"request_id": 1, "month": "01", **REQUEST},
            {"request_id": 2, "month": "02", **REQUEST},
        ],
        api_responses=[response(1, [{"id": 1, **CRIME}, {"id": 2, **CRIME}])],
    )
    backfill_dir.mkdir(parents=True)
    (backfill_dir / "part-0.json").write_text(
        json.dumps({"id": 3, "ingestion_time": INGESTION_TIME, **CRIME})
    )

    assert collect_sorted_rows(table_from("monthly", root)) == [
        (2025, 1, "disorder", 0, 2)
    ]
    assert (
        table_from("pending", root).first().resource
        == "crimes-street/all-crime?lat=52.0&lng=0.1&date=2025-02"
    )
    assert collect_sorted_rows(table_from("land", root, "--raw-only"), "verdict") == [
        ("already_fetched",)
    ]

    main(["import-folders", str(root), str(tmp_path / "backlog")])
    assert collect_sorted_rows(table_from("silver", root, "--dataset", "Crimes")) == [
        ("Crimes", 1, 0, 1, 3, 3)
    ]
    assert (
        collect_sorted_rows(
            table_from("gold", root, "--task", "crime_heatmap"), "total"
        )
        == [(3,)] * 4
    )

    totals_sql = "SELECT sum(crime_count), (SELECT count(*) FROM silver_crimes JOIN bronze_crimes USING (id)) AS crimes"
    assert collect_sorted_rows(
        table_from("sql", root, f"{totals_sql} FROM gold_crime_trend WHERE year = 2025")
    ) == [(3, 3)]
    assert collect_sorted_rows(
        table_from("query", "hotspot_regions", root, "min_crimes=3"), "region_crimes"
    ) == [(3,)]
    assert collect_sorted_rows(
        table_from("query", "load_reconciliation", root), "status"
    ) == [("loaded",), ("unlogged",)]
    assert table_from("query", "silver_crimes", root).count() == 3
    assert ("record.id", "bigint", 3, 3) in collect_sorted_rows(
        table_from("load-inferred", root, "Crimes")
    )

    capsys.readouterr()
    main(["export", str(root), "crime_trend"])
    (csv_path,) = local_path(capsys.readouterr().out.strip()).glob("*.csv")
    assert (
        csv_path.read_text()
        == "year,month_num,category,crime_count\n2025,1,disorder,3\n"
    )

    main(["superseded", str(root)])
    superseded_paths = [
        local_path(line) for line in capsys.readouterr().out.splitlines()
    ]
    assert (
        sorted(path.parent.name for path in superseded_paths)
        == ["crime_trend"] * 2 + ["crimes"] * 2
    )


def test_show_sorts_imported_data_by_month_and_count_descending(
    spark, tmp_path, capsys
):
    root = str(tmp_path / "lake")
    source_path = str(tmp_path / "older")
    month_street_pairs = [
        ("2023-01", "Lane"),
        ("2023-01", "Quay"),
        ("2023-01", "Quay"),
        ("2023-02", "Pier"),
        (None, "Ford"),
    ]
    crimes = [
        crime(crime_id, month=month, location=make_location(street))
        for crime_id, (month, street) in enumerate(month_street_pairs)
    ]
    create_table_df(spark, "crimes", crimes).write.orc(source_path)

    main(["import-table", root, "Crimes", source_path, "--format", "orc"])
    main(["silver", root, "--dataset", "Crimes"])
    main(["refresh", root, "top_streets"])
    main(["show", root, "top_streets"])
    assert re.findall("Lane|Quay|Pier|Ford", capsys.readouterr().out) == [
        "Pier",
        "Quay",
        "Lane",
        "Ford",
    ]


def test_queries_are_listed_with_their_parameters(capsys):
    main(["list"])
    assert (
        "crimes_near_searches [radius_m=200.0]\n    Count for each search"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["gold", "lake", "--task", "nothing"],
        ["query", "nothing", "lake"],
        ["query", "latest_fetch", "lake", "size=1"],
    ],
)
def test_unknown_task_query_or_parameter_exits_with_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code
