"""Tests for table storage, catalog registration and checkpointing."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from beatledger.session import map_concurrently, unless_configured
from beatledger.sources.exports import CsvExport
from beatledger.sources.scratch import CHECKPOINT_SETTING, materialise
from beatledger.sources.storage import StoragePath
from beatledger.sources.tables import (
    AppendTable,
    MonthlyTable,
    SchemaMismatch,
    count_rows_per_month,
)
from tests.comparison import local_path, collect_sorted_rows
from tests.samples import create_df
from tests.stops import stop_before_publishing, stop_before_statement

COUNTS_SCHEMA = "year int, month_num int, n int"
JANUARY_PARTITION = "year=2024/month_num=1"
FEBRUARY_PARTITION = "year=2024/month_num=2"


@pytest.fixture
def monthly(spark, lake) -> MonthlyTable:
    table = MonthlyTable(lake.root / "gold" / "counts")
    table.replace(
        create_df(
            spark,
            COUNTS_SCHEMA,
            [(2024, 1, 1), (2024, 2, 2), (2024, 3, 3), (None, None, 4)],
        )
    )
    return table


def test_append_is_atomic(spark, lake):
    table = AppendTable(lake.root / "numbers", spark.range(0).schema)
    table.append(spark.range(2))
    with stop_before_publishing("numbers"):
        table.append(spark.range(2, 4))
    table.append(spark.range(0))

    assert len(table.loads()) == 1
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert (
        spark.table(
            lake.database.register_folder("numbers", str(table.path), table.schema)
        ).count()
        == 2
    )


def test_append_rejects_schema_mismatch(spark, lake):
    table = AppendTable(lake.root / "numbers", spark.range(0).schema)
    with pytest.raises(SchemaMismatch, match="id:string"):
        table.append(spark.range(2).selectExpr("string(id) AS id"))
    assert not table.path.exists()


def test_replace_accepts_rows_read_from_same_table(spark, lake):
    table = lake.table("gold", "numbers")
    table.replace(spark.range(2))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS id"))
    assert (collect_sorted_rows(original_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_failed_write_leaves_table_unchanged(monthly):
    original_rows = collect_sorted_rows(monthly.read())
    with pytest.raises(Exception, match="no threes"):
        monthly.replace(
            monthly.read().filter(F.assert_true(F.col("n") != 3, "no threes").isNull())
        )
    assert collect_sorted_rows(monthly.read()) == original_rows


def test_replace_drops_stale_partitions_and_columns(spark, monthly):
    monthly.replace(
        create_df(spark, "year int, month_num int, label string", [(2025, 1, "new")])
    )
    assert collect_sorted_rows(monthly.read()) == [(2025, 1, "new")]


def test_replace_months_preserves_files_in_other_partitions(spark, monthly):
    original_locations = monthly.month_locations()
    original_files = set(monthly.read().inputFiles())
    monthly.replace_months(
        monthly.current(),
        [JANUARY_PARTITION, FEBRUARY_PARTITION],
        create_df(spark, COUNTS_SCHEMA, [(2024, 1, 9)]),
        {},
    )

    assert collect_sorted_rows(monthly.read()) == [
        (None, None, 4),
        (2024, 1, 9),
        (2024, 3, 3),
    ]
    assert len(original_files & set(monthly.read().inputFiles())) == 2
    assert (
        count_rows_per_month(monthly.read()).keys() == monthly.current().months.keys()
    )
    assert monthly.superseded() == [
        original_locations[JANUARY_PARTITION],
        original_locations[FEBRUARY_PARTITION],
    ]


def test_replace_months_rejects_rows_outside_target_partitions(spark, monthly):
    with pytest.raises(ValueError, match=FEBRUARY_PARTITION):
        monthly.replace_months(
            monthly.current(),
            [JANUARY_PARTITION],
            create_df(spark, COUNTS_SCHEMA, [(2024, 2, 9)]),
            {},
        )
    assert monthly.current().version == 1


def test_write_from_stale_version_is_rejected(monthly):
    base_state = monthly.current()
    empty_df = monthly.read().limit(0)
    monthly.replace_months(base_state, [JANUARY_PARTITION], empty_df, {})
    with pytest.raises(FileExistsError):
        monthly.replace_months(base_state, [FEBRUARY_PARTITION], empty_df, {})


def test_registered_monthly_table_reflects_current_partitions(spark, lake, monthly):
    assert collect_sorted_rows(
        spark.table(lake.database.register("counts", monthly)), "n"
    ) == [(1,), (2,), (3,), (4,)]
    monthly.replace_months(
        monthly.current(),
        [JANUARY_PARTITION, FEBRUARY_PARTITION],
        create_df(spark, COUNTS_SCHEMA, [(2024, 1, 9)]),
        {},
    )
    registered_df = spark.table(lake.database.register("counts", monthly))
    assert collect_sorted_rows(
        registered_df, "year", "month_num", "n"
    ) == collect_sorted_rows(monthly.read())


@pytest.mark.parametrize("merge_schema, kept", [(True, {"old": None}), (False, {})])
def test_replace_merges_or_overwrites_schema(spark, lake, merge_schema, kept):
    table = lake.table("gold", "layouts")
    expected = {**kept, "n": 2, "new": 3}
    table.replace(spark.sql("SELECT 'a' AS old, 1 AS n"))
    lake.database.register("layouts", table)
    table.replace(spark.sql("SELECT 2 AS n, 3 AS new"), merge_schema=merge_schema)
    assert [
        row.asDict()
        for row in spark.table(lake.database.register("layouts", table)).collect()
    ] == [expected]


def test_register_does_not_drop_managed_table_with_same_name(spark, lake, monthly):
    lake.database.create()
    spark.range(3).write.saveAsTable(lake.database.table_name("counts"))
    with pytest.raises(ValueError, match="not an external table"):
        lake.database.register("counts", monthly)
    assert spark.table(lake.database.table_name("counts")).count() == 3


def test_csv_export_round_trips_nulls_and_special_characters(spark, lake):
    names = [
        None,
        "",
        " ",
        " padded ",
        "NULL",
        '""',
        'a,"b"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf\r",
        "#é\t",
    ]
    df = create_df(spark, "name string, n int", [(name, None) for name in names])
    export = CsvExport(lake.root, "csv")
    export.replace(spark.range(5))
    export.replace(df.coalesce(1))

    assert collect_sorted_rows(export.read()) == collect_sorted_rows(df)
    (file,) = local_path(export.path).glob("*.csv")
    assert file.read_text(encoding="utf-8").startswith("name,n\n")


def test_export_does_not_overwrite_unrelated_directory(spark, lake):
    (lake.root / "notes").make_folder()
    with pytest.raises(FileExistsError, match="not an export"):
        CsvExport(lake.root, "notes").replace(spark.range(1))


def test_current_version_is_resolved_without_directory_listing(monthly, monkeypatch):
    monkeypatch.delattr(StoragePath, "children")
    for version in range(2, 20):
        monthly.record_inputs(monthly.current(), {"bronze": version})
        assert monthly.current().version == version


def test_register_is_atomic_when_interrupted_at_any_statement(spark, lake, monthly):
    table_name = lake.database.register("counts", monthly)
    original_rows = collect_sorted_rows(monthly.read())
    monthly.replace_months(
        monthly.current(),
        [JANUARY_PARTITION, FEBRUARY_PARTITION],
        create_df(spark, COUNTS_SCHEMA, [(2024, 1, 9)]),
        {},
    )
    for statement in ("CREATE TABLE", "ALTER TABLE", "ALTER VIEW", "DROP TABLE"):
        with stop_before_statement(statement):
            lake.database.register("counts", monthly)
        assert collect_sorted_rows(spark.table(table_name)) == (
            collect_sorted_rows(monthly.read())
            if statement == "DROP TABLE"
            else original_rows
        )


def test_materialise_writes_to_shared_checkpoint_directory(spark):
    files = materialise(spark.range(10)).inputFiles()
    assert files and all(
        local_path(file).is_relative_to(Path(spark.conf.get(CHECKPOINT_SETTING)))
        for file in files
    )


def test_unless_configured_preserves_existing_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with unless_configured(spark, {configured_key: "999", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: 1 / x, [1, 0, 2])
