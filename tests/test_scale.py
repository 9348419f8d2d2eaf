"""Test optimisations for large, skewed data, as far as query plans and small skewed inputs can verify them."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.datasets import CRIMES, FORCES
from beatledger.functions.periods import timestamp_literal
from beatledger.gold.matches import count_pairs
from beatledger.operators.counting import count_by
from beatledger.operators.joins import skew_aware_join, filter_by_values
from beatledger.quality.revisions import build_outcome_history, count_refetch_changes
from beatledger.queries import discover_queries
from beatledger.reports.association import build_object_category_matrix
from beatledger.silver.cleaning import NOT_SPECIFIED
from beatledger.silver.store import RULES
from beatledger.silver.views import read_searches_for_object, read_silver_searches
from beatledger.sources.extract import Extract
from beatledger.sources.tables import MonthlyTable
from tests.comparison import collect_sorted_rows
from tests.samples import folder, create_table_df, create_df

# Lower the thresholds so that Spark treats a few thousand rows as it would treat gigabytes by default.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(spark, extracts, capsys):
    def explain_query(name: str) -> str:
        discover_queries()[name](spark, str(extracts["sample"])).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def compute_max_partition_share(df: DataFrame, partition_col) -> float:
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_report_prunes_unused_columns(plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of("top_twenty_street_months")
    )
    required_fields = {
        "id",
        "persistent_id",
        "location",
        "street",
        "name",
        "month",
        "ingestion_time",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == required_fields


def test_versions_are_partially_deduplicated_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of("heatmap_overall"))


def test_id_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(id,125748786\)", plan_of("crime_lookup_by_id")
    )


def test_object_of_search_filter_is_pushed_down(plan_of):
    pushdown_pattern = r"PushedFilters: .*EqualTo\(object_of_search,Controlled drugs\)"
    assert re.search(pushdown_pattern, plan_of("drug_search_effectiveness"))


def test_default_object_filter_matches_searches_with_missing_object(spark, extracts):
    extract_dir = str(extracts["odd"])
    columns = ["object_of_search", "datetime", "outcome"]
    expected = collect_sorted_rows(
        read_silver_searches(spark, extract_dir, *columns).filter(
            F.col("object_of_search") == NOT_SPECIFIED
        )
    )
    assert (
        expected
        and collect_sorted_rows(
            read_searches_for_object(spark, extract_dir, NOT_SPECIFIED, *columns)
        )
        == expected
    )


def test_clustered_heatmap_shuffles_only_versions_and_cells(plan_of):
    assert (
        len(
            re.findall(r"^\(\d+\) Exchange", plan_of("heatmap_clustered"), re.MULTILINE)
        )
        == 2
    )


def test_force_profile_is_not_exploded_by_channel(spark, extracts, capsys):
    rules = RULES[FORCES]
    rules.keep_current(
        rules.clean(Extract(spark, str(extracts["odd"])).bronze(FORCES))
    ).explain()
    assert "Generate" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    ["force_contacts", "effectiveness_matrix", "crimes_near_searches", "nearest_city"],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_of(name))


@pytest.mark.parametrize("max_inlined, pruning", [(100, "IN "), (1, "dynamicpruning")])
def test_folder_filter_prunes_raw_partitions(spark, lake, capsys, max_inlined, pruning):
    lake.raw.land(
        create_table_df(
            spark,
            "landed_lines",
            [line for name in "abc" for line in folder(name, [{"id": 1}])],
        )
    )
    file_names_df = create_df(spark, "file_name string", [("a",), ("b",)])
    filter_by_values(lake.raw.lines(CRIMES.name), file_names_df, max_inlined).explain(
        "formatted"
    )
    assert re.search(f"PartitionFilters: .*{pruning}", capsys.readouterr().out)


def test_count_pairs_does_not_materialise_pairs(spark):
    single_street_df = spark.range(300_000).selectExpr(
        "'Quay' AS street_name", "2023 AS year", "5 AS month_num"
    )
    crimes_df = single_street_df.withColumn("category", F.lit("a"))
    searches_df = single_street_df.withColumn("outcome", F.lit("b"))
    assert collect_sorted_rows(
        count_pairs(crimes_df, searches_df, ["category", "outcome"])
    ) == [("a", "b", 300_000**2)]


def test_matrix_with_many_categories_includes_all_cells(spark):
    streets_df = spark.range(250).selectExpr(
        "string(id) AS street_name", "2023 AS year", "5 AS month_num"
    )
    searches_df = streets_df.withColumn(
        "object_of_search", F.right("street_name", F.lit(1))
    )
    matrix_df = build_object_category_matrix(
        streets_df.withColumn("category", F.col("street_name")), searches_df
    )
    assert collect_sorted_rows(
        count_by(matrix_df, ["match_count", F.round("lift")], "cells")
    ) == [(0, 0.0, 2250), (1, 10.0, 250)]


def test_skewed_join_key_is_split_across_tasks(spark, configure):
    configure(LOW_THRESHOLD_CONF)
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    joined_df = skew_aware_join(df, count_by(df, ["key"], "copies"), ["key"]).filter(
        "load != copies"
    )
    assert (
        compute_max_partition_share(
            joined_df.withColumn("task", F.spark_partition_id()), "task"
        )
        < 0.15
    )


def test_skewed_month_partition_is_written_by_multiple_tasks(spark, lake, configure):
    configure(LOW_THRESHOLD_CONF)
    table = MonthlyTable(lake.root / "skewed")
    df = spark.range(0, 90_000, numPartitions=8)
    table.replace(
        df.selectExpr(
            "2023 AS year",
            "int(greatest(id % 15 - 4, 1)) AS month_num",
            "xxhash64(id) AS load",
        )
    )
    assert (
        compute_max_partition_share(
            table.read().withColumn("file", F.input_file_name()), "file"
        )
        < 0.15
    )


def test_large_folder_comparison_is_not_repeated_per_request(spark):
    request_count = 30_000
    records_df = spark.range(request_count).selectExpr("id", "string(id) AS city")
    records_df = records_df.withColumn(
        "file_name", F.expr("explode(array(city, 'huge'))")
    )
    bronze_df = records_df.withColumn(
        "ingestion_time", timestamp_literal("2024-01-01")
    ).to(CRIMES.bronze_schema)
    request_columns = {
        "year": F.lit("2023"),
        "month": F.lit("05"),
        "data_type": F.lit(CRIMES.name),
    }
    changes_df = count_refetch_changes(
        bronze_df,
        records_df.withColumns(
            {**request_columns, "timestamp_fetched": timestamp_literal("2024-01-01")}
        ),
    )
    assert collect_sorted_rows(
        count_by(changes_df, ["added", "withdrawn", "unchanged"], "requests")
    ) == [(request_count - 1, 0, 1, request_count)]


def test_hot_key_handling_does_not_change_outcome_history(spark, extracts):
    bronze_df = Extract(spark, str(extracts["odd"])).bronze(CRIMES)
    assert collect_sorted_rows(
        build_outcome_history(bronze_df, hot_key_rows=4)
    ) == collect_sorted_rows(build_outcome_history(bronze_df))
