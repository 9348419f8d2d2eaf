"""Test the star schema's dimension members, surrogate keys and stability across loads."""

from itertools import groupby

from beatledger.datasets import CRIMES, SEARCHES
from beatledger.gold import star
from beatledger.silver.store import merge
from beatledger.sql_specs import build_sql_spec
from tests.comparison import assert_same_rows, local_path, collect_sorted_rows, run_sql
from tests.samples import (
    make_location,
    crime,
    create_table_df,
    parametrize_extracts,
    search,
)
from tests.stops import stop_before_publishing


@parametrize_extracts("star_schema_run")
def test_members_have_sequential_keys_in_load_order_and_correct_fact_counts(
    result, extracts, name, extract
):
    members_sql = f"""SELECT dimension, member, if(first.crimes IS NULL, 2, 1),
            coalesce(second.crimes, 0), coalesce(second.searches, 0)
        FROM ({build_sql_spec("earlier_star_members")}) AS first
        FULL JOIN ({build_sql_spec("star_members")}) AS second USING (dimension, member)"""
    assert_same_rows(
        [(*row[:2], *row[3:]) for row in result.rows],
        run_sql(extracts[extract], members_sql).rows,
    )
    sorted_members = sorted(
        result.rows, key=lambda row: (row.dimension, row.first_load, row.member_key)
    )
    for _, rows in groupby(sorted_members, lambda row: row.dimension):
        assert all(
            row.member_key == expected_key
            for expected_key, row in enumerate(rows, start=1)
        )


def test_surrogate_keys_are_stable_after_failure_and_reload_writes_nothing(spark, lake):
    def collect_street_members() -> list[tuple]:
        return collect_sorted_rows(
            star.member_counts(lake).filter("dimension = 'street'").drop("dimension")
        )

    merge(lake, SEARCHES, create_table_df(spark, "stop_searches", []))
    merge(
        lake,
        CRIMES,
        create_table_df(spark, "crimes", [crime(1, location=make_location("Quay"))]),
    )
    star.load_star(lake)
    assert collect_street_members() == [("Quay", 1, 1, 1, 0)]

    merge(
        lake,
        SEARCHES,
        create_table_df(spark, "stop_searches", [search(location=make_location(""))]),
    )
    merge(
        lake,
        CRIMES,
        create_table_df(
            spark, "crimes", [crime(1, fetched=1, location=make_location(""))]
        ),
    )
    for failure_path in ("/dim_street/", "/fact_crimes/"):
        with stop_before_publishing(failure_path):
            star.load_star(lake)
    star.load_star(lake)
    assert collect_street_members() == [("", 2, 2, 1, 1), ("Quay", 1, 1, 0, 0)]

    files_before = set(local_path(lake.root).rglob("*"))
    star.load_star(lake)
    assert set(local_path(lake.root).rglob("*")) == files_before
    facts_df = spark.table(lake.database.table_name("gold_fact_crimes"))
    assert collect_sorted_rows(
        facts_df, "id", "latitude", "street_key", "month_key", "category_key"
    ) == [(1, 52.0, 2, 1, 1)]
