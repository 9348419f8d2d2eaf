"""Shuffle volume tests for record linkage: only crimes near a search are shuffled."""

import pytest

from beatledger.models import linkage
from beatledger.operators.joins import KeyFilter
from beatledger.silver.cleaning import clean_crimes, clean_searches
from tests.comparison import collect_sorted_rows
from tests.samples import make_location, crime, create_table_df, search, targets
from tests.volumes import generate_large_crime_records, shuffling_at_most


@pytest.mark.parametrize(
    "max_words, most_matching", [(1, 5_000), (200, 700), (1_000_000, 500)]
)
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_matching
):
    df = spark.range(5_000).selectExpr("id", "nullif(id, 0) AS key")
    key_filter = KeyFilter.of(df.filter("id % 10 = 0"), ["key"], max_words)
    matched_rows = collect_sorted_rows(key_filter.matching(df))
    unmatched_rows = collect_sorted_rows(key_filter.others(df))

    assert sorted(matched_rows + unmatched_rows) == sorted(collect_sorted_rows(df))
    assert (
        all(row_id % 10 for row_id, _ in unmatched_rows)
        and len(matched_rows) <= most_matching
    )


def test_crimes_far_from_every_search_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    crimes_df = clean_crimes(
        generate_large_crime_records(
            spark, location=make_location(latitude="53.0")
        ).union(create_table_df(spark, "crimes", [crime(0)]))
    )
    searches_df = clean_searches(
        create_table_df(spark, "stop_searches", [search(), search(gender="Female")])
    )
    with shuffling_at_most(spark, times=0.2):
        links_df = linkage.link_searches(
            searches_df,
            crimes_df,
            create_table_df(spark, "search_targets", targets(("Flares", "disorder"))),
        )
        assert collect_sorted_rows(links_df, "status", "crime_id") == [
            ("crimes_taken", None),
            ("nearest_point", 0),
        ]
