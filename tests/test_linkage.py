"""Tests for record linkage between searches and the crimes they uncovered."""

import random
from collections import Counter

import pytest

from beatledger.models import linkage, queries
from beatledger.silver.cleaning import clean_crimes, clean_searches
from beatledger.silver.current import SEARCH_KEY
from beatledger.sql_specs import build_sql_spec
from tests.comparison import assert_same_rows, haversine_m, collect_sorted_rows, run_sql
from tests.samples import (
    make_location,
    crime,
    create_table_df,
    parametrize_extracts,
    search,
    targets,
)

MATCHING_OBJECT_CATEGORY_PAIRS = [
    ("Flares", "disorder"),
    ("Guns", "arms-carrying"),
    ("Spray paint", "property-damage"),
]
MATCHING_OBJECT_CATEGORY_PAIRS += [("Flares", "hold-up"), ("Guns", "hold-up")]


@pytest.fixture
def listed(spark):
    return create_table_df(
        spark, "search_targets", targets(*MATCHING_OBJECT_CATEGORY_PAIRS)
    )


def test_links_known_matches_and_rejects_non_matches(spark, listed):
    def make_search_at(minute: int, **fields) -> dict:
        return search(f"2023-05-04T10:{minute:02d}:00Z", **fields)

    searches = [
        make_search_at(0),
        make_search_at(1, location=make_location(latitude="52.0001")),
        make_search_at(2, location=make_location(latitude="52.0002")),
        make_search_at(3, object_of_search=" guns"),
        make_search_at(4, object_of_search="Spray paint"),
        make_search_at(5, object_of_search="Kites"),
        make_search_at(6, location=None),
        make_search_at(7, outcome="A no further action disposal"),
    ]
    crimes = [
        crime(1),
        crime(2, location=make_location(latitude="51.9999")),
        crime(3, category="arms-carrying", location=make_location(latitude="52.002")),
        crime(4, category="arms-carrying", location=make_location(latitude="52.003")),
        crime(5, category="property-damage", month="2023-06"),
        crime(6, category="property-damage", location=make_location(latitude="52.01")),
    ]
    searches_df = clean_searches(create_table_df(spark, "stop_searches", searches))
    links_df = linkage.link_searches(
        searches_df, clean_crimes(create_table_df(spark, "crimes", crimes)), listed
    )

    assert [
        row[1:]
        for row in collect_sorted_rows(links_df, "datetime", "status", "crime_id")
    ] == [
        ("nearest_point", 1),
        ("farther_point", 2),
        ("crimes_taken", None),
        ("nearest_point", 3),
        ("no_crime_in_reach", None),
        ("unknown_object", None),
        ("no_place_or_date", None),
    ]
    assert ("Flares", 5, 4, 2, 0.4) in collect_sorted_rows(
        linkage.compute_effectiveness(searches_df, links_df)
    )


def test_searches_link_to_nearest_available_crime_within_radius(spark, listed):
    rng = random.Random(4)
    points = [
        (f"{52 + rng.uniform(0, 0.008):.6f}", f"{rng.uniform(-0.006, 0.006):.6f}")
        for _ in range(25)
    ]
    points += points[:1] * 4
    timestamps = [f"2023-05-04T10:{minute:02d}Z" for minute in range(45)]
    searches_by_time = {
        ts: (rng.choice(["Flares", "Guns"]), rng.choice(points)) for ts in timestamps
    }
    crimes_by_id = {
        crime_id: (rng.choice(MATCHING_OBJECT_CATEGORY_PAIRS)[1], rng.choice(points))
        for crime_id in range(55)
    }
    searches = [
        search(ts, object_of_search=search_object, location=make_location("", *point))
        for ts, (search_object, point) in searches_by_time.items()
    ]
    crimes = [
        crime(crime_id, category=category, location=make_location("", *point))
        for crime_id, (category, point) in crimes_by_id.items()
    ]
    cleaned_dfs = clean_searches(
        create_table_df(spark, "stop_searches", searches)
    ), clean_crimes(create_table_df(spark, "crimes", crimes))
    links = linkage.link_searches(*cleaned_dfs, listed).collect()

    link_counts = Counter(row.crime_id for row in links if row.crime_id is not None)
    assert set(link_counts.values()) == {1}
    assert {row.status for row in links} >= {
        "nearest_point",
        "farther_point",
        "crimes_taken",
    }
    for row in links:
        search_object, origin = searches_by_time[row.datetime]
        candidates = {
            crime_id: point
            for crime_id, (category, point) in crimes_by_id.items()
            if (search_object, category) in MATCHING_OBJECT_CATEGORY_PAIRS
        }
        distances_m = {
            crime_id: haversine_m(map(float, origin), map(float, point))
            for crime_id, point in candidates.items()
        }
        threshold_m = (
            linkage.LINK_RADIUS_M if row.crime_id is None else distances_m[row.crime_id]
        )
        assert all(
            distances_m[crime_id] >= threshold_m
            for crime_id in distances_m.keys() - link_counts.keys()
        )
        assert (row.status == "no_crime_in_reach") == (
            min(distances_m.values()) > linkage.LINK_RADIUS_M
        )


def test_consensus_target_requires_half_of_forces_listing_the_object(spark):
    common_pairs = [
        ("Guns", "arms-carrying"),
        (" guns", "Arms-Carrying"),
        ("Guns", None),
        (None, "sundry"),
    ]
    rows = [*targets(*common_pairs), *targets(*common_pairs, force_id="south")]
    rows += targets(*[("Guns", "sundry")] * 3, ("Nets", "poaching"), force_id="west")
    consensus_df = linkage.get_consensus_targets(
        create_table_df(spark, "search_targets", rows)
    )
    assert collect_sorted_rows(consensus_df) == [
        ("guns", "arms-carrying"),
        ("nets", "poaching"),
    ]


@parametrize_extracts("linked_search_effectiveness")
def test_effectiveness_counts_searches_successes_and_links_per_object(
    spark, result, extracts, name, extract
):
    counts_sql = f"""SELECT object_of_search, count(*), count(*) FILTER (
            if(lower(trim(outcome, ' ')) IN ('', 'not recorded', 'not specified'), outcome_linked_to_object_of_search,
                lower(trim(outcome, ' ')) <> 'a no further action disposal')
        ) FROM ({build_sql_spec("silver_searches")}) GROUP BY ALL"""
    links_df = queries.search_crime_linkage(spark, str(extracts[extract])).filter(
        "crime_id IS NOT NULL"
    )
    link_counts = Counter(row.object_of_search for row in links_df.collect())
    rows = run_sql(extracts[extract], counts_sql).rows
    assert_same_rows(
        result.rows,
        [(*row, link_counts[row[0]], link_counts[row[0]] / row[1]) for row in rows],
    )


@parametrize_extracts("search_crime_linkage")
def test_links_are_one_to_one_within_radius_and_in_same_month(
    result, extracts, name, extract
):
    def load_month_and_location(
        key_columns: tuple[str, ...], table: str
    ) -> dict[tuple, tuple]:
        columns = ", ".join(
            [
                *key_columns,
                (
                    "year(date), month(date)"
                    if "datetime" in key_columns
                    else "year, month_num"
                ),
            ]
        )
        rows = run_sql(
            extracts[extract],
            f"SELECT {columns}, latitude, longitude FROM ({build_sql_spec(table)})",
        ).rows
        return {row[:-4]: row[-4:] for row in rows}

    searches = load_month_and_location(SEARCH_KEY, "silver_searches")
    crimes = load_month_and_location(("persistent_id", "id"), "silver_crimes")
    linked_rows = [row for row in result.rows if row.crime_id is not None]

    assert bool(linked_rows) == (extract != "empty")
    assert set(Counter(row[:4] for row in result.rows).values()) <= {1}
    assert set(
        Counter((row.persistent_id, row.crime_id) for row in linked_rows).values()
    ) <= {1}
    for row in linked_rows:
        search_record = searches[row[:4]]
        crime_record = crimes[row.persistent_id, row.crime_id]
        assert search_record[:2] == crime_record[:2]
        assert row.distance_m == pytest.approx(
            haversine_m(search_record[2:], crime_record[2:]), abs=1e-3
        )
        assert row.distance_m <= linkage.LINK_RADIUS_M
