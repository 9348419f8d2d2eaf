"""Shuffle volume tests for search effectiveness: crimes outside the link radius are shuffled only for deduplication."""

from beatledger.models.queries import linked_search_effectiveness
from tests.comparison import collect_sorted_rows
from tests.samples import make_location, crime, search, targets, write_extract
from tests.volumes import generate_large_crime_records, shuffling_at_most


def test_crimes_outside_link_radius_are_shuffled_at_most_once(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    crimes = [
        crime(0),
        *generate_large_crime_records(spark, location=make_location(latitude="53.0"))
        .toArrow()
        .to_pylist(),
    ]
    write_extract(
        tmp_path,
        crimes=crimes,
        stop_searches=[search()],
        search_targets=targets(("Flares", "disorder")),
    )
    with shuffling_at_most(spark, times=1.3):
        assert collect_sorted_rows(
            linked_search_effectiveness(spark, str(tmp_path))
        ) == [("Flares", 1, 1, 1, 1.0)]


def test_distant_single_version_crimes_are_not_shuffled_and_stale_versions_are_not_linked(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    distant_location = make_location(latitude="53.0")
    moved_into_radius = [
        crime(0, location=distant_location),
        crime(0, fetched=1),
        crime(0, fetched=1),
    ]
    moved_out_of_radius = [
        crime(1_000),
        crime(1_000, fetched=1, location=distant_location),
    ]
    crimes = [
        *moved_into_radius,
        *moved_out_of_radius,
        *generate_large_crime_records(spark, location=distant_location)
        .toArrow()
        .to_pylist(),
    ]
    searches = [search(), search(), search(gender="Female")]
    write_extract(
        tmp_path,
        crimes=crimes,
        stop_searches=searches,
        search_targets=targets(("Flares", "disorder")),
    )
    with shuffling_at_most(spark, times=0.2):
        assert collect_sorted_rows(
            linked_search_effectiveness(spark, str(tmp_path))
        ) == [("Flares", 2, 2, 1, 0.5)]
