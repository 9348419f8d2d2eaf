"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from beatledger.llm import queries, voronoi
from beatledger.llm.jaccard import drop_near_duplicates, jaccard_join
from beatledger.llm.shingles import part_signatures, shingle_set
from beatledger.sources.scratch import materialise
from beatledger.sql_specs import build_sql_spec
from tests.comparison import Result, assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)
from tests.samples import create_df


def find_similar_pairs(
    texts: list[str], width: int, percent: int
) -> list[tuple[int, int]]:
    tokenized = [text.split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def compute_components_and_degrees(
    num_docs: int, pairs: list[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    components = list(range(num_docs))
    for pair in pairs:
        low, high = sorted(components[doc] for doc in pair)
        components = [
            low if component == high else component for component in components
        ]
    return [
        (doc, components[doc], sum(doc in pair for pair in pairs))
        for doc in range(num_docs)
    ]


@pytest.fixture
def texts(draw) -> list[str]:
    """A chain of edits that fully rewrites a text, a cluster of near-duplicates, and very short texts."""
    edit_chain = [generate_text(draw, 130)]
    original = generate_text(draw, 66)
    for _ in range(300):
        edit_chain.append(
            apply_random_edits(draw, edit_chain[-1], draw.choice([1, 1, 1, 2, 3]))
        )
    near_duplicates = [
        apply_random_edits(draw, original, draw.randint(0, 3)) for _ in range(150)
    ]
    short_texts = [
        generate_text(draw, draw.randint(0, 12), "a").replace("aaa", "")
        for _ in range(100)
    ]
    return draw.sample(edit_chain + near_duplicates + short_texts, k=551)


@pytest.fixture
def scattered(draw) -> list[str]:
    """Heavily edited copies of one text that fall in each other's Voronoi cell windows. Some have a near-duplicate."""
    original = generate_text(draw, 200)
    copies = [apply_random_edits(draw, original, 18) for _ in range(150)]
    return copies + [apply_random_edits(draw, copy, 2) for copy in copies[:30]]


def test_query_matches_sql_spec(spark, corpus):
    actual = Result.of(queries.near_duplicate_groups(spark, str(corpus)))
    assert_matches_sql(actual, corpus, build_sql_spec("near_duplicate_groups"))


@pytest.mark.parametrize("percent", [70, 80, 90, 100])
def test_similar_sets_share_a_signature_after_pruning(texts, percent):
    def get_retained_signatures(text: str) -> set[int]:
        partitionings = part_signatures(shingle_set(text.encode(), 2), percent)
        return {
            part
            for parts, num_prunable in partitionings
            for part in sorted(parts.tolist())[: len(parts) - num_prunable]
        }

    signatures = [get_retained_signatures(text) for text in texts]
    pairs = find_similar_pairs(texts, 2, percent)
    assert pairs and all(
        signatures[left_id] & signatures[right_id] for left_id, right_id in pairs
    )


def test_windows_replicate_only_boundary_sets_and_count_each_pair_once(texts):
    shingle_sets = {
        doc: shingle_set(text.encode(), 2)
        for doc, text in enumerate(texts)
        if text.split()
    }
    members = [
        voronoi.Member(doc, 1, len(shingles), 0, shingles)
        for doc, shingles in shingle_sets.items()
    ]
    cells = voronoi.split(members, voronoi.choose_pivots(members[:32], 90), 90, level=0)
    assert max(map(len, cells)) < len(members) / 2 and len(members) < sum(
        map(len, cells)
    ) < 2 * len(members)
    assert sum(links for _, _, links in voronoi.join_members(members, 90)) == 2 * len(
        find_similar_pairs(texts, 2, 90)
    )


@pytest.mark.parametrize(
    "width, percent, max_task_sets", [(3, 90, 2_048), (3, 90, 40), (5, 80, 40)]
)
def test_splitting_and_tiling_regions_across_tasks_preserves_all_pairs(
    spark, texts, width, percent, max_task_sets
):
    joined_df = jaccard_join(documents(spark, texts), width, percent, max_task_sets)
    expected = compute_components_and_degrees(
        len(texts), find_similar_pairs(texts, width, percent)
    )
    assert (
        collect_sorted_rows(joined_df, "doc_id", "component_id", "n_links") == expected
    )


def test_sparse_cluster_has_bounded_replication_within_a_task(scattered, monkeypatch):
    original_compare = voronoi._compare
    batch_sizes = []

    def compare_spy(members, percent):
        batch_sizes.append(len(members))
        assert sum(batch_sizes) <= 2 * len(scattered)
        return original_compare(members, percent)

    monkeypatch.setattr(voronoi, "_compare", compare_spy)
    shingle_sets = [shingle_set(text.encode(), 3) for text in scattered]
    members = [
        voronoi.Member(doc, 1, len(shingles), 0, shingles)
        for doc, shingles in enumerate(shingle_sets)
    ]
    assert sum(links for _, _, links in voronoi.join_members(members, 90)) == 2 * len(
        find_similar_pairs(scattered, 3, 90)
    )


def test_oversized_sparse_cluster_is_tiled_with_bounded_replication(spark, scattered):
    def materialise_and_check_size(df):
        materialised_df = materialise(df)
        assert materialised_df.count() <= 2 * len(scattered)
        return materialised_df

    rows = [
        (doc, 0, 1, shingle_set(text.encode(), 3).tobytes())
        for doc, text in enumerate(scattered)
    ]
    region_df = create_df(
        spark, "doc long, region long, copies long, shingles binary", rows
    )
    result_df = voronoi.join_regions(
        region_df, 90, materialise_and_check_size, max_task_sets=40
    )
    expected = Counter(
        doc for pair in find_similar_pairs(scattered, 3, 90) for doc in pair
    )
    assert (
        expected
        and dict(collect_sorted_rows(result_df.groupBy("doc").sum("links"))) == expected
    )


def test_skewed_near_duplicate_cluster_is_linked_without_pairwise_comparison(
    spark, draw
):
    unique_text_expr = (
        "array_join(transform(sequence(1, 9), n -> hex(xxhash64(id, n))), ' ')"
    )
    text_expr = f"if(id % 3 = 0, concat('{generate_text(draw, 50)} ', id), {unique_text_expr}) AS text"
    joined_df = jaccard_join(
        spark.range(60_000).selectExpr("id AS doc_id", text_expr),
        3,
        90,
        max_task_sets=200,
    )
    counts_df = joined_df.groupBy(F.col("component_id") == 0, "n_links").count()
    assert collect_sorted_rows(counts_df) == [
        (False, 0, 40_000),
        (True, 19_999, 20_000),
    ]


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(spark):
    rows = [
        (5, "a b c d"),
        (4, "A b\tc d e"),
        (3, "a b c d e f g"),
        (7, "z"),
        (7, "y"),
        (7, "y"),
    ]
    rows += [(8, "Z"), (None, "z"), (9, None), (10, None), (11, "É"), (12, "é")]
    df = add_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows),
        "doc",
        "links",
        "stays",
        "n_links",
    )

    assert collect_sorted_rows(
        jaccard_join(df, 1, 80), "doc_id", "n_shingles", "component_id", "n_links"
    ) == [
        (None, 1, None, 0),
        (3, 7, 3, 0),
        (4, 5, 4, 1),
        (5, 4, 4, 1),
        *[(7, 1, 7, 1)] * 3,
        (8, 1, 7, 1),
        (9, 0, 9, 0),
        (10, 0, 10, 0),
        (11, 1, 11, 0),
        (12, 1, 12, 0),
    ]
    deduplicated_df = drop_near_duplicates(df, 1, 80)
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        df.filter("doc_id IS NULL OR doc_id NOT IN (5, 7, 8) OR text = 'y'").distinct()
    )


def test_rejects_unsupported_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard_join(documents(spark, []), percent=50)
