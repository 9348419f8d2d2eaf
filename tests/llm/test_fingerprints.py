"""Test fingerprint diffs against the exact set difference of paragraphs."""

import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from beatledger.llm import fingerprints
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    split_paragraphs,
    generate_text,
    add_conflicting_columns,
)
from tests.samples import create_df

VERSIONS_SCHEMA = "old string, new string"


def digests(text: str | None) -> set[int]:
    return {
        xxh64_intdigest(paragraph.encode(), seed=42) >> 1
        for paragraph in split_paragraphs(text or "")
    }


@pytest.fixture
def paragraphs(draw) -> list[str]:
    return [generate_text(draw, 4) for _ in range(6_000)]


def test_peeling_recovers_exact_paragraph_diff(spark, draw, paragraphs):
    def generate_version(size: int) -> str:
        return "\n".join(draw.choices(paragraphs[: 2 * size], k=size))

    pairs = [
        (generate_version(size), generate_version(size))
        for size in [*range(1, 60), 3_000]
    ]
    pairs += [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        (None, None),
        ("a\r\nb \n\na", " b\na"),
        (generate_version(500), None),
    ]
    diff_rows = fingerprints.compare_versions(
        create_df(spark, VERSIONS_SCHEMA, pairs), "old", {"new": "new"}
    ).collect()

    assert len(diff_rows) == len(pairs)
    for row in diff_rows:
        old, new = digests(row.old), digests(row.new)
        assert (row.new_changes.removed, row.new_changes.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.new_changes.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.fingerprint == row.new_fingerprint) == (old == new)
        assert len(row.fingerprint) < 1_000
    assert {row.new_changes.table_width for row in diff_rows} >= {8, 32, 2_048}


def test_splits_long_lines_at_sentence_boundaries(spark, paragraphs):
    texts = [
        f"  {char * size}{punct} b{punct}{punct} c "
        for char in "a🙂"
        for size in range(297, 303)
        for punct in ".。,"
    ]
    texts += ["é🙂" * 100_000, "." * 1_000, "? ".join(paragraphs)]
    texts_df = create_df(spark, "text string", zip(texts))
    for text, actual_digests in texts_df.select(
        "text", fingerprints.paragraph_digests(F.col("text"))
    ).collect():
        assert set(actual_digests) == digests(text)


def test_edit_to_single_line_text_changes_few_paragraphs(spark, draw, paragraphs):
    line = ". ".join(paragraphs)
    versions_df = create_df(
        spark,
        VERSIONS_SCHEMA,
        [(line, apply_random_edits(draw, line, 1)) for _ in range(21)],
    )
    diff_df = fingerprints.compare_versions(versions_df, "old", {"new": "new"})
    assert diff_df.agg(F.median("new_changes.likeness")).first()[0] > 0.95


def test_stored_fingerprints_resolve_small_diffs_and_flag_large_diffs_as_incomplete(
    spark, paragraphs
):
    full_text = "\n".join(paragraphs)
    versions_df = create_df(
        spark,
        VERSIONS_SCHEMA,
        [
            (full_text, "\n".join([*paragraphs[num_removed:], "added"]))
            for num_removed in (2, 200)
        ],
    )
    fingerprints_df = versions_df.select(
        *[fingerprints.fingerprint(F.col(name)).alias(name) for name in ("old", "new")]
    )
    (small_diff,), (large_diff,) = fingerprints_df.select(
        fingerprints.subtract_fingerprints(F.col("old"), F.col("new"))
    ).collect()

    assert (small_diff.complete, large_diff.complete) == (True, False)
    assert (set(small_diff.removed), set(small_diff.added)) == (
        digests("\n".join(paragraphs[:2])),
        digests("added"),
    )


def test_compare_versions_avoids_python_udfs_and_shuffles_and_preserves_other_columns(
    spark, capsys
):
    versions_df = add_conflicting_columns(
        spark.range(2).selectExpr("'a' AS old", "string(id) AS new"),
        "row",
        "text0",
        "fingerprint",
    )
    diff_df = fingerprints.compare_versions(versions_df, "old", {"new": "new"})
    diff_df.explain()

    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert diff_df.columns == [
        "old",
        "new",
        "row",
        "text0",
        "fingerprint",
        "new_fingerprint",
        "new_changes",
    ]
    assert (
        collect_sorted_rows(diff_df, "row", "text0", "new_changes.likeness")
        == [("row", "text0", 0.0)] * 2
    )
    assert fingerprints.compare_versions(versions_df.limit(0), "old", {}).isEmpty()
