"""Near-duplicate detection using an exact Jaccard similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from beatledger.llm.corpus import to_utf8_bytes, unique_column_name
from beatledger.llm.shingles import assign_candidate_regions, shingle_set
from beatledger.llm.staging import broadcast_if_small, staging
from beatledger.llm.tasks import Columns, add_columns, map_rows
from beatledger.llm.voronoi import MAX_TASK_SETS, join_regions
from beatledger.operators.components import connected_components
from beatledger.operators.joins import skew_aware_join
from beatledger.operators.ranking import first_per_key
from beatledger.sources.scratch import materialise

# Below this threshold, the boundary windows between Voronoi cells are wider than the cells themselves.
MIN_PERCENT = 70


def jaccard_join(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    max_task_sets: int = MAX_TASK_SETS,
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` %.

    Adds ``n_shingles``, ``n_links`` (the number of other documents linked to this one) and ``component_id`` (the
    smallest ``doc_id`` in its connected component). A text shorter than ``words`` words forms a single shingle, and
    long texts are not truncated. A text that is null or has no words gets no links. Empty input gives empty output.

    Rows sharing a ``doc_id`` are treated as one document with the links of all its texts. Rows with a null id are
    excluded from matching and get a null component. Other columns pass through unless they collide with an output
    column. ``max_task_sets`` limits the work per task and does not affect the result.
    """

    def count_shingles(texts: pa.Array) -> Columns:
        return [[len(shingle_set(text, words)) for text in texts.to_pylist()]]

    linked = _linked_documents(documents, words, percent, max_task_sets)
    doc_col, component_col, links_col = temp_cols = [
        unique_column_name(documents, name) for name in linked.columns
    ]
    with_counts = add_columns(
        documents, to_utf8_bytes(), lambda: count_shingles, "n_shingles long"
    )
    joined = with_counts.join(
        broadcast_if_small(linked.toDF(*temp_cols), linked.count()),
        F.col("doc_id") == F.col(doc_col),
        "left",
    )
    output_cols = {
        "component_id": F.coalesce(component_col, "doc_id"),
        "n_links": F.coalesce(links_col, F.lit(0)),
    }
    return joined.withColumns(output_cols).drop(*temp_cols)


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each ``jaccard_join`` component, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    linked = _linked_documents(documents, words, percent, MAX_TASK_SETS)
    duplicate_ids = (
        documents.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    doc_col, keep_col = temp_cols = [
        unique_column_name(documents, name) for name in ("doc", "stays")
    ]
    keep_flags = (
        linked.filter("doc != component")
        .selectExpr("doc", "false")
        .union(duplicate_ids.selectExpr("doc_id", "true"))
    )
    keep_flags = materialise(
        keep_flags.toDF(*temp_cols)
        .groupBy(doc_col)
        .agg(F.bool_and(keep_col).alias(keep_col))
    )

    flagged = documents.join(
        broadcast_if_small(keep_flags, keep_flags.count()),
        F.col("doc_id") == F.col(doc_col),
        "left",
    )
    deduplicated = flagged.filter(F.col(keep_col).isNull())
    if not keep_flags.filter(keep_col).isEmpty():
        deduplicated = deduplicated.union(
            first_per_key(
                flagged.filter(keep_col), ["doc_id"], [F.asc_nulls_last("text")]
            )
        )
    return deduplicated.drop(*temp_cols)


def _linked_documents(
    documents: DataFrame, words: int, percent: int, max_task_sets: int
) -> DataFrame:
    """Return each linked ``doc`` with its connected ``component`` and its number of ``links``."""
    if words < 1 or not MIN_PERCENT <= percent <= 100:
        raise ValueError(
            f"shingles need a word at least, and percent must be from {MIN_PERCENT} to 100"
        )

    def compute_shingle_sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, text, region in rows:
            if shingles := shingle_set(text, words).tobytes():
                yield doc, region, xxh3_128_digest(shingles), shingles

    texts = (
        documents.select(F.col("doc_id").cast("long"), to_utf8_bytes())
        .toDF("doc", "text")
        .filter("doc IS NOT NULL")
    )
    with staging(documents.sparkSession) as store:
        regions = assign_candidate_regions(texts, words, percent, store)
        candidates = texts.join(broadcast_if_small(regions, regions.count()), "doc")
        shingle_sets = store(
            map_rows(
                candidates,
                compute_shingle_sets,
                "doc long, region long, digest binary, shingles binary",
            )
        )

        # Documents with identical shingle sets are all linked, so only one representative per set is joined.
        doc_digests = shingle_sets.select("digest", "doc").distinct()
        digest_groups = store(
            doc_digests.groupBy("digest").agg(
                F.min("doc").alias("doc"), F.count("*").alias("copies")
            )
        )
        distinct_sets = (
            first_per_key(shingle_sets, ["digest"], ["doc"])
            .join(digest_groups.drop("doc"), "digest")
            .drop("digest")
        )
        matches = store(join_regions(distinct_sets, percent, store, max_task_sets))

        link_counts = digest_groups.join(
            matches.groupBy("doc").agg(F.sum("links").alias("links")), "doc", "left"
        )
        link_counts = link_counts.selectExpr(
            "digest", "doc AS root", "coalesce(links, 0) + copies - 1 AS links"
        )
        members = store(
            skew_aware_join(
                shingle_sets.select("digest", "doc"), link_counts, ["digest"]
            ).drop("digest")
        )
        components = connected_components(
            members.unionByName(matches).select("doc", "root")
        ).toDF("doc", "component")
        return materialise(
            components.join(
                members.groupBy("doc").agg(F.max("links").alias("links")), "doc"
            )
        )
