"""Queries that run the operators over the full tables in a corpus folder. Large outputs are reported as digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.llm import (
    bpe,
    jaccard,
    language,
    neighbours,
    packing,
    repeats,
    toxicity,
    warc,
)
from beatledger.llm.corpus import in_fold, read_table
from beatledger.sources.scratch import materialise, create_scratch_folder

SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th vector, after quantising to steps of 1/1024."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", neighbours.quantise(F.col("embedding"), 1_024).alias("embedding")
    )
    return neighbours.top_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, k=10
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the pages to WARC files in a scratch folder, read them back and summarise each page's record."""
    archive_dir = str(create_scratch_folder(spark, "archives"))
    warc.write_warc(read_table(spark, corpus_dir, "pages"), archive_dir)
    records = warc.read_warc(spark, archive_dir).select(
        F.col("headers")[warc.PAGE_ID_HEADER].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return warc.resolve_revisits(
        materialise(records), "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 400-byte substring that occurs more than once.

    ``n_repeated`` counts the bytes in repeats of at least 200 bytes, including those too short to be removed.
    """
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    deduplicated = repeats.remove_repeats(documents, min_bytes=400, mark_shorter=True)
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(repeated, 0L, (total, span) -> total + span.end - span.start) AS n_repeated",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted with one fifth of the documents held out."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(0, 5)
    lexicon = toxicity.fit_lexicon(
        documents, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(documents.select("doc_id", "text"), lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token training sequences and return the position of each piece."""
    pieces = packing.split_documents(
        read_table(spark, corpus_dir, "documents"), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents using a 90% Jaccard similarity threshold on three-word shingles."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return jaccard.jaccard_join(documents, words=3, percent=90).drop("text")


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe.round_trip(read_table(spark, corpus_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's primary language using a model fitted with one quarter of the documents held out."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(2, 4)
    model = language.fit_languages(documents.filter(~held_out))
    return language.identify_languages(
        documents.select("doc_id", "text"), model
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.size("lang_spans").alias("n_spans"),
    )
