"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory used to fit the language and
toxicity filters. All stages but the last preserve the input columns, whatever their names. Only ``doc_id`` and
``text`` are inspected, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.llm import jaccard, language, packing, repeats, toxicity
from beatledger.llm.corpus import read_table
from beatledger.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS
from beatledger.sources.scratch import materialise

# Low enough that a text split evenly between three known languages still passes.
MIN_LANGUAGE_SCORE = 0.3
# About fifty three-letter words. Repeated passages longer than this are removed.
MIN_REPEAT_BYTES = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's languages.

    Null and empty texts are dropped. Rows are scored on text alone, so null IDs and duplicate rows are kept.
    """
    model = language.fit_languages(read_table(spark, sf_dir, "documents"))
    labelled_df = language.identify_languages(_nest_document(docs), model)
    return labelled_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        "document.*"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon extended from the corpus's labels.

    Rows are scored on text alone, so null and empty texts, null IDs and duplicate rows are kept.
    """
    lexicon = toxicity.fit_lexicon(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    scored_df = toxicity.score_toxicity(_nest_document(docs), lexicon)
    return scored_df.filter(F.col("toxicity") < toxicity.THRESHOLD).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linked by 80% Jaccard similarity on five-word shingles.

    A single row with the smallest ID is kept per cluster. Rows with a null ID or no words are always kept.
    """
    return jaccard.drop_near_duplicates(docs, words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents left blank as a result.

    Null and short texts are unchanged. IDs are ignored, so all copies of a duplicated row are removed.
    """
    deduplicated_df = repeats.remove_repeats(_nest_document(docs), MIN_REPEAT_BYTES)
    updated_doc = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.size("removed") == 0
    remaining_df = deduplicated_df.filter(
        is_unchanged | F.col("kept_text").rlike(r"\S")
    )
    return remaining_df.withColumn(
        "document", F.when(is_unchanged, F.col("document")).otherwise(updated_doc)
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and split the documents, then pack the pieces into sequences with their token IDs and checksums.

    A null or empty text yields only the end-of-document token. Duplicate rows and null IDs are packed as usual.
    """
    pieces_df = packing.split_documents(
        docs, SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).withColumn("ids_crc32", F.crc32("ids"))
    packed_df = packing.pack(pieces_df, SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet for the next."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialise(stage(spark, df, sf_dir))
    return df


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns and nest the full row in ``document`` to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
