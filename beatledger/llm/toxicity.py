"""Score document toxicity with a weighted lexicon, and extend the lexicon from labelled documents."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.llm.corpus import to_valid_text
from beatledger.llm.lexicon import (
    ENGLISH_ABUSE,
    Lexicon,
    Matcher,
    normalise_words,
    compute_term_frequency_score,
)
from beatledger.llm.staging import staging
from beatledger.llm.tasks import Columns, add_columns, map_batches, map_rows, iter_rows

# Maps each term to its severity per (document, matched text) pair.
Evidence = dict[str, dict[tuple[int, str], float]]

THRESHOLD = 0.5

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 64
_MAX_CANDIDATES = 20_000
_MATCHES_PER_DOCUMENT = 64
_MIN_DOCUMENTS = 2
_MIN_PRECISION = 0.8
# A learned weight is this value times the term's precision, smoothed with a pseudocount of clean documents.
_FULL_WEIGHT = 1.2
_CLEAN_PSEUDOCOUNT = 2
# A toxic document is fully covered once the selected terms give it this severity.
_EXPLAINED_THRESHOLD = 2.5


def score_toxicity(documents: DataFrame, lexicon: Lexicon = ENGLISH_ABUSE) -> DataFrame:
    """Score each document's toxicity from its full ``text``; no other column is used.

    Adds ``toxicity`` (0 to 1; toxic at or above ``THRESHOLD``) and ``toxic_terms``, a sorted list of the matched
    text. Null or empty text scores 0. Rows are scored independently, so duplicates are retained and empty input
    gives empty output. Other columns are preserved unless they share a name with an output column.
    """

    def create_scorer():
        matcher = Matcher(lexicon)

        def score_batch(texts: pa.Array) -> Columns:
            severities, matched_terms = zip(*map(matcher.severity, texts.to_pylist()))
            return [
                1 - (1 - THRESHOLD) ** severity**2 for severity in severities
            ], matched_terms

        return score_batch

    return add_columns(
        documents,
        to_valid_text(),
        create_scorer,
        "toxicity double, toxic_terms array<string>",
    )


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base: Lexicon = ENGLISH_ABUSE,
    max_documents: int = 30_000,
) -> Lexicon:
    """Extend a lexicon with words and stems that predict a ``toxic`` label of 1.

    Trains on at most ``max_documents`` labelled documents, sampled by a hash of ``doc_id``. Null ids and labels
    are ignored, a document with conflicting labels counts as toxic, and identical texts are deduplicated. Returns
    ``base`` unchanged unless the sample contains both toxic and clean documents.

    Candidates are terms that occur almost exclusively in toxic documents. This includes every rare word of a toxic
    text with near-duplicates, so a candidate is selected only if it covers documents that better candidates do not.
    """
    any_toxic = F.max(F.col("toxic").cast("int") == 1).alias("toxic")
    doc_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(any_toxic)
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    texts = documents.select("doc_id", to_valid_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with staging(documents.sparkSession) as store:
        sample = store(texts.groupBy("text").agg(any_toxic))
        if sample.select("toxic").distinct().count() < 2:
            return base
        weights = _candidate_weights(sample)
        evidence = _collect_term_matches(
            sample.filter("toxic"), Lexicon(weights, base.exceptions)
        )
    return Lexicon(
        {**base.weights, **{term: weights[term] for term in _choose_terms(evidence)}},
        base.exceptions,
    )


def _candidate_weights(sample: DataFrame) -> dict[str, float]:
    """Return the weights of the candidate terms, ordered by descending toxic document count."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            doc_counts, toxic_counts = Counter(), Counter()
            for text, is_toxic in iter_rows(batch):
                words = {
                    word
                    for word in set(normalise_words(text))
                    if len(word) <= _MAX_TERM_LENGTH
                }
                terms = words | {
                    word[:length] + "*"
                    for length in _STEM_LENGTHS
                    for word in words
                    if len(word) >= length
                }
                doc_counts.update(terms)
                toxic_counts.update(terms if is_toxic else ())
            yield list(doc_counts), list(doc_counts.values()), [
                toxic_counts.get(term, 0) for term in doc_counts
            ]

    counts = map_batches(sample, count_terms, "term string, documents int, toxic int")
    totals = counts.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )
    candidates = totals.filter(
        (F.col("toxic") >= _MIN_DOCUMENTS)
        & (F.col("toxic") >= _MIN_PRECISION * F.col("documents"))
    )
    top_candidates = candidates.orderBy(F.desc("toxic"), "term").take(_MAX_CANDIDATES)
    return {
        term: _FULL_WEIGHT * num_toxic / (num_docs + _CLEAN_PSEUDOCOUNT)
        for term, num_docs, num_toxic in top_candidates
    }


def _collect_term_matches(toxic_texts: DataFrame, candidates: Lexicon) -> Evidence:
    """Collect candidate matches in the toxic documents, keeping those of the top-ranked candidates per document."""

    def match_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        matcher = Matcher(candidates)
        term_ranks = {term: rank for rank, term in enumerate(candidates.weights)}
        for doc_hash, text in rows:
            words = normalise_words(text)
            matches = sorted(
                matcher.matches(words).items(), key=lambda item: term_ranks[item[0][0]]
            )
            for (term, matched_text), count in matches[:_MATCHES_PER_DOCUMENT]:
                yield term, doc_hash, matched_text, candidates.weights[
                    term
                ] * compute_term_frequency_score(count, len(words))

    schema = "term string, document long, wording string, severity double"
    term_matches = map_rows(
        toxic_texts.select(F.xxhash64("text"), "text"), match_terms, schema
    )
    evidence = defaultdict(dict)
    for term, doc_hash, matched_text, severity in sorted(term_matches.collect()):
        evidence[term][doc_hash, matched_text] = severity
    return evidence


def _choose_terms(evidence: Evidence) -> Iterator[str]:
    """Select terms by lazy greedy set cover, repeatedly taking the term with the largest marginal coverage gain."""
    coverage, seen_matches = Counter(), set()

    def compute_gains(term: str) -> Counter[int]:
        raw_gains = Counter()
        for (doc_hash, matched_text), severity in evidence[term].items():
            raw_gains[doc_hash] += (
                0 if (doc_hash, matched_text) in seen_matches else severity
            )
        return +Counter(
            {
                doc_hash: min(gain, _EXPLAINED_THRESHOLD - coverage[doc_hash])
                for doc_hash, gain in raw_gains.items()
            }
        )

    def compute_priority(term: str) -> tuple:
        # Break ties in favour of the most specific term, which is least likely to cause false positives.
        return -compute_gains(term).total(), term.endswith("*"), -len(term), term

    heap = sorted(map(compute_priority, evidence))
    while heap:
        # Gains never increase, so a term that still ranks first after its gain is recomputed is the best.
        priority = compute_priority(term := heapq.heappop(heap)[-1])
        if heap and priority > heap[0]:
            heapq.heappush(heap, priority)
        elif len(gains := compute_gains(term)) >= _MIN_DOCUMENTS:
            coverage.update(gains)
            seen_matches.update(evidence[term])
            yield term
