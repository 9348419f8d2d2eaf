"""Span-level language identification for mixed-language text.

A word is a run of letters in a single script. The script restricts the candidates to the languages that use it,
and a naive Bayes model over character n-grams scores them. Viterbi decoding then finds the highest-scoring label
sequence across all words, with a penalty for each language switch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.llm.corpus import to_valid_text
from beatledger.llm.tasks import (
    SLICE_BYTES,
    Columns,
    add_columns,
    buffer_to_binary_array,
    binary_array_to_buffer,
    map_batches,
    lengths_to_offsets,
)
from beatledger.session import get_cluster_parallelism

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unicode ranges of the major scripts. All other letters fall into one catch-all script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0000, 0x036F),
        (0x1E00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_NUM_SCRIPTS = _OTHER_SCRIPT + 1
_CODE_POINT_LIMIT = 0x34000
_MIN_SCRIPT_SHARE = 0.01

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Probability mass spread uniformly over all n-grams, including unseen ones.
_SMOOTHING = 0.01
# Maximum cost per letter for a language that uses the letter's script. Other languages incur twice this cost.
_MAX_COST_PER_LETTER = 1.5
_WORDS_PER_STRETCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language identification model. Every array has one column per language.

    Attributes:
        languages: language labels, most frequent first.
        log_priors: log prior of each language, based on document counts.
        log_likelihoods: log likelihood of each hashed n-gram in each language.
        scripts: boolean mask of the scripts each language uses.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    scripts: np.ndarray


class _Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        offsets: index of each text's first word, followed by the total word count.
        starts: start position of each word within its text.
        kinds: index of each word in the dictionary of distinct words.
        letters: concatenated lowercase code points of the distinct words.
        lengths: length of each distinct word.
        scripts: script of each distinct word.
    """

    offsets: np.ndarray
    starts: np.ndarray
    kinds: np.ndarray
    letters: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray


def fit_languages(
    labelled: DataFrame, documents_per_language: int = 5_000
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, skipping rows with no language or no letters.

    Languages with more than ``documents_per_language`` documents are downsampled to about that many by text
    hash. Duplicate texts count once. If no rows are usable, the model has no languages.
    """
    valid_docs = labelled.select(
        F.col("lang").cast("string"), to_valid_text().alias("text")
    )
    valid_docs = valid_docs.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    totals = valid_docs.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("count")
    )
    doc_counts = dict(totals.orderBy(F.desc("count"), "lang").take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = list(doc_counts)

    counts = np.zeros((_NUM_FEATURES + _NUM_SCRIPTS, len(languages)))
    if languages:
        language_index = (
            F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
        )
        indexed = valid_docs.select(language_index.alias("language"), "text")
        sample_fractions = F.lit(
            [documents_per_language / total for total in doc_counts.values()]
        )
        sample = indexed.filter(
            F.xxhash64("text") / 2.0**64 + 0.5 <= F.get(sample_fractions, "language")
        )
        sample = sample.distinct().repartition(
            get_cluster_parallelism(labelled.sparkSession), "language", "text"
        )
        partial_counts = map_batches(
            sample, _count_features, "feature int, language int, count long"
        )
        feature, language, count = (
            partial_counts.groupBy("feature", "language").sum("count").toArrow().columns
        )
        counts[feature.to_numpy(), language.to_numpy()] = count.to_numpy()

    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [_NUM_FEATURES])
    )
    log_likelihoods = np.log(
        (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _NUM_FEATURES
    ).astype(np.float32)
    log_priors = np.log(
        [total / sum(doc_counts.values()) for total in doc_counts.values()]
    ).astype(np.float32)
    return LanguageModel(
        languages, log_priors, log_likelihoods, script_freqs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Predict the languages of each row from its full ``text``; no other column is used.

    Adds ``lang_spans`` (``start``, exclusive ``end`` and ``lang``, in code points, covering the text), ``lang_pred``
    (the language with the most letters; ties go to the more common one) and ``lang_score``: the fraction of letters
    labelled with that language and written in one of its scripts, multiplied by the model's confidence in them.

    A text that is null or has no letters is labelled ``und`` with score 0 and no spans, as is every text if the
    model has no languages. Rows are processed independently. Other columns pass through unless they collide with
    an output column.
    """
    schema = "lang_pred string, lang_score double, lang_spans array<struct<start: int, end: int, lang: string>>"
    # Every word has a score for every language, so more languages need smaller slices.
    slice_bytes = SLICE_BYTES // max(len(model.languages), 4)
    predict = partial(_identify, model=model, penalty=switch_penalty)
    return add_columns(documents, to_valid_text(), lambda: predict, schema, slice_bytes)


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, initial: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best-path label for each row of ``scores``, with sequences delimited by ``offsets``."""
    path_scores = _compute_path_scores(scores, offsets, initial, penalty)
    labels = path_scores.argmax(axis=1)
    # When backtracking, keep the current label until its score trails the best by more than the penalty.
    should_switch = (
        path_scores < np.take_along_axis(path_scores, labels[:, None], axis=1) - penalty
    )
    last_switch = np.maximum.accumulate(
        np.where(should_switch, np.arange(len(labels), dtype=np.int32)[:, None], -1)
    )
    for start, last in zip(offsets, offsets[1:] - 1):
        while last >= start:
            switch_index = max(last_switch[last, labels[last]], start - 1)
            labels[switch_index + 1 : last] = labels[last]
            last = switch_index
    return labels


def _compute_path_scores(
    scores: np.ndarray, offsets: np.ndarray, initial: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute the best path score for each row and label, up to a per-row constant.

    Sequences are split into chunks that advance in lockstep, each from an estimate of its entry scores. Chunks
    whose estimate was wrong are recomputed until convergence. The effect of the entry scores fades quickly, so two
    passes are typical.
    """

    def apply_transition(step_scores: np.ndarray) -> np.ndarray:
        return np.maximum(
            step_scores - step_scores.max(axis=1, keepdims=True), -penalty
        )

    chunk_starts = np.union1d(offsets, np.arange(0, len(scores), _WORDS_PER_STRETCH))[
        :-1
    ]
    lengths = np.diff(chunk_starts, append=len(scores))
    is_continuation = ~np.isin(chunk_starts, offsets)
    path_scores = np.empty_like(scores)
    entry_scores = np.tile(initial, (len(chunk_starts), 1))
    stale = np.arange(len(chunk_starts))
    while len(stale):
        stale = stale[np.argsort(-lengths[stale])]
        starts = chunk_starts[stale]
        prev_scores = entry_scores[stale]
        for step, num_active in enumerate(
            len(stale) - np.cumsum(np.bincount(lengths[stale]))[:-1]
        ):
            rows = starts[:num_active] + step
            path_scores[rows] = step_scores = prev_scores[:num_active] + scores[rows]
            prev_scores = apply_transition(step_scores)
        estimates = entry_scores
        entry_scores = np.where(
            is_continuation[:, None],
            apply_transition(path_scores[chunk_starts - 1]),
            initial,
        )
        stale = np.flatnonzero((estimates != entry_scores).any(axis=1))
    return path_scores


def _identify(column: pa.Array, model: LanguageModel, penalty: float) -> Columns:
    texts = [
        text if model.languages and any(map(str.isalpha, text)) else ""
        for text in column.to_pylist()
    ]
    if not any(texts):
        return [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
    words = _split_words(texts)
    scores = _word_scores(words, model)[words.kinds]
    labels = viterbi(scores, words.offsets, model.log_priors, penalty)

    span_starts = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.offsets)[:-1]
    lengths = words.lengths[words.kinds]
    letter_counts = np.add.reduceat(lengths, span_starts)
    in_script_counts = np.add.reduceat(
        lengths * model.scripts[words.scripts[words.kinds], labels], span_starts
    )
    span_scores = np.add.reduceat(scores, span_starts, dtype=float)

    rows = []
    span_offsets = np.searchsorted(span_starts, words.offsets)
    for text, span_slice in zip(texts, map(slice, span_offsets, span_offsets[1:])):
        if not text:
            rows.append((UNDETERMINED, 0.0, []))
            continue
        span_labels = labels[span_starts[span_slice]]
        top_label = np.bincount(span_labels, letter_counts[span_slice]).argmax()
        logits = (
            span_scores[span_slice][span_labels == top_label].sum(axis=0)
            + model.log_priors
        )
        confidence = np.exp(logits[top_label] - np.logaddexp.reduce(logits))
        coverage = (
            in_script_counts[span_slice][span_labels == top_label].sum()
            / letter_counts[span_slice].sum()
        )
        boundaries = [0, *words.starts[span_starts[span_slice][1:]].tolist(), len(text)]
        spans = [
            (start, end, model.languages[label])
            for start, end, label in zip(boundaries, boundaries[1:], span_labels)
        ]
        rows.append((model.languages[top_label], coverage * confidence, spans))
    return zip(*rows)


def _word_scores(words: _Words, model: LanguageModel) -> np.ndarray:
    """Score each distinct word in each language by log likelihood relative to its best candidate language."""
    scores = np.zeros((len(words.lengths), len(model.languages)), np.float32)
    for features, in_word, word_starts in _hash_ngrams(words):
        scores += np.add.reduceat(
            model.log_likelihoods.take(features, axis=0) * in_word[:, None], word_starts
        )
    candidates = model.scripts[words.scripts]
    best = scores.max(axis=1, keepdims=True, where=candidates, initial=scores.min())
    floor = (-_MAX_COST_PER_LETTER * words.lengths[:, None]).astype(np.float32)
    # Every letter appears in n-grams of each length, so average the scores across lengths.
    return np.where(
        candidates, np.maximum((scores - best) / _MAX_NGRAM_LENGTH, floor), 2 * floor
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count hashed n-grams per language. Features from ``_NUM_FEATURES`` onwards hold letter counts per script."""
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            words = _split_words(
                batch["text"].filter(pc.equal(batch["language"], language)).to_pylist()
            )
            word_counts = np.bincount(words.kinds)
            weights = np.append(np.repeat(word_counts, words.lengths + 1), 0)
            ngram_counts = sum(
                np.bincount(features, weights * in_word, _NUM_FEATURES)
                for features, in_word, _ in _hash_ngrams(words)
            )
            counts = np.append(
                ngram_counts,
                np.bincount(words.scripts, word_counts * words.lengths, _NUM_SCRIPTS),
            ).astype(np.int64)
            feature_ids = np.flatnonzero(counts)
            yield feature_ids, np.full(len(feature_ids), language), counts[feature_ids]


def _hash_ngrams(words: _Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash the n-grams of the distinct words, concatenated with boundary markers around each word.

    For each n-gram length, yields the feature id at each position, a mask of the n-grams that lie within one word,
    and the start position of each word.
    """
    offsets = lengths_to_offsets(words.lengths)
    delimited = np.insert(words.letters, offsets, 0)
    padded = np.append(delimited, np.zeros(_MAX_NGRAM_LENGTH, np.uint32))
    word_starts = offsets[:-1] + np.arange(len(words.lengths))
    hashes = np.ones(len(delimited), np.uint32)
    in_word = np.arange(len(delimited)) < len(delimited) - 1
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes * _HASH_FACTOR + padded[shift : shift + len(delimited)]
        ) * _HASH_FACTOR
        if shift > 1:
            in_word = in_word & (padded[shift - 1 : shift - 1 + len(delimited)] != 0)
        yield hashes >> np.uint32(32 - _FEATURE_BITS), in_word, word_starts


def _split_words(texts: list[str]) -> _Words:
    script_table, lowercase_table = _character_tables()
    code_points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
    scripts = script_table.take(code_points, mode="clip")
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    is_word = scripts[boundaries[:-1]] != _NO_LETTER
    starts = boundaries[:-1][is_word]
    lengths = np.diff(boundaries)[is_word]

    encoded = buffer_to_binary_array(
        lowercase_table[code_points[scripts != _NO_LETTER]],
        lengths_to_offsets(lengths) * 4,
    ).dictionary_encode()
    letters, letter_offsets = binary_array_to_buffer(encoded.dictionary)
    letters = letters.view(np.uint32)
    letter_offsets = letter_offsets // 4
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    offsets = np.searchsorted(starts, text_starts)
    starts -= np.repeat(text_starts[:-1], np.diff(offsets))
    word_scripts = script_table[letters[letter_offsets[:-1]]]
    return _Words(
        offsets,
        starts,
        encoded.indices.to_numpy(),
        letters,
        np.diff(letter_offsets),
        word_scripts,
    )


@lru_cache(maxsize=1)
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build script and lowercase lookup tables indexed by code point. Combining marks are treated as letters."""
    characters = [chr(code_point) for code_point in range(_CODE_POINT_LIMIT)]
    scripts = np.full(_CODE_POINT_LIMIT, _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    scripts[
        [unicodedata.category(character)[0] not in "LM" for character in characters]
    ] = _NO_LETTER
    return scripts, np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
