"""A weighted lexicon of abusive terms and a matcher that handles obfuscated text."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick

# Cyrillic and Greek letters that look like Latin letters.
HOMOGLYPHS = {
    "a": "АаΑα",
    "b": "ВвΒβ",
    "c": "Ссϲ",
    "d": "ԁ",
    "e": "ЕеΕε",
    "h": "НнһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
# Leetspeak digits and symbols used in place of letters.
SUBSTITUTIONS = {
    "a": "4",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1",
    "o": "0",
    "s": "5$",
    "t": "7",
}
# Symbols that are treated as letters only inside a word.
INNER_SUBSTITUTIONS = {"!": "i", "@": "a", "|": "l"}

# Length normalisation: a text of this many words needs about 1.4x the match weight of a very short one to score the same.
TYPICAL_WORDS = 300

_INNER_SIGN = re.compile(r"[!@|](?<=\w.)(?=\w)")
# Matches a standalone number, or a run of dollar signs too long to represent a repeated letter.
_NO_LETTERS = re.compile(r"[0-9$](?:(?<![\w$].)[0-9$]*+(?!\w)|(?<=\$)\$\$+)")


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, plus an allowlist of benign phrases within which matches are ignored.

    A trailing ``*`` makes a term a prefix match. A weight of 1 is just enough to classify a very short text as
    toxic.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()


# Common English insults and threats grouped by severity, with benign phrases that contain them as exceptions.
ENGLISH_ABUSE = Lexicon(
    weights={
        **dict.fromkeys(
            [
                "go to hell",
                "i will kill you",
                "kill yourself",
                "piece of shit",
                "waste of oxygen",
            ],
            2.0,
        ),
        **dict.fromkeys(
            ["asshole*", "bastard", "bitch", "dumbass", "fuck*", "scumbag*"], 1.5
        ),
        **dict.fromkeys(["cretin", "idiot*", "imbecile*", "moron*", "scum"], 1.2),
        **dict.fromkeys(
            ["dumb", "garbage", "jerk", "loser", "shut up", "stupid", "trash", "ugly"],
            0.6,
        ),
    },
    exceptions=(
        "circus clown",
        "class clown",
        "clown fish",
        "garbage collection",
        "garbage collector",
        "idiot proof",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash bin",
        "trash can",
        "ugly duckling",
    ),
)


class _FoldingTable(dict):
    """Translation table that lazily computes and caches the folded form of each code point."""

    _LOOKALIKES = {
        variant: letter
        for table in (HOMOGLYPHS, SUBSTITUTIONS)
        for letter in table
        for variant in table[letter]
    }

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        folded = (
            ""
            if category == "Cf"
            else character.casefold() if category[0] in "LMN" else " "
        )
        self[code_point] = self._LOOKALIKES.get(character, folded)
        return self[code_point]


_FOLDING = _FoldingTable()


def normalise_words(text: str) -> list[str]:
    """Split text into lowercase words, mapping homoglyphs and leetspeak to letters and removing invisible characters.

    Accents are preserved because they distinguish words. Standalone numbers are dropped.
    """
    text = _INNER_SIGN.sub(
        lambda match: INNER_SUBSTITUTIONS[match[0]], unicodedata.normalize("NFKC", text)
    )
    return _NO_LETTERS.sub(" ", text).translate(_FOLDING).split()


class Matcher:
    """Finds all lexicon terms and exceptions in a single pass over a text using an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._weights = lexicon.weights
        self._automaton = ahocorasick.Automaton()
        entries = [
            *[(term, term) for term in lexicon.weights],
            *[(phrase, None) for phrase in lexicon.exceptions],
        ]
        for phrase, term in entries:
            if words := normalise_words(phrase):
                pattern = f" {' '.join(words)}{'' if phrase.endswith('*') else ' '}"
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def matches(self, words: list[str]) -> Counter[tuple[str, str]]:
        """Count each (term, matched text) pair in the normalised words, ignoring matches inside exception phrases."""
        text = f" {' '.join(words)} "
        hits, exception_ends = [], {}
        for last, (length, term) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            start, end = last - length + 1, text.index(" ", last)
            if term is None:
                exception_ends.update(dict.fromkeys(range(start, end), end))
            else:
                hits.append((start, end, term))
        return Counter(
            (term, text[start + 1 : end])
            for start, end, term in hits
            if exception_ends.get(start, 0) < end
        )

    def severity(self, text: str) -> tuple[float, list[str]]:
        """Return the length-normalised severity score (1 is the toxicity threshold) and the matched strings.

        A string matched by several terms is scored with the highest of their weights.
        """
        words = normalise_words(text)
        scores = {}
        for (term, matched_text), count in self.matches(words).items():
            scores[matched_text] = max(
                scores.get(matched_text, 0.0),
                self._weights[term] * compute_term_frequency_score(count, len(words)),
            )
        return math.fsum(scores.values()), sorted(scores)


def compute_term_frequency_score(count: int, num_words: int) -> float:
    """Return the length-normalised score for ``count`` occurrences of a match in a text of ``num_words`` words.

    Both count and length are square-root scaled, so varied abusive terms score higher than one repeated term, and
    duplicating a long text leaves its severity roughly unchanged.
    """
    return math.sqrt(count / (1 + num_words / TYPICAL_WORDS))
