"""Score toxicity using a weighted lexicon and Aho-Corasick matching."""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.columns import map_text_columns
from blotter.llm.folding import TextNormalizer

STEM_WILDCARD = "*"

# Longer texts get more matches by chance, so term frequencies are divided by a power of the length.
_REFERENCE_WORD_COUNT = 500
_LENGTH_EXPONENT = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Term ``weights`` and an allowlist of ``exceptions`` inside which matches are ignored.

    Entries in both are whole words or phrases. A trailing ``*`` matches any suffix of the last
    word. Weights are log odds added to ``bias``, the log odds of a text with no matches.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    bias: float = -3.0


class LexiconMatcher:
    """Finds all lexicon terms in a single pass over normalized text."""

    def __init__(self, lexicon: Lexicon, normalizer: TextNormalizer):
        self._automaton = ahocorasick.Automaton()
        entries = {term: term for term in lexicon.weights} | dict.fromkeys(
            lexicon.exceptions
        )
        for entry, term in entries.items():
            pattern = (
                normalizer(entry).rstrip()
                if entry.endswith(STEM_WILDCARD)
                else normalizer(entry)
            )
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def hits(self, normalized_text: str) -> list[tuple[int, int, str]]:
        """Return ``(start, end, term)`` for each match that is not contained in an exception."""
        if not len(self._automaton):
            return []
        matches = [
            (last_idx + 1 - length, last_idx + 1, term)
            for last_idx, (length, term) in self._automaton.iter(normalized_text)
        ]
        exception_spans = sorted(
            (start, end) for start, end, term in matches if term is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = list(accumulate((end for _, end in exception_spans), max, initial=0))
        return [
            match
            for match in matches
            if match[1] > max_ends[bisect_right(starts, match[0])]
        ]

    def strengths(self, normalized_text: str) -> dict[str, float]:
        """Return log2(1 + match count) for each matched term, normalized by text length."""
        length_norm = (
            1 + (normalized_text.count(" ") - 1) / _REFERENCE_WORD_COUNT
        ) ** _LENGTH_EXPONENT
        term_counts = Counter(term for _, _, term in self.hits(normalized_text))
        return {
            term: math.log2(1 + count) / length_norm
            for term, count in sorted(term_counts.items())
        }


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, text: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the sorted list of matched ``terms``.

    The score is the sigmoid of the bias plus the weighted sum of normalized term frequencies.
    Texts are scanned in full, after normalizing homoglyphs and digit substitutions. A null or empty
    text, or an empty lexicon, gives the bias-only score. Rows are scored independently without a
    shuffle, so duplicate rows get the same score and empty input gives empty output.
    """
    normalizer = TextNormalizer()
    matcher = LexiconMatcher(lexicon, normalizer)

    def score_batch(texts: pa.Array) -> tuple[list, list]:
        scores, terms = [], []
        for term_freqs in map(matcher.strengths, map(normalizer, texts.to_pylist())):
            log_odds = lexicon.bias + sum(
                lexicon.weights[term] * term_freqs[term] for term in term_freqs
            )
            scores.append((1 + math.tanh(log_odds / 2)) / 2)
            terms.append(list(term_freqs))
        return scores, terms

    return map_text_columns(
        documents, [text], "score double, terms array<string>", score_batch
    )
