"""Learn a toxicity lexicon, including term weights and exception phrases, from labelled documents."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql import double
from blotter.llm.arrays import lengths_to_offsets, from_list_array, run_ids
from blotter.llm.columns import map_text_columns
from blotter.llm.folding import TextNormalizer
from blotter.llm.shingles import shingle_sets
from blotter.llm.toxicity import STEM_WILDCARD, Lexicon, LexiconMatcher
from blotter.workspace import checkpoint

_STEM_LENGTHS = range(3, 8)
_SHINGLE_WORDS = 5
_MAX_COUNTED_TERMS = 200_000
_MIN_EXCEPTION_DOCUMENTS = 3

# The loss weights toxic documents 3x and applies elastic-net regularization to the term weights.
_TOXIC_CLASS_WEIGHT = 3.0
_L1_PENALTY = 0.1
_L2_PENALTY = 0.05
_GRADIENT_STEPS = 1500


def learn_lexicon(
    examples: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 2_000,
    min_llr: float = 4.0,
) -> Lexicon:
    """Fit a lexicon on up to ``max_rows`` hash-sampled rows of ``text`` and ``label`` (1 = toxic).

    Candidates are the top ``max_terms`` words and stems associated with toxic documents, with a
    log-likelihood ratio (LLR) of at least ``min_llr``. Near duplicates count once, so their benign
    words are not selected. A stem must be supported by several words: "pathetic" alone is no
    evidence for "path". Unigrams and bigrams containing a term become exceptions if they occur only
    in clean documents. Weights are fitted by logistic regression with a non-negativity constraint,
    so an ambiguous term matters only in combination with others.

    Rows with a null label are ignored. The lexicon is empty unless both classes are present.
    """
    normalizer = TextNormalizer()
    sample = _sample_examples(examples, normalizer, max_rows)
    [(base_rate,)] = sample.selectExpr("avg(label)").collect()
    if base_rate in (None, 0, 1):
        return Lexicon({})

    llr_expr = " + ".join(
        f"IF({count} > 0, {count} * ln({count} / (toxic + clean) / {double(prior)}), 0)"
        for count, prior in (("toxic", base_rate), ("clean", 1 - base_rate))
    )
    significant_terms = _count_document_frequencies(sample, _words_and_stems).filter(
        f"toxic > 2 * clean * {double(base_rate / (1 - base_rate))} "
        f"AND {llr_expr} >= {double(min_llr)}"
    )
    # Break LLR ties by longest term first, so the limit never keeps a stem while dropping
    # the word that makes it redundant.
    term_length = F.expr(f"length(trim(TRAILING '{STEM_WILDCARD}' FROM term))")
    top_terms = significant_terms.orderBy(-F.expr(llr_expr), -term_length, "term").take(
        max_terms
    )
    terms = _prune_redundant_stems(
        {row.term: (row.toxic, row.clean) for row in top_terms}
    )
    candidates = dict.fromkeys(terms, 0.0)

    matcher = LexiconMatcher(Lexicon(candidates), normalizer)
    phrases = _count_document_frequencies(
        sample, lambda folded: _context_phrases(folded, matcher)
    )
    clean_phrases = phrases.filter(f"toxic = 0 AND clean >= {_MIN_EXCEPTION_DOCUMENTS}")
    exceptions = [
        row.term
        for row in clean_phrases.orderBy(F.desc("clean"), "term").take(max_terms)
    ]

    features = _extract_features(
        sample, terms, LexiconMatcher(Lexicon(candidates, exceptions), normalizer)
    )
    *coefficients, bias = _fit_weights(features, len(terms)).tolist()
    weights = {
        term: weight
        for term, weight in zip(terms, coefficients, strict=True)
        if weight > 0
    }
    final_matcher = LexiconMatcher(Lexicon(weights), normalizer)
    return Lexicon(
        weights,
        [phrase for phrase in exceptions if final_matcher.hits(normalizer(phrase))],
        bias,
    )


def _sample_examples(
    examples: DataFrame, normalizer: TextNormalizer, max_rows: int
) -> DataFrame:
    """Sample ``label`` and normalized text (``folded``), deduplicated by label and MinHash."""

    def normalize_and_hash(texts: pa.Array) -> tuple:
        shingles, sizes = shingle_sets(texts, _SHINGLE_WORDS)
        min_hashes = np.pad(shingles.view(np.int64), (0, 1))[
            lengths_to_offsets(sizes)[:-1]
        ] * (sizes > 0)
        return [normalizer(text) for text in texts.to_pylist()], min_hashes

    sample = (
        examples.filter("label IS NOT NULL")
        .selectExpr("text", "int(label = 1) AS label")
        .distinct()
        .orderBy(F.xxhash64("text", "label"))
        .limit(max_rows)
        .repartition("text")
    )
    normalized = map_text_columns(
        sample, ["text"], "folded string, family bigint", normalize_and_hash
    )
    return checkpoint(
        normalized.groupBy("family", "label").agg(F.min("folded").alias("folded"))
    )


def _count_document_frequencies(
    sample: DataFrame, extract_terms: Callable[[str], Iterable[str]]
) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each ``term``."""

    def flush(counters: list[Counter]) -> Iterator[pa.RecordBatch]:
        for label, counter in enumerate(counters):
            if counter:
                columns = [
                    list(counter),
                    [label] * len(counter),
                    list(counter.values()),
                ]
                yield pa.record_batch(columns, ["term", "label", "documents"])
            counter.clear()

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = [Counter(), Counter()]
        for batch in batches:
            for folded, label in zip(
                batch["folded"], batch["label"].to_numpy(), strict=True
            ):
                counters[label].update(extract_terms(folded.as_py()))
                if len(counters[label]) > _MAX_COUNTED_TERMS:
                    yield from flush(counters)
        yield from flush(counters)

    partial_counts = sample.mapInArrow(
        count_terms, "term string, label bigint, documents bigint"
    )
    return partial_counts.groupBy("term").agg(
        F.expr("sum(label * documents) AS toxic"),
        F.expr("sum((1 - label) * documents) AS clean"),
    )


def _words_and_stems(folded: str) -> set[str]:
    words = set(folded.split())
    return words | {
        word[:n] + STEM_WILDCARD
        for n in _STEM_LENGTHS
        for word in words
        if len(word) >= n
    }


def _prune_redundant_stems(doc_frequencies: Mapping[str, tuple[int, int]]) -> list[str]:
    """Return the terms, dropping stems with the same document counts as a more specific term."""
    redundant = set()
    for term, counts in doc_frequencies.items():
        stems = {
            term.removesuffix(STEM_WILDCARD)[:length] + STEM_WILDCARD
            for length in _STEM_LENGTHS
        } - {term}
        redundant |= {stem for stem in stems if doc_frequencies.get(stem) == counts}
    return [term for term in doc_frequencies if term not in redundant]


def _context_phrases(folded: str, matcher: LexiconMatcher) -> set[str]:
    """Return each matched word and its bigrams with the previous and next words."""
    phrases = set()
    for start, end, _ in matcher.hits(folded):
        end = folded.index(" ", end - 1)
        prev_start, next_end = max(folded.rfind(" ", 0, start), 0), max(
            folded.find(" ", end + 1), end
        )
        phrases |= {
            folded[a:b].strip()
            for a, b in ((start, end), (prev_start, end), (start, next_end))
        }
    return phrases


def _extract_features(
    sample: DataFrame, terms: list[str], matcher: LexiconMatcher
) -> pa.Table:
    """Collect each document's ``label``, term indices (``numbers``) and ``strengths``, in order."""
    term_to_index = {term: index for index, term in enumerate(terms)}

    def vectorize(texts: pa.Array) -> tuple[list, list]:
        doc_strengths = [matcher.strengths(folded) for folded in texts.to_pylist()]
        indices = [
            [term_to_index[term] for term in strengths] for strengths in doc_strengths
        ]
        return indices, [list(strengths.values()) for strengths in doc_strengths]

    schema = "numbers array<int>, strengths array<double>"
    table = (
        map_text_columns(sample, ["folded"], schema, vectorize).drop("folded").toArrow()
    )
    return table.sort_by([("family", "ascending"), ("label", "ascending")])


def _fit_weights(features: pa.Table, num_terms: int) -> np.ndarray:
    """Fit by accelerated projected gradient descent; return the term weights, then the bias."""
    labels, (term_indices, lengths) = features["label"].to_numpy(), from_list_array(
        features["numbers"]
    )
    rows = np.append(run_ids(lengths), np.arange(len(labels)))
    columns = np.append(term_indices, np.full(len(labels), num_terms))
    values = np.append(from_list_array(features["strengths"])[0], np.ones(len(labels)))
    sample_weights = np.where(labels == 1, _TOXIC_CLASS_WEIGHT, 1.0)
    is_term = np.arange(num_terms + 1) < num_terms
    curvatures = (
        np.bincount(
            columns, values * (sample_weights * np.bincount(rows, values))[rows]
        )
        / 4
    )

    weights = lookahead = np.zeros(num_terms + 1)
    for step in range(_GRADIENT_STEPS):
        scores = (1 + np.tanh(np.bincount(rows, values * lookahead[columns]) / 2)) / 2
        gradient = np.bincount(
            columns, values * (sample_weights * (scores - labels))[rows]
        )
        updated = lookahead - (
            gradient + is_term * (_L1_PENALTY + _L2_PENALTY * lookahead)
        ) / (curvatures + _L2_PENALTY)
        updated[is_term & (updated < 0)] = 0
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights
