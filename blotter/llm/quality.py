"""Score document quality with a weighted k-nearest-neighbour vote over labelled examples.

Each document is represented as a bag of terms: its words, character trigram shapes, word and line
lengths, and word and bigram repetition counts. Latent semantic analysis of the labelled documents
reduces the weighted terms to low-dimensional vectors, which are compared by cosine similarity.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.arrays import (
    Words,
    from_matrix,
    run_ids,
    run_starts,
    splitmix64,
    to_matrix,
)
from blotter.llm.columns import map_text_columns

_WORD_TERMS = 384
_MAX_WORD_LENGTH = 32
_MAGNITUDE_BUCKETS = 24
_DOCUMENTS_PER_BLOCK = 256

# Character classes for trigram shapes. Two more classes cover other ASCII and non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:?'\"",
)
_SHAPE_TERMS = (len(_CHAR_CLASSES) + 2) ** 3
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _MAX_WORD_LENGTH + 4 * _MAGNITUDE_BUCKETS

# Weight of each term family. Writing style is a stronger quality signal than topic or length.
_FAMILY_WEIGHTS = {
    "words": 0.5,
    "shapes": 2.0,
    "word lengths": 0.5,
    "line lengths": 0.25,
    "pairs": 0.5,
    "runs": 1.0,
    "length": 0.1,
}


@dataclass(frozen=True)
class QualityModel:
    """The term ``projection``, and the ``vectors`` and mean ``labels`` of the distinct examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    examples: DataFrame, max_rows: int = 10_000, dimensions: int = 64
) -> QualityModel:
    """Fit a model on a hash-based sample of up to ``max_rows`` distinct texts.

    ``examples`` has the columns ``text`` and ``label``. ``max_rows`` also bounds the model size.
    Duplicate texts count once, with their mean label. Rows with a null label are ignored.
    """
    sample = (
        examples.filter("label IS NOT NULL")
        .selectExpr("coalesce(text, '') AS text", "label")
        .groupBy("text")
        .avg("label")
        .selectExpr("text", "`avg(label)` AS label", "xxhash64(text) AS place")
        .orderBy("place")
        .limit(max_rows)
        .repartition("place")
    )
    features = map_text_columns(
        sample,
        ["text"],
        "terms array<float>",
        lambda texts: (from_matrix(build_term_matrix(texts)),),
    )
    table = features.drop("text").toArrow()
    order = np.argsort(table["place"].to_numpy())
    terms = to_matrix(table["terms"], _NUM_TERMS)[order]

    idf = 1 + np.log(
        (1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)), dtype=np.float32
    )
    tfidf = _normalize_rows(terms * idf)
    components = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, -dimensions:]
    projection = idf[:, None] * components
    return QualityModel(
        projection, _embed(terms, projection), table["label"].to_numpy()[order]
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    neighbours: int = 15,
    sharpness: float = 16.0,
    text: str = "text",
) -> DataFrame:
    """Add ``score``, the weighted mean label of each document's nearest examples.

    Weights are cosine similarities raised to the power ``sharpness``. Every document is compared
    exactly with every example, in blocks and without a shuffle. All examples tied with the last
    neighbour are included. Null text is scored as empty text, and texts are never truncated. A
    document with no positive similarity gets the mean label of all examples, or 0.5 if there are
    none. Duplicate rows get equal scores, and empty input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> tuple[np.ndarray]:
        model = QualityModel(**broadcast_model.value)
        vectors = _embed(build_term_matrix(texts), model.projection)
        blocks = np.split(
            vectors, range(_DOCUMENTS_PER_BLOCK, len(vectors), _DOCUMENTS_PER_BLOCK)
        )
        return (
            np.concatenate(
                [_knn_score(block, model, neighbours, sharpness) for block in blocks]
            ),
        )

    return map_text_columns(documents, [text], "score double", score_batch)


def build_term_matrix(texts: pa.Array) -> np.ndarray:
    """Build a document-term matrix of square-root frequencies, normalized and weighted by family."""
    words = Words.of(texts)
    num_texts = len(texts)
    row_ids = run_ids(words.per_text)
    hashes = words.hashes()

    class_by_byte = np.where(
        np.arange(256) < 128, len(_CHAR_CLASSES), len(_CHAR_CLASSES) + 1
    ).astype(np.int16)
    for class_id, characters in enumerate(_CHAR_CLASSES):
        class_by_byte[list(characters.encode())] = class_id
    class_ids = class_by_byte[np.insert(words.data, words.bounds[:-1], ord("\n"))]
    shapes = class_ids[:-2] << 6 | class_ids[1:-1] << 3 | class_ids[2:]
    shape_counts = np.array(
        [
            np.bincount(
                shapes[start + row_id : end + row_id - 1], minlength=_SHAPE_TERMS
            )
            for row_id, (start, end) in enumerate(
                zip(words.bounds, words.bounds[1:], strict=False)
            )
        ]
    )

    line_ends = np.flatnonzero(words.data == ord("\n"))
    line_row_ids = np.searchsorted(words.bounds, line_ends, "right") - 1
    is_bigram = row_ids[1:] == row_ids[:-1]
    bigrams = (splitmix64(hashes[:-1] + 3 * hashes[1:]) >> 24).astype(np.int64)
    bigrams = np.sort((row_ids[1:] << 40 | bigrams)[is_bigram])
    bigram_counts = np.diff(run_starts(bigrams), append=len(bigrams))

    def count_terms(
        row_ids: np.ndarray, terms: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        flat_indices = row_ids * num_buckets + np.minimum(
            terms, num_buckets - 1
        ).astype(np.int64)
        return np.bincount(flat_indices, minlength=num_texts * num_buckets).reshape(
            num_texts, num_buckets
        )

    run_lengths = np.diff(run_starts(row_ids, hashes), append=len(row_ids))
    family_counts = {
        "words": count_terms(row_ids, hashes % _WORD_TERMS, _WORD_TERMS),
        "shapes": shape_counts,
        "word lengths": count_terms(row_ids, words.lengths - 1, _MAX_WORD_LENGTH),
        "line lengths": count_terms(
            line_row_ids, np.log2(np.diff(line_ends, prepend=-1)), _MAGNITUDE_BUCKETS
        ),
        "pairs": count_terms(
            bigrams >> 40,
            np.repeat(np.log2(bigram_counts), bigram_counts),
            _MAGNITUDE_BUCKETS,
        ),
        "runs": count_terms(
            row_ids, np.repeat(np.log2(run_lengths), run_lengths), _MAGNITUDE_BUCKETS
        ),
        "length": count_terms(
            np.arange(num_texts), np.log2(1 + words.per_text), _MAGNITUDE_BUCKETS
        ),
    }
    sqrt_counts = {
        name: np.sqrt(counts, dtype=np.float32)
        for name, counts in family_counts.items()
    }
    return np.hstack(
        [
            weight * _normalize_rows(sqrt_counts[name])
            for name, weight in _FAMILY_WEIGHTS.items()
        ]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _embed(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project terms to unit vectors, quantized so that dot products are exact at any block size."""
    vectors = _normalize_rows(terms @ projection.astype(np.float64))
    return (np.round(vectors * 2048) / 2048).astype(np.float32)


def _knn_score(
    vectors: np.ndarray, model: QualityModel, neighbours: int, sharpness: float
) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    similarities = vectors @ model.vectors.T
    kth = max(len(model.labels) - neighbours, 0)
    row_ids, neighbour_ids = np.nonzero(
        similarities >= np.partition(similarities, kth, axis=1)[:, [kth]]
    )
    weights = (
        np.maximum(similarities[row_ids, neighbour_ids].astype(np.float64), 0)
        ** sharpness
    )
    weight_sums = np.bincount(row_ids, weights)
    weighted_label_sums = np.bincount(row_ids, weights * model.labels[neighbour_ids])
    default_scores = np.full(len(weight_sums), model.labels.mean())
    return np.divide(
        weighted_label_sums, weight_sums, out=default_scores, where=weight_sums > 0
    )
