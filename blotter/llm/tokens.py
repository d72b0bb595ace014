"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_utf8,
    concat_ranges,
    run_ids,
    iter_text_slices,
    to_list_array,
)
from blotter.llm.columns import limit_arrow_batch_size

_SLICE_BYTES = 4 << 20
_MAX_CACHED_WORDS = 1_000_000
_TEXTS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Covers the whitespace, casing and punctuation cases where tokenization can depend on context.
_PROBE_TEXT = "One  two,\tthree!? It's 'x'.\r\n\n 12.5% e.g., naïve ΟΔΟΣ. a_b-c \u0301d    日本。 end "


def resolve_tokenizer_path(
    filename: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = 4096,
    eos_token_id: int = 2,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``key_col``, ``start``, ``length``, ``doc_tokens`` and ``ids`` per document piece.

    ``eos_token_id`` is appended to every document, so null or empty text yields one token.
    Documents are split only at multiples of ``max_length`` tokens. ``ids`` holds little-endian
    32-bit integers. Each row is a separate document, even if keys are duplicated. The tokenizer
    file is read on the driver and broadcast.
    """
    limit_arrow_batch_size(documents.sparkSession)
    definition = Tokenizer.from_file(tokenizer_path).to_str()
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = _CachingEncoder(
                tokenizer_bc.value["definition"]
            )
        for batch in batches:
            for rows, [texts] in iter_text_slices(batch["text"], limit=_SLICE_BYTES):
                ids, token_counts = tokenizer_bc.value["encoder"].encode(texts)
                ids = np.insert(ids, np.cumsum(token_counts), eos_token_id)
                yield _split_into_pieces(
                    batch["key"][rows], ids, token_counts + 1, max_length
                )
                pa.default_memory_pool().release_unused()

    texts = documents.select(
        F.col(key_col).alias("key"), F.col(text_col).cast("string").alias("text")
    )
    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("key", key_col)


def _split_into_pieces(
    keys: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_length)
    doc_idx = run_ids(piece_counts)
    starts = concat_ranges(0, piece_counts) * max_length
    lengths = np.minimum(token_counts[doc_idx] - starts, max_length)
    return pa.record_batch(
        {
            "key": keys.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_idx],
            "ids": _array_from_bytes(
                pa.binary(), ids.astype("<u4"), 4 * lengths_to_offsets(lengths)
            ),
        }
    )


def _array_from_bytes(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


class _CachingEncoder:
    """Tokenizer wrapper that caches ids per word, if that matches full-text encoding on a probe."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *(f"a{token}b" for token in added_tokens)])
        self._by_word = np.array_equal(
            self._by_words(probe)[0], from_list_array(self._whole(probe))[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        return (
            self._by_words(texts)
            if self._by_word
            else from_list_array(self._whole(texts))
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        id_arrays = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_arrays)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode per word, splitting before spaces, line feeds, and periods or commas after a-z."""
        data, text_offsets = concat_utf8(texts, b"")
        is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        is_boundary[1:-1] |= is_letter[:-1] & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _array_from_bytes(pa.string(), data, word_offsets).dictionary_encode()
        ids, token_counts = from_list_array(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids, np.diff(
            lengths_to_offsets(token_counts)[
                np.searchsorted(word_offsets, text_offsets)
            ]
        )

    def _look_up(self, raw_words: pa.Array) -> pa.Array:
        trimmed = pc.ascii_trim_whitespace(raw_words)
        normalized = pc.if_else(
            pc.utf8_is_alpha(trimmed), pc.ascii_lower(trimmed), trimmed
        )
        words = normalized.dictionary_encode()
        cache_idx = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = words.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([self._word_ids, self._each(cache_misses)])
        if len(self._words) < _MAX_CACHED_WORDS:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, cache_misses]),
                ids,
            )
        return ids.take(cache_idx[words.indices])

    def _each(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha)
        batch_starts = range(0, len(alpha_words), _TEXTS_PER_CALL)
        encoded_batches = [
            self._together(alpha_words.slice(start, _TEXTS_PER_CALL))
            for start in batch_starts
        ]
        id_lists = pa.concat_arrays(
            [self._whole(words.filter(~is_alpha)), *encoded_batches]
        )
        return id_lists.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode words as one string for speed, if word boundaries can be recovered from the ids."""
        ids = self._whole(
            pa.array([" ".join(words.to_numpy(zero_copy_only=False))])
        ).values
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._whole(words)
        return to_list_array(ids, np.diff(word_ends, prepend=0))
