"""NumPy views of Arrow data, and vectorised operations on ragged arrays stored as flat runs."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size. It also caps the number of rows in a slice.
_ROW_BYTES = 256


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose ``sizes`` sum to at most ``limit`` plus one item."""
    starts = run_starts((np.cumsum(sizes) - sizes) // limit)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def iter_text_slices(
    *columns: pa.Array, limit: int = _SLICE_BYTES
) -> Iterator[tuple[slice, list[pa.Array]]]:
    """Yield row slices of about ``limit`` bytes with their texts. Nulls become empty strings."""
    filled = [column.fill_null("") for column in columns]
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in filled
    )
    for row_slice in slice_by_size(sizes + _ROW_BYTES, limit):
        yield row_slice, [column[row_slice] for column in filled]


def concat_utf8(texts: pa.Array, terminator: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by ``terminator``, and their offsets."""
    empty, terminator = (
        pa.scalar(value, pa.large_binary()) for value in (b"", terminator)
    )
    joined = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), empty, terminator
    )
    _, offsets_buffer, data_buffer = joined.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal ``keys``."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list column and the length of each list."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values, pc.list_value_length(column).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and lengths. Inverse of ``from_list_array``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of lists of length ``width`` to a matrix with one row per list."""
    return from_list_array(column)[0].reshape(len(column), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array. Inverse of ``to_matrix``."""
    return to_list_array(matrix.ravel(), np.full(*matrix.shape))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts, split on ASCII whitespace."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = concat_utf8(texts, b"\n")
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = np.ascontiguousarray(boundaries[::2])
        word_counts = np.diff(np.searchsorted(starts, offsets))
        return cls(data, offsets, starts, boundaries[1::2] - starts, word_counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over eight-byte chunks."""
        chunk_counts = (self.lengths + 7) // 8
        chunk_offsets = 8 * concat_ranges(0, chunk_counts)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        remaining = (np.repeat(self.lengths, chunk_counts) - chunk_offsets).astype(
            np.uint64
        )
        excess_bits = 64 - 8 * np.minimum(remaining, 8)
        chunks = (
            windows[np.repeat(self.starts, chunk_counts) + chunk_offsets] << excess_bits
        )
        return np.add.reduceat(
            splitmix64(splitmix64(chunks) + remaining),
            lengths_to_offsets(chunk_counts)[:-1],
        )
