"""Document fingerprints for paragraph-level diffs, using invertible Bloom lookup tables (IBLTs).

Each paragraph's digest is inserted into three cells of a small table. Subtracting the tables of two
versions cancels their common paragraphs, regardless of document length. The difference is decoded
by peeling: a digest is recovered from a pure cell (one holding a single digest) and removed from
its other cells, which may become pure in turn (Goodrich and Mitzenmacher, 2011).

Text is split into paragraphs on a separator and surrounding whitespace is stripped. Blank
paragraphs and paragraph order are ignored, but duplicates count. Null is treated as empty text.
"""

import base64
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from blotter.llm.arrays import from_list_array, run_ids, splitmix64, to_list_array
from blotter.llm.columns import map_text_columns

_NUM_HASHES = 3
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u8")])
_COMPARISON_SCHEMA = (
    "struct<fingerprint: string, likeness: double, "
    "removed: array<bigint>, added: array<bigint>, cells: bigint>"
)


def fingerprint_documents(
    documents: DataFrame,
    versions: Mapping[str, str] | None = None,
    cells: int = 24,
    separator: str = "\n",
    text: str = "text",
) -> DataFrame:
    """Add ``fingerprint``, the base64-encoded IBLT of ``text``, and diff other versions against it.

    ``versions`` maps each output column name to a column holding another version. Each output is a
    struct of that version's ``fingerprint``, the sorted digests of its ``removed`` and ``added``
    paragraphs, its ``likeness`` (Jaccard similarity of the paragraphs; 1 if both are empty) and
    the number of ``cells`` required. If a difference cannot be decoded, the table size is doubled
    until it can, so the diff is complete for texts of any length.

    Identical texts have identical fingerprints. Rows are processed independently, without a
    shuffle, so duplicate rows get the same result and empty input yields empty output.
    """
    if cells <= 0 or cells % _NUM_HASHES:
        raise ValueError(f"cells must be a positive multiple of {_NUM_HASHES}")
    versions = dict(versions or {})

    def compute_fingerprints(*columns: pa.Array) -> tuple:
        base, *others = (_digest_lists(column, separator) for column in columns)
        tables = _Tables.of(base, cells)
        return tables.encoded(), *(
            _compare_versions(base, tables, other) for other in others
        )

    schema = ", ".join(
        ["fingerprint string", *(f"`{name}` {_COMPARISON_SCHEMA}" for name in versions)]
    )
    return map_text_columns(
        documents, [text, *versions.values()], schema, compute_fingerprints
    )


def subtract_fingerprints(pairs: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add the ``removed`` and ``added`` digests, computed from two stored fingerprints alone.

    Both are null if the difference exceeds the table capacity (about two thirds of the cell count);
    only those texts need to be reread. Both are also null if either fingerprint is null or corrupt,
    or if their sizes differ. Rows are processed independently, without a shuffle.
    """

    def compute_diffs(old_batch: pa.Array, new_batch: pa.Array) -> tuple[list, list]:
        removed = [None] * len(old_batch)
        added = [None] * len(old_batch)
        by_size = defaultdict(list)
        for row, pair in enumerate(
            zip(old_batch.to_pylist(), new_batch.to_pylist(), strict=True)
        ):
            before, after = map(_decode_fingerprint, pair)
            if len(before) == len(after) > 0:
                by_size[len(before)].append((row, before, after))
        for group in by_size.values():
            rows, before, after = zip(*group, strict=True)
            decode_failed, entries = (
                _Tables.stacked(before) - _Tables.stacked(after)
            ).peel()
            for row in compress(rows, ~decode_failed):
                removed[row], added[row] = [], []
            for index, digest, sign in sorted(entries.tolist()):
                (removed if sign > 0 else added)[rows[index]].append(digest)
        return removed, added

    schema = "removed array<bigint>, added array<bigint>"
    return map_text_columns(pairs, [old_col, new_col], schema, compute_diffs)


def paragraph_digests(text: str, separator: str = "\n") -> dict[int, str]:
    """Map signed 64-bit digests to the paragraphs of ``text``, for looking up reported changes."""
    occurrences, paragraphs = Counter(), {}
    for paragraph in filter(None, map(str.strip, text.split(separator))):
        occurrences[paragraph] += 1
        digest = xxhash.xxh3_64_intdigest(
            paragraph.encode(), seed=occurrences[paragraph]
        )
        paragraphs[digest - 2**63] = paragraph
    return paragraphs


def _digest_lists(texts: pa.Array, separator: str) -> pa.Array:
    digests = [list(paragraph_digests(text, separator)) for text in texts.to_pylist()]
    return pa.array(digests, pa.list_(pa.int64()))


def _decode_fingerprint(fingerprint: str) -> np.ndarray:
    """Deserialize a fingerprint into IBLT cells, or return an empty array if it is malformed."""
    try:
        cells = np.frombuffer(base64.b64decode(fingerprint, validate=True), _CELL_DTYPE)
        return cells.reshape(_NUM_HASHES, -1).ravel()
    except ValueError:
        return np.empty(0, _CELL_DTYPE)


@dataclass
class _Tables:
    """One IBLT per row. Each cell stores a count, an XOR of digests and an XOR of checksums."""

    counts: np.ndarray
    digests: np.ndarray
    checks: np.ndarray

    @classmethod
    def of(cls, digest_lists: pa.Array, cells: int) -> "_Tables":
        shape = len(digest_lists), cells
        tables = cls(
            *(np.zeros(shape, _CELL_DTYPE[name]) for name in _CELL_DTYPE.names)
        )
        digests, lengths = from_list_array(digest_lists)
        tables.add(run_ids(lengths), digests.view(np.uint64), np.int32(1))
        return tables

    @classmethod
    def stacked(cls, tables: Sequence[np.ndarray]) -> "_Tables":
        cells = np.stack(tables)
        return cls(*(cells[name] for name in _CELL_DTYPE.names))

    def add(
        self, rows: np.ndarray, digests: np.ndarray, count_deltas: np.ndarray
    ) -> None:
        subtable_size = self.counts.shape[1] // _NUM_HASHES
        checksums = _checksums(digests)
        for i in range(_NUM_HASHES):
            indices = rows, (
                i * subtable_size + splitmix64(digests + i) % subtable_size
            ).astype(np.intp)
            np.add.at(self.counts, indices, count_deltas)
            np.bitwise_xor.at(self.digests, indices, digests)
            np.bitwise_xor.at(self.checks, indices, checksums)

    def __sub__(self, other: "_Tables") -> "_Tables":
        return _Tables(
            self.counts - other.counts,
            self.digests ^ other.digests,
            self.checks ^ other.checks,
        )

    def encoded(self) -> list[bytes]:
        tables = np.rec.fromarrays(
            [self.counts, self.digests, self.checks], dtype=_CELL_DTYPE
        )
        return [base64.b64encode(table.tobytes()) for table in np.asarray(tables)]

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode in place; return a failure mask and decoded tables' (row, digest, sign) entries."""
        decoded = [np.empty((0, 3), np.int64)]
        # Each pass empties a cell of every valid table, but a corrupt one could loop forever.
        for _ in range(self.counts.shape[1]):
            rows, cells = np.nonzero(np.abs(self.counts) == 1)
            digests = self.digests[rows, cells]
            is_pure = self.checks[rows, cells] == _checksums(digests)
            if not is_pure.any():
                break
            entries = np.column_stack(
                [rows, digests.view(np.int64), self.counts[rows, cells]]
            )
            entries = entries[is_pure][np.lexsort((digests[is_pure], rows[is_pure]))]
            entries = entries[np.diff(entries, axis=0, prepend=-1).any(axis=1)]
            self.add(
                entries[:, 0],
                entries[:, 1].view(np.uint64),
                -entries[:, 2].astype(np.int32),
            )
            decoded.append(entries)
        decode_failed = self.counts.any(axis=1) | (self.digests | self.checks).any(
            axis=1
        )
        entries = np.concatenate(decoded)
        return decode_failed, entries[~decode_failed[entries[:, 0]]]


def _checksums(digests: np.ndarray) -> np.ndarray:
    return splitmix64(~digests)


def _compare_versions(
    base: pa.Array, base_tables: _Tables, other: pa.Array
) -> pa.Array:
    num_rows, cells = base_tables.counts.shape
    other_tables = _Tables.of(other, cells)
    difference = base_tables - other_tables
    pending = np.arange(num_rows)
    required_cells = np.empty(num_rows, np.int64)
    decoded = []
    while len(pending):
        required_cells[pending] = cells
        decode_failed, entries = difference.peel()
        entries[:, 0] = pending[entries[:, 0]]
        decoded.append(entries)
        pending, cells = pending[decode_failed], 2 * cells
        difference = _Tables.of(base.take(pending), cells) - _Tables.of(
            other.take(pending), cells
        )

    entries = np.concatenate(decoded)
    rows, digests, signs = entries[np.lexsort((entries[:, 1], entries[:, 0]))].T
    num_removed, num_added = (
        np.bincount(rows[signs == sign], minlength=num_rows) for sign in (1, -1)
    )
    num_paragraphs = base_tables.counts.sum(axis=1) // _NUM_HASHES
    fields = {
        "fingerprint": pa.array(other_tables.encoded(), pa.string()),
        "likeness": 1
        - (num_removed + num_added) / np.maximum(num_paragraphs + num_added, 1),
        "removed": to_list_array(digests[signs == 1], num_removed),
        "added": to_list_array(digests[signs == -1], num_added),
        "cells": required_cells,
    }
    return pa.record_batch(fields).to_struct_array()
