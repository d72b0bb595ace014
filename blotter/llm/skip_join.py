"""Jaccard similarity join within one size-bounded tile of sets, with two skipping optimisations.

Follows Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). First, posting lists are split into blocks by set size and sorted by token position, so a
probe skips the rest of a block once an entry fails the position filter. Second, a set's overlaps
are computed incrementally from those of the most similar set already processed, by checking only
the few tokens in which the two differ.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    run_ids,
    run_starts,
)

TILE_RESULT_SCHEMA = "set_no bigint, root bigint, links bigint"

_UNKNOWN = -1


def join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each matched set's component ``root`` in this tile and its matching copies, ``links``.

    Each input row has ``set_no``, ``copies``, ``size``, the ``tokens`` shared with other sets
    (rarest first), the ``prefix`` length, and the positions of the tokens ``owned`` by this group.
    A pair is assigned to the group that owns its first common token, so it is found exactly once.
    In a two-block tile, only pairs with one set on each ``side`` are considered.
    """
    tile = tile.sort_by([("size", "ascending"), ("set_no", "ascending")])
    set_ids = tile["set_no"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for row, matches in _iter_links(tile, percent):
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        should_merge = np.zeros(len(tile), bool)
        should_merge[roots[matches]] = True
        roots[should_merge[roots]] = row
    result = pa.table({"set_no": set_ids, "root": set_ids[roots], "links": link_counts})
    return result.filter(link_counts > 0)


def _iter_links(tile: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's row index and the earlier rows it matches, in ascending order of size."""
    sizes = tile["size"].to_numpy()
    sides = tile["side"].to_numpy()
    is_self_join = tile["low"][0] == tile["high"][0]
    tokens, lengths = from_list_array(tile["tokens"])
    tokens = np.unique(tokens, return_inverse=True)[1]
    offsets = lengths_to_offsets(lengths)
    owned_positions, owned_counts = from_list_array(tile["owned"])
    is_owned = np.zeros(len(tokens), bool)
    is_owned[np.repeat(offsets[:-1], owned_counts) + owned_positions] = True

    index = _PrefixIndex(tokens, offsets, sizes, tile["prefix"].to_numpy(), percent)
    overlap_cache = _OverlapCache(tokens, offsets)
    for row in range(1, len(tile)):
        hit_rows, token_idx = index.probe(row)
        hit_counts = np.bincount(hit_rows, minlength=row)
        first_token_idx = np.full(row, len(tokens))
        np.minimum.at(first_token_idx, hit_rows, token_idx)
        is_same_side = sides[:row] == sides[row]
        candidates = np.flatnonzero((hit_counts > 0) & (is_same_side == is_self_join))
        candidates = candidates[is_owned[first_token_idx[candidates]]]
        if len(candidates):
            overlaps = overlap_cache.count(
                row, candidates, relative=np.argmax(hit_counts * is_same_side)
            )
            yield row, candidates[
                overlaps >= _min_overlap(sizes[row], sizes[candidates], percent)
            ]


def _min_overlap(size, other_size, percent: int):
    return -(-percent * (size + other_size) // (100 + percent))


class _PrefixIndex:
    """Inverted index of prefix tokens, with postings blocked by set size and sorted by position."""

    def __init__(self, tokens, offsets, sizes, prefix_lengths, percent: int):
        self._tokens = tokens
        self._starts = offsets
        self._sizes = sizes
        self._prefixes = prefix_lengths
        self._percent = percent
        self._base = int(sizes.max()) + 1

        token_idx = concat_ranges(offsets[:-1], prefix_lengths)
        set_idx = run_ids(prefix_lengths)
        block_keys = tokens[token_idx] * self._base + sizes[set_idx]
        self._blocks, block_ids = np.unique(block_keys, return_inverse=True)
        # Tokens unique to a set are not stored, but they still occupy its first positions.
        positions = sizes[set_idx] - (offsets[set_idx + 1] - token_idx)
        entries = block_ids * self._base + positions
        order = np.argsort(entries)
        self._entries = entries[order]
        self._sets = set_idx[order]
        self._block_starts = run_starts(block_ids[order])

    def probe(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return earlier sets passing the length and position filters, and each hit's token index."""
        size = self._sizes[row]
        token_idx = self._starts[row] + np.arange(self._prefixes[row])
        token_keys = self._tokens[token_idx] * self._base
        remaining = self._starts[row + 1] - token_idx
        max_sizes = np.minimum(
            size, remaining * (100 + self._percent) // self._percent - size
        )
        first_blocks = np.searchsorted(
            self._blocks, token_keys - (-self._percent * size // 100)
        )
        block_counts = np.maximum(
            np.searchsorted(self._blocks, token_keys + max_sizes, "right")
            - first_blocks,
            0,
        )

        block_ids = concat_ranges(first_blocks, block_counts)
        set_sizes = self._blocks[block_ids] % self._base
        starts = self._block_starts[block_ids]
        max_positions = set_sizes - _min_overlap(size, set_sizes, self._percent)
        scan_lengths = (
            np.searchsorted(
                self._entries, block_ids * self._base + max_positions, "right"
            )
            - starts
        )
        set_idx = self._sets[concat_ranges(starts, scan_lengths)]
        token_idx = np.repeat(np.repeat(token_idx, block_counts), scan_lengths)
        return set_idx[set_idx < row], token_idx[set_idx < row]


class _OverlapCache:
    """Cache of intersection sizes, used to compute those of similar sets incrementally."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        num_sets = len(offsets) - 1
        set_idx = run_ids(np.diff(offsets))
        is_shared = np.bincount(tokens) > 1
        shared_mask = is_shared[tokens]
        set_idx = set_idx[shared_mask]
        tokens = (np.cumsum(is_shared) - 1)[tokens[shared_mask]]
        self._tokens = np.split(
            tokens, np.searchsorted(set_idx, np.arange(1, num_sets))
        )
        self._holders = np.zeros((is_shared.sum(), (num_sets + 7) // 8), np.uint8)
        np.bitwise_or.at(
            self._holders,
            (tokens, set_idx >> 3),
            (128 >> (set_idx & 7)).astype(np.uint8),
        )
        self._known = np.full((num_sets, num_sets), _UNKNOWN)
        np.fill_diagonal(self._known, np.bincount(set_idx, minlength=num_sets))

    def count(self, row: int, candidates: np.ndarray, relative: int) -> np.ndarray:
        """Count overlaps of ``row`` with ``candidates``, reusing those of ``relative`` if cheaper."""
        overlaps = self._known[relative, candidates]
        added = self._only_in(row, relative)
        removed = self._only_in(relative, row)
        is_incremental = (overlaps != _UNKNOWN) & (
            len(added) + len(removed) < len(self._tokens[row])
        )
        incremental_rows = candidates[is_incremental]
        overlaps[is_incremental] += self._held(added, incremental_rows) - self._held(
            removed, incremental_rows
        )
        overlaps[~is_incremental] = self._held(
            self._tokens[row], candidates[~is_incremental]
        )
        self._known[row, candidates] = self._known[candidates, row] = overlaps
        return overlaps

    def _only_in(self, row: int, other_row: int) -> np.ndarray:
        tokens = self._tokens[row]
        return tokens[
            self._holders[tokens, other_row >> 3] & (128 >> (other_row & 7)) == 0
        ]

    def _held(self, tokens: np.ndarray, set_idx: np.ndarray) -> np.ndarray:
        bits = self._holders[np.ix_(tokens, set_idx >> 3)] & (
            128 >> (set_idx & 7)
        ).astype(np.uint8)
        return np.count_nonzero(bits, axis=0)
