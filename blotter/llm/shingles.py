"""Build sets of hashed word shingles and count the shingles unique to each set."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blotter.llm.arrays import (
    Words,
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    run_ids,
    run_starts,
    splitmix64,
    iter_text_slices,
    to_list_array,
)

_MULTIPLIER = 0x9E3779B97F4A7C15
_SLICE_BYTES = 4 << 20
_ENTRIES_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 64

# Entries are shuffled as one row of parallel arrays per bucket, which is several times
# smaller and faster than one row per entry.
_Entries = tuple[np.ndarray, np.ndarray]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    positions = concat_ranges(0, words.per_text)
    remaining_words = np.repeat(words.per_text, words.per_text) - positions
    hashes = np.pad(words.hashes(), (0, width))
    shingles = np.zeros(len(positions), np.uint64)
    for offset in range(width):
        shingles *= _MULTIPLIER
        shingles += hashes[offset : offset + len(positions)] * (
            offset < remaining_words
        )

    is_valid = (remaining_words >= width) | (positions == 0)
    shingles = splitmix64(shingles[is_valid])
    row_ids = run_ids(words.per_text)[is_valid]
    for start, end in pairwise([*run_starts(row_ids).tolist(), len(row_ids)]):
        shingles[start:end].sort()
    distinct_indices = run_starts(row_ids, shingles)
    return shingles[distinct_indices], np.bincount(
        row_ids[distinct_indices], minlength=len(texts)
    )


def set_digests(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit digest for each shingle set."""
    prefix_sums = np.pad(np.cumsum(shingles), (1, 0))
    return np.diff(prefix_sums[lengths_to_offsets(sizes)]).view(np.int64)


def count_unshared(
    texts: DataFrame, width: int, sample_fraction: float, total_shingles: int
) -> DataFrame:
    """Return ``digest`` and ``unshared``, a lower bound on the number of shingles unique to a set.

    All of ``texts`` is scanned, but only shingles within ``sample_fraction`` of the hash range are
    counted. ``total_shingles`` is used to choose the bucket count. Entries are merged before and
    during the shuffle, so a shingle found in most documents uses no more memory than any other.
    """
    num_buckets = max(
        _MIN_BUCKETS, math.ceil(total_shingles * sample_fraction / _ENTRIES_PER_BUCKET)
    )
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1)

    def bucket_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, [column] in iter_text_slices(batch["text"], limit=_SLICE_BYTES):
                shingles, sizes = shingle_sets(column, width)
                owners = np.repeat(set_digests(shingles, sizes), sizes)
                is_sampled = shingles <= max_hash
                shingles, owners = _resolve_unique_owners(
                    shingles[is_sampled], owners[is_sampled]
                )
                # 32-bit hashes suffice within a bucket: a collision only lowers the bound.
                yield _partition_by_bucket(
                    (shingles >> 32) % num_buckets, shingles.astype(np.int32), owners
                )

    def count_by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, owners = _merge_batches(batches, _resolve_unique_owners)
        owners, counts = np.unique(owners[owners != 0], return_counts=True)
        yield _partition_by_bucket(
            owners % num_buckets, owners, counts.astype(np.int32)
        )

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            list(_merge_batches(batches, _sum_by_key)), ["digest", "unshared"]
        )

    return (
        texts.select("text")
        .mapInArrow(
            bucket_by_shingle, "bucket bigint, keys array<int>, values array<bigint>"
        )
        .groupBy("bucket")
        .applyInArrow(
            count_by_owner, "bucket bigint, keys array<bigint>, values array<int>"
        )
        .groupBy("bucket")
        .applyInArrow(sum_counts, "digest bigint, unshared int")
    )


def _resolve_unique_owners(shingles: np.ndarray, holders: np.ndarray) -> _Entries:
    """Return each distinct shingle with its owning set's digest, or 0 if several sets share it."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    holders = holders[order]
    starts = run_starts(shingles)
    min_digests = np.minimum.reduceat(holders, starts)
    max_digests = np.maximum.reduceat(holders, starts)
    return shingles[starts], np.where(min_digests == max_digests, min_digests, 0)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> _Entries:
    keys, group_ids = np.unique(keys, return_inverse=True)
    return keys, np.bincount(group_ids, values).astype(values.dtype)


def _partition_by_bucket(
    buckets: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Group entries into one row per bucket, sorted by value to improve shuffle compression."""
    order = np.argsort(values)
    order = order[np.argsort(buckets[order], kind="stable")]
    bucket_ids, counts = np.unique(buckets.astype(np.int64), return_counts=True)
    columns = [
        bucket_ids,
        to_list_array(keys[order], counts),
        to_list_array(values[order], counts),
    ]
    return pa.record_batch(columns, ["bucket", "keys", "values"])


def _merge_batches(
    batches: Iterator[pa.RecordBatch], merge: Callable[..., _Entries]
) -> _Entries:
    chunks, num_unmerged = [], 0
    for batch in batches:
        if num_unmerged > _ENTRIES_PER_BUCKET:
            chunks = [merge(*map(np.concatenate, zip(*chunks, strict=True)))]
            num_unmerged = 0
        chunks.append(
            (from_list_array(batch["keys"])[0], from_list_array(batch["values"])[0])
        )
        num_unmerged += len(chunks[-1][0])
    return merge(*map(np.concatenate, zip(*chunks, strict=True)))
