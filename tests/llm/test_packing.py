import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm.cutting_stock import plan_bins, build_size_classes, solve_relaxation
from blotter.llm.packing import assemble_sequences, pack_pieces
from blotter.llm.queries import packed_pieces, read_table
from blotter.llm.tokens import tokenize_pieces, resolve_tokenizer_path
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *("word", "Word", "J", "it", "'s", "'", ".", ",", "...", "!", "12"),
    *("é", "ΟΔΟΣ", "İ", "日本", "😀"),
    *(" ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x00", "\x1c", "\xa0", "\u030c"),
    "<|endoftext|>",
]


def assert_gapless(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(80))) for _ in range(1000)]
    rows = [
        *enumerate([*texts, None, "", random_text(rng, 50_000)]),
        (0, texts[0]),
        (None, "no id"),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), 64):
            expected[
                doc_id,
                start,
                len(ids[start:][:64]),
                len(ids),
                ids[start:][:64].tobytes(),
            ] += 1
    pieces = tokenize_pieces(
        with_conflicting_columns(table(spark, rows), "ids"),
        resolve_tokenizer_path(name),
        64,
    )
    assert Counter(map(tuple, pieces.collect())) == expected


def test_linear_program_finds_optimum_missed_by_first_fit_decreasing():
    # Classic worst case: first-fit decreasing uses 11 bins for every 9 in the optimal packing.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([1200, 600, 600, 600])
    assert solve_relaxation(sizes, demand, 100)[1].sum() == pytest.approx(900)
    assert sum(num_bins for _, num_bins in plan_bins(sizes, demand, 100)) == 900


@pytest.mark.parametrize(
    ("shortest", "longest", "scale"), [(1, 60, 1), (200, 600, 10**9), (1, 1024, 1)]
)
def test_patterns_meet_demand_exactly_with_low_padding(shortest, longest, scale):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, 5000)
    unique_lengths, counts = np.unique(lengths, return_counts=True)
    sizes, demand = build_size_classes(unique_lengths, counts * scale, 128)
    plan = plan_bins(sizes, demand, 1024)
    assert np.array_equal(sum(pattern * num_bins for pattern, num_bins in plan), demand)
    assert all(pattern @ sizes <= 1024 for pattern, _ in plan)
    assert sum(num_bins for _, num_bins in plan) * 1024 < 1.03 * scale * lengths.sum()


def test_packs_duplicate_pieces_and_leaves_invalid_lengths_unassigned(
    spark, any_limits
):
    rows = [(7,)] * 300 + [(3,)] * 300 + [(10,), (None,), (0,), (11,)]
    packed = pack_pieces(
        with_conflicting_columns(table(spark, rows, "length int"), "offset"), 10
    ).collect()
    assert {row.length for row in packed if row.sequence_id is None} == {None, 0, 11}
    assert (
        assert_gapless([row for row in packed if row.sequence_id is not None], 10)
        == 301
    )
    assert_conflicting_columns_preserved(packed)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(n, bytes([n, 200, 0, 0]) * n) for n in (8, 6, 3)]
    packed = pack_pieces(table(spark, rows, "length int, ids binary"), 10)
    assert sorted(
        row[1:] for row in assemble_sequences(packed, 10, pad_id=1).collect()
    ) == [
        (8, [0], rows[0][1]),
        (9, [0, 6], rows[1][1] + rows[2][1] + bytes([1, 0, 0, 0])),
    ]


def test_empty_input_returns_empty_result(spark):
    assert pack_pieces(
        tokenize_pieces(table(spark, []), resolve_tokenizer_path())
    ).isEmpty()


def test_packs_sample_data_with_low_padding(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    ids_by_doc = {
        doc_id: [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        for doc_id in texts
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[piece.doc_id]),
        )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert assert_gapless(pieces, 4096) * 4096 < 1.02 * total_tokens
