import random
from collections import Counter

import pytest

from blotter.llm.fingerprints import (
    fingerprint_documents,
    paragraph_digests,
    subtract_fingerprints,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    table,
    with_conflicting_columns,
)

VERSIONS_SCHEMA = "text string, new_text string"


def count_paragraphs(text):
    return Counter(line.strip() for line in (text or "").split("\n") if line.strip())


def test_decoding_recovers_exactly_the_changed_paragraphs(spark):
    rng = random.Random(0)

    def make_versions(n_common, n_removed, n_added):
        common, old, new = (
            [random_text(rng, 2) for _ in range(n)]
            for n in (n_common, n_removed, n_added)
        )
        return "\n".join(old + common), "\n\n".join(
            rng.sample(common + new, n_common + n_added)
        )

    rows = [make_versions(*(rng.randrange(25) for _ in range(3))) for _ in range(500)]
    rows += [make_versions(50_000, 1, 2), make_versions(0, 5000, 5000), rows[0]]
    rows += [(None, ""), (" \n", "a"), ("a\na\na", "a")]
    versions = with_conflicting_columns(
        table(spark, rows, VERSIONS_SCHEMA), "fingerprint"
    )
    results = fingerprint_documents(versions, {"change": "new_text"}).collect()

    assert len(results) == len(rows)
    for row in results:
        old, new, change = (
            count_paragraphs(row.text),
            count_paragraphs(row.new_text),
            row.change,
        )
        assert (
            Counter(map(paragraph_digests(row.text or "").get, change.removed))
            == old - new
        )
        assert (
            Counter(map(paragraph_digests(row.new_text).get, change.added)) == new - old
        )
        intersection_size = (old & new).total()
        union_size = (old | new).total()
        assert change.likeness == pytest.approx(
            intersection_size / union_size if union_size else 1
        )
        assert (row.fingerprint == change.fingerprint) == (old == new)
    cells_by_size = {
        count_paragraphs(row.text).total(): row.change.cells for row in results
    }
    assert cells_by_size[50_001] == 24 and cells_by_size[5000] > 10_000
    assert len({len(row.fingerprint) for row in results}) == 1
    assert_conflicting_columns_preserved(results)


def test_stored_fingerprints_decode_small_diffs_and_return_null_for_large_diffs(spark):
    long_text = "\n".join(map(str, range(5000)))
    rows = [
        (f"old\n{long_text}", f"{long_text}\nnew\nnewer"),
        (long_text, long_text),
        (None, ""),
        (long_text, "other"),
    ]
    versions = with_conflicting_columns(
        table(spark, rows * 2, VERSIONS_SCHEMA), "removed"
    )
    stored = [
        fingerprint_documents(versions, {"change": "new_text"}, cells)
        for cells in (24, 48)
    ]
    pairs = stored[0].union(stored[1])
    results = subtract_fingerprints(
        pairs, "fingerprint", "change.fingerprint"
    ).collect()

    assert len(results) == 16
    for row in results:
        expected = (row.change.removed, row.change.added)
        assert (row.removed, row.added) == (
            (None, None) if row.new_text == "other" else expected
        )
    assert_conflicting_columns_preserved(results)


def test_invalid_fingerprints_return_null_diff(spark):
    def compute_fingerprint(text, cells=24):
        return (
            fingerprint_documents(table(spark, [(1, text)]), cells=cells)
            .first()
            .fingerprint
        )

    valid = compute_fingerprint("a")
    empty = compute_fingerprint("")
    # Synthetic corruption; the last fingerprint holds its digest in one cell instead of three.
    third = len(valid) // 3
    invalid = [
        None,
        "",
        "é!",
        valid[:-4],
        compute_fingerprint("a", 48),
        valid[:third] + empty[third:],
    ]
    pairs = table(
        spark, [(empty, value) for value in invalid], "old string, new string"
    )
    results = (
        subtract_fingerprints(pairs, "old", "new").select("removed", "added").collect()
    )
    assert results == [(None, None)] * len(invalid)


def test_empty_input_returns_empty_output(spark):
    assert subtract_fingerprints(
        table(spark, [], VERSIONS_SCHEMA), "text", "new_text"
    ).isEmpty()
    assert fingerprint_documents(
        table(spark, [], VERSIONS_SCHEMA), {"change": "new_text"}
    ).isEmpty()
