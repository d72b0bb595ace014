import random
from collections import Counter
from os.path import commonprefix

import pytest

from blotter.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    LARGE_SCALE_CONFIG,
    assert_conflicting_columns_preserved,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import configured

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_exact", "n_near"]


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and max_edits):
        return max(len(a), len(b)) <= max_edits
    return any(
        is_within_edit_distance(*suffixes, max_edits - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def brute_force_dedup(rows, max_edits, min_chars):
    seen, results = [], []
    for doc_id, text in sorted(rows):
        output_lines, status_counts = [], Counter()
        for line in text.split("\n"):
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_chars
            )
            if not line.strip():
                output_lines.append(line)
                continue
            if line in seen:
                status_counts["exact"] += 1
            elif any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            ):
                status_counts["near"] += 1
            else:
                status_counts["kept"] += 1
                output_lines.append(line)
            seen.append(line)
        counts = status_counts.total(), status_counts["exact"], status_counts["near"]
        results.append((doc_id, "\n".join(output_lines), *counts))
    return results


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize(
    ("edits", "min_chars", "options"),
    [(0, 1, {}), (1, 1, LARGE_SCALE_CONFIG), (2, 3, {})],
)
def test_dedup_lines_matches_brute_force(spark, edits, min_chars, options):
    rng = random.Random(edits)
    lengths = [
        1,
        2,
        3,
        5,
        9,
        16,
        17,
        31,
        32,
        33,
        34,
        35,
        47,
        50,
        65,
        130,
        *[600] * (edits < 2),
    ]
    base_lines = ["".join(rng.choices("aab é", k=length)) for length in lengths] + [
        "a" * 40
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(
                    rng, rng.choice(base_lines), rng.randrange(edits + 3)
                )
                for _ in range(10)
            ),
        )
        for doc_id in range(60)
    ]
    with configured(spark, options):
        actual = (
            dedup_lines(table(spark, rows), edits, min_chars)
            .select(RESULT_COLUMNS)
            .collect()
        )
    assert sorted(map(tuple, actual)) == brute_force_dedup(rows, edits, min_chars)
    assert not edits or sum(row.n_near for row in actual) > 50


def test_handles_edge_case_rows(spark):
    long_line = random_text(random.Random(0), 60_000)
    rows = [
        (None, "a shared line\nonly here"),
        (1, None),
        (2, ""),
        (3, "a shared line\n \n\na shared line\nno. 1"),
        (3, "a shared line\n \n\na shared line\nno. 1"),
        (4, f"{long_line}\nno. 2"),
        (5, f"{long_line[:123_456]}#{long_line[123_456:]}\na shared lime"),
    ]
    actual = dedup_lines(
        with_conflicting_columns(table(spark, rows), "n_near")
    ).collect()
    assert Counter(tuple(row[name] for name in RESULT_COLUMNS) for row in actual) == {
        (None, "only here", 2, 1, 0): 1,
        (1, None, 0, 0, 0): 1,
        (2, "", 0, 0, 0): 1,
        (3, "a shared line\n \n\nno. 1", 3, 1, 0): 2,
        (4, f"{long_line}\nno. 2", 2, 0, 0): 1,
        (5, "", 2, 0, 2): 1,
    }
    assert_conflicting_columns_preserved(actual)
    assert dedup_lines(table(spark, [])).isEmpty()


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    rows = [
        (doc_id, f"page {chr(0x10000 + doc_id)} of many") for doc_id in range(30_000)
    ]
    result = dedup_lines(table(spark, rows))
    assert [row.doc_id for row in result.filter("text != ''").collect()] == [0]
