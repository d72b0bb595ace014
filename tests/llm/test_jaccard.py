import random
import re
from collections import Counter

import pytest

from blotter.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    table,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    count = max(len(words) - width + 1, 1) if words else 0
    return {tuple(words[start : start + width]) for start in range(count)}


def brute_force_jaccard(rows, width=5, percent=75):
    shingle_sets = [shingles(text, width) for _, text in rows]
    adjacency = [
        [
            n
            for n, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for a in shingle_sets
    ]
    results = []
    for start, (doc_id, _) in enumerate(rows):
        visited = [start]
        for node in visited:
            visited += set(adjacency[node]) - set(visited)
        min_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        results.append(
            (
                doc_id,
                len(shingle_sets[start]),
                min_id,
                max(len(adjacency[start]) - 1, 0),
            )
        )
    return results


@pytest.fixture(scope="module")
def rows():
    """Generate clusters near the threshold, a chain of edits, a shared passage and edge cases."""
    rng = random.Random(0)

    def mutate_text(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices(
                ["x", "y"], k=rng.randrange(3)
            )
        return " ".join(words)

    texts = [random_text(rng, 90)]
    passage = random_text(rng, 60)
    for _ in range(30):
        texts.append(mutate_text(texts[-1], 2))
    for num_words, cluster_size in ((120, 70), (60, 25), (30, 10), (12, 10), (3000, 3)):
        base = random_text(rng, num_words)
        texts += [mutate_text(base, rng.randrange(5)) for _ in range(cluster_size)]
    texts += [f"{passage} {random_text(rng, rng.randrange(25))}" for _ in range(30)]
    texts += [None, "", " \n", "One two", "one\tTWO", "one two three", "É a", "é a"]
    texts += ["la " * 100_000]
    texts += ["la la la la la", "1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7", "1 2 3 4 5 6"]
    rows = list(zip(rng.sample(range(-50, 950), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[0],
        (None, texts[40]),
        (None, "no id at all"),
        (rows[1][0], "a reused id"),
    ]


def test_components_match_brute_force(spark, rows):
    actual = jaccard_join(
        with_conflicting_columns(table(spark, rows), "size", "component_id")
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        row[:3] for row in brute_force_jaccard(rows)
    )


def test_skipping_already_connected_tiles_preserves_components(
    spark, rows, large_strategies
):
    actual = jaccard_join(table(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        row[:3] for row in brute_force_jaccard(rows)
    )


def test_counts_each_link_once_across_groups_and_tiles(spark, rows, large_strategies):
    actual = jaccard_join(
        table(spark, rows), width=3, percent=80, count_links=True
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_jaccard(rows, 3, 80))


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = random_text(random.Random(1), 100)
    rows = [(None, text), (2, text), (2, text), (3, f"{text} more")]
    rows += [(4, None), (4, None), (5, "own")]
    documents = with_conflicting_columns(table(spark, rows))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [2, 4, 4, 5]
    assert_conflicting_columns_preserved(deduplicated.collect())


def test_large_near_duplicate_cluster_forms_one_component(spark):
    text = random_text(random.Random(2), 40)
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{text} ', id) AS text"
    )
    assert jaccard_join(documents).groupBy("component_id").count().collect() == [
        (0, 20_000)
    ]


def test_empty_input_returns_empty_result(spark):
    assert jaccard_join(table(spark, [])).isEmpty()
